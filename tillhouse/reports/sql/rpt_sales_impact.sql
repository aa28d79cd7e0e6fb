SELECT
    campaign_key, campaign_id, campaign_type, date_key, full_date,
    total_sales_influenced, total_campaign_cost, f.roi
FROM fact_marketing_performance AS f
JOIN dim_campaigns USING (campaign_key, campaign_id)
