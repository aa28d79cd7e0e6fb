SELECT
    campaign_key, campaign_id, campaign_type,
    min(date_key) AS campaign_start_date_key,
    max(date_key) AS campaign_end_date_key,
    sum(new_customers_acquired)::BIGINT AS new_customers_acquired,
    avg(repeat_purchase_rate) AS repeat_purchase_rate,
    avg(total_sales_influenced) AS average_daily_sales_influenced,
    sum(total_sales_influenced) AS total_sales_influenced
FROM fact_marketing_performance
JOIN dim_campaigns USING (campaign_key, campaign_id)
GROUP BY ALL
