SELECT
    campaign_type, campaign_count, sales AS total_sales_influenced, cost AS total_campaign_cost,
    average_roi, if(cost > 0, 100 * (sales - cost)::DOUBLE / cost, NULL) AS calculated_roi
FROM (
    SELECT
        campaign_type, count(DISTINCT campaign_id) AS campaign_count, avg(roi) AS average_roi,
        sum(total_sales_influenced) AS sales, sum(total_campaign_cost) AS cost
    FROM rpt_sales_impact
    GROUP BY ALL
)
