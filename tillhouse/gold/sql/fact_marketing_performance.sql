WITH sales AS (
    SELECT
        o.*,
        NOT EXISTS (
            FROM order_purchase_flags AS earlier
            WHERE earlier.customer_id IS NOT DISTINCT FROM o.customer_id
                AND earlier.order_date < c.start_date
        ) AS is_new
    FROM order_purchase_flags AS o
    JOIN dim_campaigns AS c USING (campaign_id)
)
SELECT
    md5(campaign_key || '-' || date_key) AS marketing_performance_key,
    campaign_key, date_key, c.campaign_id, full_date,
    coalesce(sum(total_amount), 0) AS total_sales_influenced,
    count(DISTINCT coalesce(customer_id, '')) FILTER (is_new) AS new_customers_acquired,
    any_value(100 * repeat_purchase_customers / total_campaign_customers) AS repeat_purchase_rate,
    budget AS total_campaign_cost,
    if(budget > 0, 100 * (total_sales_influenced - budget)::DOUBLE / budget, NULL) AS roi
FROM dim_campaigns AS c
JOIN dim_date ON full_date BETWEEN start_date AND end_date
LEFT JOIN campaign_customer_metrics USING (campaign_id)
LEFT JOIN sales ON sales.campaign_id = c.campaign_id AND order_date = full_date
WHERE c.campaign_id IS NOT NULL
GROUP BY campaign_key, date_key, c.campaign_id, full_date, budget
