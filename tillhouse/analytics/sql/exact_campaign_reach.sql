SELECT
    ['type_month', 'type', NULL, 'all'][grouping(campaign_type, month) + 1] AS scope,
    campaign_type, month, count(*) AS order_count, count(DISTINCT customer_id) AS reach
FROM (
    SELECT campaign_type, date_trunc('month', order_date)::DATE AS month, customer_id
    FROM customer_orders
    JOIN silver_campaigns USING (campaign_id)
    WHERE order_date BETWEEN start_date AND end_date
)
GROUP BY ROLLUP (campaign_type, month)
