SELECT
    campaign_id,
    count(DISTINCT coalesce(customer_id, '')) AS total_campaign_customers,
    count(DISTINCT customer_id) FILTER (is_first_purchase) AS first_purchase_customers,
    count(DISTINCT customer_id) FILTER (is_repeat_purchase) AS repeat_purchase_customers
FROM order_purchase_flags
JOIN silver_campaigns USING (campaign_id)
WHERE order_date BETWEEN start_date AND end_date
GROUP BY ALL
