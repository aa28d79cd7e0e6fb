SELECT
    *,
    (ntile(4) OVER (ORDER BY recency_days DESC, customer_id))::INTEGER AS recency_score,
    (ntile(4) OVER (ORDER BY order_count, customer_id))::INTEGER AS frequency_score,
    (ntile(4) OVER (ORDER BY spend, customer_id))::INTEGER AS monetary_score
FROM (
    SELECT
        customer_id, customer_segment, loyalty_tier,
        (DATE '2024-10-01' - max(order_date))::INTEGER AS recency_days,
        count(*) AS order_count,
        sum(total_amount) AS spend
    FROM customer_orders
    LEFT JOIN silver_customers USING (customer_id)
    GROUP BY ALL
)
