SELECT
    order_id, customer_id, campaign_id, order_date, total_amount,
    if(customer_id IS NULL, NULL, min(order_date) OVER (PARTITION BY customer_id))
        AS first_purchase_date,
    (order_date = first_purchase_date) IS TRUE AS is_first_purchase,
    (order_date > first_purchase_date) IS TRUE AS is_repeat_purchase
FROM silver_orders
WHERE order_id IS NOT NULL
