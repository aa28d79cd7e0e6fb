SELECT *, quantity * unit_price AS amount, date_trunc('month', order_date)::DATE AS month
FROM silver_order_items
WHERE lower(order_status) IN ('completed', 'delivered')
