SELECT
    order_year, order_quarter, order_month, order_week, order_time_of_day, delivery_status,
    count(*) AS order_count,
    avg(processing_days) AS average_processing_days,
    avg(shipping_days) AS average_shipping_days
FROM silver_orders
GROUP BY ALL
