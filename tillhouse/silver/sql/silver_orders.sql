WITH sums AS (
    SELECT
        order_id AS entity_id,
        count(product_id) AS products,
        sum(quantity) AS units,
        sum(quantity * unit_price) AS amount,
        sum(quantity * cost_price) AS cost,
        sum(discount_percentage) AS discounts,
        sum(quantity * unit_price * (1 - discount_percentage)) AS revenue
    FROM record_items
    GROUP BY ALL
)
SELECT
    entity_id AS order_id, source_file, row_num,
    {{id rec ->> 'customer_id'}} AS customer_id,
    {{id rec ->> 'store_id'}} AS store_id,
    {{id rec ->> 'employee_id'}} AS employee_id,
    {{id rec ->> 'campaign_id'}} AS campaign_id,
    {{time rec ->> 'order_date'}} AS order_datetime,
    order_datetime::DATE AS order_date,
    {{date rec ->> 'shipping_date'}} AS shipping_date,
    {{date rec ->> 'delivery_date'}} AS delivery_date,
    {{date rec ->> 'estimated_delivery_date'}} AS estimated_delivery_date,
    coalesce({{rate rec ->> 'discount_amount'}}, 0) AS order_discount_amount,
    coalesce({{money rec ->> 'shipping_cost'}}, 0) AS shipping_cost,
    coalesce({{money rec ->> 'tax_amount'}}, 0) AS tax_amount,
    coalesce(products, 0) AS total_items,
    coalesce(units, 0)::BIGINT AS total_quantity,
    coalesce(amount, 0) AS total_amount,
    coalesce(cost, 0) AS total_cost,
    coalesce(discounts, 0) AS total_discount,
    coalesce(revenue, 0) AS line_revenue,
    total_cost AS line_cost,
    round(line_revenue * (1 - order_discount_amount) - line_cost - shipping_cost - tax_amount, 8)
        AS profit_amount,
    if(line_revenue > 0, 100 * profit_amount::DOUBLE / line_revenue, NULL)
        AS profit_margin_percentage,
    hour(order_datetime)::INTEGER AS order_hour,
    CASE
        WHEN order_hour IS NULL OR order_hour < 5 OR order_hour > 21 THEN 'Night'
        WHEN order_hour < 12 THEN 'Morning'
        WHEN order_hour < 17 THEN 'Afternoon'
        ELSE 'Evening'
    END AS order_time_of_day,
    week(order_date)::INTEGER AS order_week,
    month(order_date)::INTEGER AS order_month,
    quarter(order_date)::INTEGER AS order_quarter,
    year(order_date)::INTEGER AS order_year,
    (shipping_date - order_date)::INTEGER AS processing_days,
    (delivery_date - shipping_date)::INTEGER AS shipping_days,
    CASE
        WHEN estimated_delivery_date IS NULL THEN 'In Transit'
        WHEN delivery_date IS NULL
            THEN if(estimated_delivery_date < '2024-10-01', 'Potentially Delayed', 'In Transit')
        ELSE if(delivery_date > estimated_delivery_date, 'Delayed', 'On Time')
    END AS delivery_status
FROM newest_records
LEFT JOIN sums USING (entity_id)
WHERE feed = 'orders'
