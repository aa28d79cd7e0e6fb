SELECT
    product_id, day AS received_date, cost_price AS unit_cost, units_left::BIGINT AS remaining_quantity,
    (units_left::DECIMAL(19, 0) * cost_price)::DECIMAL(38, 2) AS remaining_value,
    (last_day - day)::INTEGER AS age_days
FROM (
    SELECT
        *,
        first(day) OVER newest_first AS last_day,
        least(received, first(stock) OVER newest_first - sum(received) OVER newest_first + received)
            AS units_left
    FROM (
        SELECT *, greatest(stock - coalesce(previous_stock, 0) + greatest((
            SELECT sum(sold_quantity) FROM completed_sales_daily AS sales
            WHERE sales.product_id = readings.product_id
                AND order_date > previous_day AND order_date <= day
        ), 0), 0) AS received
        FROM (
            SELECT
                product_id, source_snapshot_date AS day, cost_price,
                greatest(stock_quantity, 0) AS stock,
                lag(stock) OVER series AS previous_stock,
                lag(day) OVER series AS previous_day
            FROM silver_products_history
            WHERE product_id IS NOT NULL AND day IS NOT NULL AND stock_quantity IS NOT NULL
            WINDOW series AS (PARTITION BY product_id ORDER BY day)
        ) AS readings
    )
    WINDOW newest_first AS (PARTITION BY product_id ORDER BY day DESC)
)
WHERE units_left > 0
