WITH readings AS (
    SELECT
        product_id, source_snapshot_date AS day, stock_quantity, low_stock_flag,
        min(day) FILTER (NOT low_stock_flag) OVER (PARTITION BY product_id ORDER BY day DESC)
            AS recovered_date
    FROM silver_products_history
    WHERE product_id IS NOT NULL AND day IS NOT NULL AND low_stock_flag IS NOT NULL
)
SELECT
    *,
    (
        SELECT coalesce(sum(sold_quantity), 0)::BIGINT FROM completed_sales_daily
        WHERE product_id = e.product_id AND order_date BETWEEN start_date AND last_low_date
    ) AS sold_quantity
FROM (
    SELECT
        product_id, min(day) AS start_date, max(day) AS last_low_date, recovered_date,
        count(*) AS snapshot_count, min(stock_quantity) AS lowest_stock
    FROM readings
    WHERE low_stock_flag
    GROUP BY ALL
) AS e
