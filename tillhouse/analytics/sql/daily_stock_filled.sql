WITH readings AS (
    SELECT product_id, source_snapshot_date AS day, stock_quantity, cost_price
    FROM silver_products_history
    WHERE product_id IS NOT NULL AND day IS NOT NULL AND stock_quantity IS NOT NULL
),
days AS (
    SELECT
        product_id,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS stock_date
    FROM readings
    GROUP BY product_id
)
SELECT
    d.product_id, stock_date, stock_quantity,
    (stock_quantity * cost_price)::DECIMAL(38, 2) AS stock_value,
    (stock_date - day)::INTEGER AS age_days
FROM days AS d
ASOF JOIN readings AS r ON d.product_id = r.product_id AND stock_date >= day
