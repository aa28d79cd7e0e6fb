SELECT
    product_id, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) AS valid_to,
    unit_price, cost_price, supplier_id, count(*) AS snapshot_count
FROM (
    SELECT
        *, source_snapshot_date AS day,
        row_number() OVER (PARTITION BY product_id ORDER BY day) - row_number() OVER (
            PARTITION BY product_id, unit_price, cost_price, supplier_id ORDER BY day
        ) AS island
    FROM silver_products_history
    WHERE product_id IS NOT NULL AND source_snapshot_date IS NOT NULL
)
GROUP BY product_id, unit_price, cost_price, supplier_id, island
