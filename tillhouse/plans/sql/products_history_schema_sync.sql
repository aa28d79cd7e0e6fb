WITH first_run AS (
    SELECT
        product_history_key, product_id, source_snapshot_date, stock_quantity,
        TIMESTAMP '2024-08-01' AS loaded_at
    FROM silver_products_history BEFORE '2024-08-01'
)
SELECT
    product_history_key, product_id, source_snapshot_date, stock_quantity, weight_kg, is_featured,
    TIMESTAMP '2024-10-01' AS loaded_at
FROM silver_products_history
WHERE source_snapshot_date
    > (SELECT coalesce(max(source_snapshot_date), '1900-01-01') FROM first_run)
UNION ALL BY NAME
FROM first_run
