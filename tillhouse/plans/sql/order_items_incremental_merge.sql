WITH june AS (FROM silver_order_items BEFORE '2024-06-01'),
august AS (FROM silver_order_items BEFORE '2024-08-01'),
after_run AS (
    SELECT TIMESTAMP '2024-06-01' AS run_at, * FROM june
    UNION ALL SELECT TIMESTAMP '2024-08-01', * FROM august
    UNION ALL SELECT TIMESTAMP '2024-10-01', * FROM silver_order_items
),
before_run AS (
    SELECT TIMESTAMP '2024-08-01' AS run_at, * FROM june
    UNION ALL SELECT TIMESTAMP '2024-10-01', * FROM august
),
changed AS (FROM after_run EXCEPT FROM before_run)
SELECT
    run_at, order_item_key, change_type, order_id, item_number, order_status, product_id, quantity,
    source_file
FROM (
    SELECT *, 'insert' AS change_type
    FROM changed ANTI JOIN before_run USING (run_at, order_item_key)
    UNION ALL SELECT *, 'update' FROM changed SEMI JOIN before_run USING (run_at, order_item_key)
    UNION ALL SELECT *, 'delete' FROM before_run ANTI JOIN after_run USING (run_at, order_item_key)
)
