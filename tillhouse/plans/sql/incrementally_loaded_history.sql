-- The product history after three runs, each taking only the dates after the stored ones.
WITH first_run AS (
    SELECT *, TIMESTAMP '2024-06-01' AS loaded_at FROM silver_products_history BEFORE '2024-06-01'
),
two_runs AS (
    FROM first_run
    UNION ALL
    SELECT *, TIMESTAMP '2024-08-01' FROM silver_products_history BEFORE '2024-08-01'
    WHERE source_snapshot_date
        > (SELECT coalesce(max(source_snapshot_date), '1900-01-01') FROM first_run)
)
FROM two_runs
UNION ALL
SELECT *, TIMESTAMP '2024-10-01' FROM silver_products_history
WHERE source_snapshot_date
    > (SELECT coalesce(max(source_snapshot_date), '1900-01-01') FROM two_runs)
