SELECT
    CASE layer WHEN 'snapshot' THEN 'snapshots' WHEN 'report' THEN 'gold' ELSE layer END
        AS schema_name,
    model,
    if(layer = 'report', 'view', 'table') AS object_type,
    row_count AS rows_before,
    CASE
        WHEN model IN ('fact_inventory', 'rpt_inventory_valuation', 'rpt_stock_turnover') THEN facts
        WHEN model = 'rpt_slow_fast_movers' THEN products
        WHEN model = 'rpt_supplier_contribution' THEN supplies
        WHEN model = 'rpt_supplier_concentration_risk' THEN suppliers
        WHEN model = 'rpt_supply_timeliness' THEN supply_days
        ELSE row_count
    END AS rows_after
FROM warehouse_build BEFORE '2024-08-01', (
    SELECT
        count(*) AS facts,
        count(DISTINCT [product_key]) AS products,
        count(DISTINCT [supplier_key, product_key]) AS supplies,
        count(DISTINCT [supplier_key]) AS suppliers,
        count(DISTINCT (supplier_key, store_key, date_key, snapshot_gap_flag)) AS supply_days
    FROM (
        FROM fact_inventory BEFORE '2024-08-01' WHERE date_key // 100 IS DISTINCT FROM 202407
        UNION ALL
        FROM fact_inventory WHERE date_key // 100 = 202407
    )
)
