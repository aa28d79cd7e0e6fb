SELECT
    date_key,
    count(*) AS row_count,
    count(*) - count(store_key) AS unknown_store_rows,
    count(*) - count(supplier_key) AS unknown_supplier_rows,
    sum(sold_quantity)::BIGINT AS sold_quantity,
    sum(purchased_quantity)::BIGINT AS purchased_quantity,
    sum(inventory_value) AS inventory_value
FROM (
    FROM fact_inventory BEFORE '2024-08-01' WHERE date_key // 100 IS DISTINCT FROM 202407
    UNION ALL
    FROM fact_inventory WHERE date_key // 100 = 202407
)
GROUP BY date_key
