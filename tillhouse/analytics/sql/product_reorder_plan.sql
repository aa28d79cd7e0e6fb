SELECT
    product_id, supplier_id, source_snapshot_date AS stock_date, stock_quantity, reorder_level,
    greatest(sold, 0) / 28 AS daily_demand,
    if(sold > 0, greatest(stock_quantity, 0) / daily_demand, NULL) AS days_of_cover,
    greatest((greatest(sold, 0) + 1) // 2 + coalesce(reorder_level, 0) - stock_quantity, 0)::BIGINT
        AS order_quantity
FROM silver_products_history
LEFT JOIN (
    SELECT product_id, sum(quantity) AS sold
    FROM sold_items
    WHERE order_date BETWEEN '2024-09-03' AND '2024-09-30'
    GROUP BY ALL
) USING (product_id)
WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL AND stock_date <= '2024-10-01'
QUALIFY stock_date = max(stock_date) OVER (PARTITION BY product_id)
