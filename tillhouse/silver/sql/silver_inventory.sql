WITH series AS (
    SELECT
        h.*, store_id,
        lag(stock_quantity) OVER pair AS beginning_stock,
        lag(source_snapshot_date) OVER pair AS previous_date,
        if(row_number() OVER pair = 1, 0, source_snapshot_date - previous_date) AS gap
    FROM silver_products_history AS h
    JOIN (SELECT DISTINCT product_id, store_id FROM silver_order_items) USING (product_id)
    WHERE store_id IS NOT NULL
    WINDOW pair AS (PARTITION BY product_id, store_id ORDER BY source_snapshot_date NULLS LAST)
),
moves AS (
    SELECT
        s.*,
        coalesce(d.sold_quantity, 0) AS sold,
        coalesce(stock_quantity, 0) - coalesce(beginning_stock, 0) + sold AS purchased,
        (coalesce(stock_quantity, 0) + coalesce(beginning_stock, 0)) / 2 AS mean_stock
    FROM series AS s
    LEFT JOIN completed_sales_daily AS d
        ON d.product_id = s.product_id AND d.store_id = s.store_id
        AND d.order_date = s.source_snapshot_date
)
SELECT
    md5(product_id || '-' || store_id || '-' || {{key_part source_snapshot_date}}) AS inventory_key,
    product_id, store_id, source_snapshot_date AS inventory_date,
    beginning_stock, purchased AS purchased_quantity, sold AS sold_quantity,
    stock_quantity AS ending_stock,
    (stock_quantity * cost_price)::DECIMAL(38, 2) AS inventory_value,
    if(mean_stock > 0, sold / mean_stock, NULL) AS stock_turnover_ratio,
    if(purchased > 0, 100, 0)::DOUBLE AS supplier_contribution_percentage,
    reorder_level, supplier_id,
    gap::INTEGER AS snapshot_gap_days,
    (gap > 1) IS TRUE AS snapshot_gap_flag,
    low_stock_flag IS TRUE AS low_stock_flag,
    purchased < 0 AS negative_inferred_purchase_flag
FROM moves
