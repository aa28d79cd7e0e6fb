SELECT
    product_history_key, product_id, source_snapshot_date, source_file, stock_quantity,
    reorder_level, unit_price, cost_price, supplier_id, loaded_at
FROM incrementally_loaded_history
