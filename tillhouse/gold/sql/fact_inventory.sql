SELECT
    inventory_key, product_key, date_key, store_key, supplier_key,
    beginning_stock, purchased_quantity, sold_quantity, ending_stock, inventory_value,
    stock_turnover_ratio, supplier_contribution_percentage, snapshot_gap_flag, snapshot_gap_days
FROM silver_inventory
LEFT JOIN dim_suppliers USING (supplier_id)
LEFT JOIN dim_stores USING (store_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_date ON full_date = inventory_date
