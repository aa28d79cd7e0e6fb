-- The inventory fact with all its dimensions.
SELECT *
FROM fact_inventory
LEFT JOIN (SELECT * EXCLUDE (supplier_id, supplier_name) FROM dim_products) USING (product_key)
LEFT JOIN dim_stores USING (store_key)
LEFT JOIN dim_suppliers USING (supplier_key)
LEFT JOIN dim_date USING (date_key)
