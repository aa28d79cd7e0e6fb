SELECT
    md5({{key_part product_id}}) AS product_key, product_id, product_name, category, subcategory,
    brand, color, size, unit_price, cost_price, supplier_id, supplier_name
FROM silver_products
LEFT JOIN silver_suppliers USING (supplier_id)
