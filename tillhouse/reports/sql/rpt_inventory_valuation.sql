SELECT
    date_key, full_date, product_key, product_id, product_name, category, subcategory,
    store_key, store_id, store_name, supplier_key, supplier_id, supplier_name,
    ending_stock, inventory_value
FROM described_inventory
