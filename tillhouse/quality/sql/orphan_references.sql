WITH mentions(model, column_name, feed, missing_id) AS (
    SELECT 'silver_orders', 'customer_id', 'customers', customer_id FROM silver_orders
    UNION ALL SELECT 'silver_orders', 'store_id', 'stores', store_id FROM silver_orders
    UNION ALL SELECT 'silver_orders', 'employee_id', 'employees', employee_id FROM silver_orders
    UNION ALL SELECT 'silver_orders', 'campaign_id', 'campaigns', campaign_id FROM silver_orders
    UNION ALL SELECT 'silver_order_items', 'product_id', 'products', product_id
        FROM silver_order_items
    UNION ALL SELECT 'silver_products', 'supplier_id', 'suppliers', supplier_id FROM silver_products
    UNION ALL SELECT 'silver_employees', 'store_id', 'stores', store_id FROM silver_employees
)
SELECT
    model, column_name, missing_id, count(*) AS row_count,
    EXISTS (FROM newest_records WHERE feed = m.feed AND upper(entity_id) = upper(m.missing_id))
        AS case_mismatch
FROM mentions AS m
WHERE missing_id IS NOT NULL
    AND NOT EXISTS (FROM newest_records WHERE feed = m.feed AND entity_id = m.missing_id)
GROUP BY model, column_name, feed, missing_id
