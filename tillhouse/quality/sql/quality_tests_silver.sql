SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    VALUES
        ('silver_customers', 'customer_id', 'not_null',
            (SELECT count(*) FROM silver_customers WHERE customer_id IS NULL)),
        ('silver_customers', 'customer_id', 'unique', (SELECT count(v) FROM
            (SELECT customer_id AS v FROM silver_customers GROUP BY v HAVING count(*) > 1))),
        ('silver_employees', 'employee_id', 'not_null',
            (SELECT count(*) FROM silver_employees WHERE employee_id IS NULL)),
        ('silver_employees', 'employee_id', 'unique', (SELECT count(v) FROM
            (SELECT employee_id AS v FROM silver_employees GROUP BY v HAVING count(*) > 1))),
        ('silver_stores', 'store_id', 'not_null',
            (SELECT count(*) FROM silver_stores WHERE store_id IS NULL)),
        ('silver_stores', 'store_id', 'unique', (SELECT count(v) FROM
            (SELECT store_id AS v FROM silver_stores GROUP BY v HAVING count(*) > 1))),
        ('silver_suppliers', 'supplier_id', 'not_null',
            (SELECT count(*) FROM silver_suppliers WHERE supplier_id IS NULL)),
        ('silver_suppliers', 'supplier_id', 'unique', (SELECT count(v) FROM
            (SELECT supplier_id AS v FROM silver_suppliers GROUP BY v HAVING count(*) > 1))),
        ('silver_products', 'product_id', 'not_null',
            (SELECT count(*) FROM silver_products WHERE product_id IS NULL)),
        ('silver_products', 'product_id', 'unique', (SELECT count(v) FROM
            (SELECT product_id AS v FROM silver_products GROUP BY v HAVING count(*) > 1))),
        ('silver_campaigns', 'campaign_id', 'not_null',
            (SELECT count(*) FROM silver_campaigns WHERE campaign_id IS NULL)),
        ('silver_campaigns', 'campaign_id', 'unique', (SELECT count(v) FROM
            (SELECT campaign_id AS v FROM silver_campaigns GROUP BY v HAVING count(*) > 1))),
        ('silver_orders', 'order_id', 'not_null',
            (SELECT count(*) FROM silver_orders WHERE order_id IS NULL)),
        ('silver_orders', 'order_id', 'unique', (SELECT count(v) FROM
            (SELECT order_id AS v FROM silver_orders GROUP BY v HAVING count(*) > 1))),
        ('silver_order_items', 'order_item_key', 'not_null',
            (SELECT count(*) FROM silver_order_items WHERE order_item_key IS NULL)),
        ('silver_order_items', 'order_item_key', 'unique', (SELECT count(v) FROM
            (SELECT order_item_key AS v FROM silver_order_items GROUP BY v HAVING count(*) > 1))),
        ('silver_order_items', 'order_id', 'not_null',
            (SELECT count(*) FROM silver_order_items WHERE order_id IS NULL)),
        ('silver_order_items', 'product_id', 'not_null',
            (SELECT count(*) FROM silver_order_items WHERE product_id IS NULL)),
        ('silver_products_history', 'product_history_key', 'not_null',
            (SELECT count(*) FROM silver_products_history WHERE product_history_key IS NULL)),
        ('silver_products_history', 'product_history_key', 'unique', (SELECT count(v) FROM
            (SELECT product_history_key AS v FROM silver_products_history
                GROUP BY v HAVING count(*) > 1))),
        ('silver_products_history', 'product_id', 'not_null',
            (SELECT count(*) FROM silver_products_history WHERE product_id IS NULL)),
        ('silver_products_history', 'source_snapshot_date', 'not_null',
            (SELECT count(*) FROM silver_products_history WHERE source_snapshot_date IS NULL)),
        ('silver_inventory', 'inventory_key', 'not_null',
            (SELECT count(*) FROM silver_inventory WHERE inventory_key IS NULL)),
        ('silver_inventory', 'inventory_key', 'unique', (SELECT count(v) FROM
            (SELECT inventory_key AS v FROM silver_inventory GROUP BY v HAVING count(*) > 1))),
        ('silver_inventory', 'product_id', 'not_null',
            (SELECT count(*) FROM silver_inventory WHERE product_id IS NULL)),
        ('silver_inventory', 'inventory_date', 'not_null',
            (SELECT count(*) FROM silver_inventory WHERE inventory_date IS NULL))
) AS results(model, column_name, rule, failures)
