SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    VALUES
        ('dim_date', 'date_key', 'not_null',
            (SELECT count(*) FROM dim_date WHERE date_key IS NULL)),
        ('dim_date', 'date_key', 'unique', (SELECT count(v) FROM
            (SELECT date_key AS v FROM dim_date GROUP BY v HAVING count(*) > 1))),
        ('dim_date', 'full_date', 'not_null',
            (SELECT count(*) FROM dim_date WHERE full_date IS NULL)),
        ('dim_date', 'full_date', 'unique', (SELECT count(v) FROM
            (SELECT full_date AS v FROM dim_date GROUP BY v HAVING count(*) > 1))),
        ('dim_products', 'product_key', 'not_null',
            (SELECT count(*) FROM dim_products WHERE product_key IS NULL)),
        ('dim_products', 'product_key', 'unique', (SELECT count(v) FROM
            (SELECT product_key AS v FROM dim_products GROUP BY v HAVING count(*) > 1))),
        ('dim_products', 'product_id', 'not_null',
            (SELECT count(*) FROM dim_products WHERE product_id IS NULL)),
        ('dim_products', 'product_id', 'unique', (SELECT count(v) FROM
            (SELECT product_id AS v FROM dim_products GROUP BY v HAVING count(*) > 1))),
        ('dim_stores', 'store_key', 'not_null',
            (SELECT count(*) FROM dim_stores WHERE store_key IS NULL)),
        ('dim_stores', 'store_key', 'unique', (SELECT count(v) FROM
            (SELECT store_key AS v FROM dim_stores GROUP BY v HAVING count(*) > 1))),
        ('dim_stores', 'store_id', 'not_null',
            (SELECT count(*) FROM dim_stores WHERE store_id IS NULL)),
        ('dim_stores', 'store_id', 'unique', (SELECT count(v) FROM
            (SELECT store_id AS v FROM dim_stores GROUP BY v HAVING count(*) > 1))),
        ('dim_suppliers', 'supplier_key', 'not_null',
            (SELECT count(*) FROM dim_suppliers WHERE supplier_key IS NULL)),
        ('dim_suppliers', 'supplier_key', 'unique', (SELECT count(v) FROM
            (SELECT supplier_key AS v FROM dim_suppliers GROUP BY v HAVING count(*) > 1))),
        ('dim_suppliers', 'supplier_id', 'not_null',
            (SELECT count(*) FROM dim_suppliers WHERE supplier_id IS NULL)),
        ('dim_suppliers', 'supplier_id', 'unique', (SELECT count(v) FROM
            (SELECT supplier_id AS v FROM dim_suppliers GROUP BY v HAVING count(*) > 1))),
        ('dim_campaigns', 'campaign_key', 'not_null',
            (SELECT count(*) FROM dim_campaigns WHERE campaign_key IS NULL)),
        ('dim_campaigns', 'campaign_key', 'unique', (SELECT count(v) FROM
            (SELECT campaign_key AS v FROM dim_campaigns GROUP BY v HAVING count(*) > 1))),
        ('dim_campaigns', 'campaign_id', 'not_null',
            (SELECT count(*) FROM dim_campaigns WHERE campaign_id IS NULL)),
        ('dim_campaigns', 'campaign_id', 'unique', (SELECT count(v) FROM
            (SELECT campaign_id AS v FROM dim_campaigns GROUP BY v HAVING count(*) > 1))),
        ('dim_campaigns', 'start_date', 'not_null',
            (SELECT count(*) FROM dim_campaigns WHERE start_date IS NULL)),
        ('dim_campaigns', 'end_date', 'not_null',
            (SELECT count(*) FROM dim_campaigns WHERE end_date IS NULL)),
        ('fact_inventory', 'inventory_key', 'not_null',
            (SELECT count(*) FROM fact_inventory WHERE inventory_key IS NULL)),
        ('fact_inventory', 'inventory_key', 'unique', (SELECT count(v) FROM
            (SELECT inventory_key AS v FROM fact_inventory GROUP BY v HAVING count(*) > 1))),
        ('fact_inventory', 'product_key', 'not_null',
            (SELECT count(*) FROM fact_inventory WHERE product_key IS NULL)),
        ('fact_inventory', 'product_key', 'relationships', (SELECT count(product_key)
            FROM fact_inventory ANTI JOIN dim_products USING (product_key))),
        ('fact_inventory', 'date_key', 'not_null',
            (SELECT count(*) FROM fact_inventory WHERE date_key IS NULL)),
        ('fact_inventory', 'date_key', 'relationships', (SELECT count(date_key)
            FROM fact_inventory ANTI JOIN dim_date USING (date_key))),
        ('fact_inventory', 'store_key', 'not_null',
            (SELECT count(*) FROM fact_inventory WHERE store_key IS NULL)),
        ('fact_inventory', 'store_key', 'relationships', (SELECT count(store_key)
            FROM fact_inventory ANTI JOIN dim_stores USING (store_key))),
        ('fact_inventory', 'supplier_key', 'not_null',
            (SELECT count(*) FROM fact_inventory WHERE supplier_key IS NULL)),
        ('fact_inventory', 'supplier_key', 'relationships', (SELECT count(supplier_key)
            FROM fact_inventory ANTI JOIN dim_suppliers USING (supplier_key))),
        ('fact_marketing_performance', 'marketing_performance_key', 'not_null',
            (SELECT count(*) FROM fact_marketing_performance
                WHERE marketing_performance_key IS NULL)),
        ('fact_marketing_performance', 'marketing_performance_key', 'unique', (SELECT count(v) FROM
            (SELECT marketing_performance_key AS v FROM fact_marketing_performance
                GROUP BY v HAVING count(*) > 1))),
        ('fact_marketing_performance', 'campaign_key', 'not_null',
            (SELECT count(*) FROM fact_marketing_performance WHERE campaign_key IS NULL)),
        ('fact_marketing_performance', 'campaign_key', 'relationships', (SELECT count(campaign_key)
            FROM fact_marketing_performance ANTI JOIN dim_campaigns USING (campaign_key))),
        ('fact_marketing_performance', 'date_key', 'not_null',
            (SELECT count(*) FROM fact_marketing_performance WHERE date_key IS NULL)),
        ('fact_marketing_performance', 'date_key', 'relationships', (SELECT count(date_key)
            FROM fact_marketing_performance ANTI JOIN dim_date USING (date_key))),
        ('fact_marketing_performance', 'campaign_id', 'not_null',
            (SELECT count(*) FROM fact_marketing_performance WHERE campaign_id IS NULL)),
        ('fact_marketing_performance', 'full_date', 'not_null',
            (SELECT count(*) FROM fact_marketing_performance WHERE full_date IS NULL))
) AS results(model, column_name, rule, failures)
