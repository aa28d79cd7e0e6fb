SELECT *, order_table_amount - latest_record_amount AS overstated_amount
FROM (
    SELECT
        order_id,
        (SELECT count(*) FROM current_records WHERE feed = 'orders' AND entity_id = o.order_id)
            AS record_count,
        total_amount AS order_table_amount,
        (SELECT coalesce(sum(quantity * unit_price), 0) FROM record_items WHERE filed = n.filed)
            AS latest_record_amount,
        (
            SELECT coalesce(sum(quantity * unit_price), 0)
            FROM silver_order_items WHERE order_id = o.order_id
        ) AS item_table_amount
    FROM silver_orders AS o
    JOIN newest_records AS n ON n.feed = 'orders' AND n.entity_id = o.order_id
)
WHERE order_table_amount <> latest_record_amount OR latest_record_amount <> item_table_amount
