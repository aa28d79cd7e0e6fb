-- Every item of every current order record.
SELECT
    entity_id AS order_id, item_number, source_file, row_num, filed,
    {{date rec ->> 'order_date'}} AS order_date,
    {{id rec ->> 'order_status'}} AS order_status,
    {{id rec ->> 'customer_id'}} AS customer_id,
    {{id rec ->> 'store_id'}} AS store_id,
    {{id item ->> 'product_id'}} AS product_id,
    coalesce({{whole item ->> 'quantity'}}, 0) AS quantity,
    coalesce({{money item ->> 'unit_price'}}, 0) AS unit_price,
    coalesce({{money item ->> 'cost_price'}}, 0) AS cost_price,
    coalesce({{rate item ->> 'discount_amount'}}, 0) AS discount_percentage
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS item_number
    FROM (SELECT *, rec -> '$.order_items[*]' AS items FROM current_records WHERE feed = 'orders')
)
