SELECT
    order_item_key, i.product_id, order_date, i.unit_price,
    source_snapshot_date AS snapshot_date,
    h.unit_price AS list_price,
    (i.unit_price::DECIMAL(19, 2) - h.unit_price)::DECIMAL(19, 2) AS price_difference
FROM silver_order_items AS i
LEFT JOIN silver_products_history AS h
    ON h.product_id = i.product_id AND source_snapshot_date <= order_date
    AND h.unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_item_key ORDER BY source_snapshot_date DESC) = 1
