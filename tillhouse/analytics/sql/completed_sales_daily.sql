SELECT product_id, store_id, order_date, sum(quantity)::BIGINT AS sold_quantity
FROM sold_items
WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
