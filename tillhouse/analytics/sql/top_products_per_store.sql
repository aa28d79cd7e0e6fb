SELECT
    store_id, month,
    (row_number() OVER best_first)::INTEGER AS sales_rank,
    product_id, product_name, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM sold_items
LEFT JOIN silver_products USING (product_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND month IS NOT NULL
GROUP BY store_id, month, product_id, product_name
WINDOW best_first AS (PARTITION BY store_id, month ORDER BY sum(amount) DESC, product_id)
QUALIFY sales_rank <= 5
