SELECT
    grouping(region, category, month)::INTEGER AS total_level, region, category, month,
    sum(quantity)::BIGINT AS units,
    sum(amount) AS revenue,
    sum(amount - quantity * i.cost_price) AS gross_margin,
    count(DISTINCT order_id) AS order_count
FROM sold_items AS i
LEFT JOIN silver_stores USING (store_id)
LEFT JOIN silver_products USING (product_id)
GROUP BY CUBE (region, category, month)
HAVING count(*) > 0
