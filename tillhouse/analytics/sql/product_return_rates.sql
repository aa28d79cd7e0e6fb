SELECT
    *,
    100 * returned_units / shipped_units AS return_percentage,
    if(category IS NULL, NULL, 100 * sum(returned_units) OVER peers / sum(shipped_units) OVER peers)
        AS category_return_percentage
FROM (
    SELECT
        product_id,
        sum(quantity)::BIGINT AS shipped_units,
        sum(if(order_status ILIKE 'returned', quantity, 0))::BIGINT AS returned_units,
        sum(if(order_status ILIKE 'returned', quantity * i.unit_price, 0)) AS returned_revenue,
        category
    FROM silver_order_items AS i
    LEFT JOIN silver_products USING (product_id)
    WHERE lower(order_status) IN ('completed', 'delivered', 'returned')
        AND quantity > 0 AND product_id IS NOT NULL
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY category)
