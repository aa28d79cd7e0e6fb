WITH baskets AS (
    SELECT
        *, count(*) OVER (PARTITION BY product_id) AS n, count(DISTINCT order_id) OVER () AS total
    FROM (SELECT DISTINCT order_id, product_id FROM sold_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
    SELECT
        order_id, a.total, a.product_id AS product_1, b.product_id AS product_2,
        (a.n / a.total) * (b.n / a.total) AS chance
    FROM baskets AS a
    JOIN baskets AS b USING (order_id)
    WHERE a.product_id < b.product_id
)
SELECT
    product_1, product_2, product_3, count(*) AS basket_count,
    count(*) / any_value(total * chance) AS lift
FROM (
    SELECT product_1, product_2, NULL AS product_3, total, chance FROM pairs
    UNION ALL
    SELECT product_1, product_2, product_id, total, chance * n / total
    FROM pairs
    JOIN baskets USING (order_id, total)
    WHERE product_2 < product_id
)
GROUP BY product_1, product_2, product_3
HAVING count(*) >= 20
