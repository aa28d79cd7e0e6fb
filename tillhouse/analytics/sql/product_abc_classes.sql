SELECT
    product_id, revenue,
    row_number() OVER ranking AS revenue_rank,
    100 * (sum(revenue) OVER ranking)::DOUBLE / sum(revenue) OVER () AS cumulative_percentage,
    CASE
        WHEN sum(revenue) OVER ranking - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN sum(revenue) OVER ranking - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT product_id, sum(amount) AS revenue FROM sold_items GROUP BY ALL)
WHERE product_id IS NOT NULL AND revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
