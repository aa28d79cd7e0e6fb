WITH RECURSIVE held AS (
    SELECT * FROM (SELECT customer_id, unnest([email, phone]) AS contact FROM silver_customers)
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
),
reachable(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM silver_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable AS r
    JOIN held AS a ON a.customer_id = r.other_id
    JOIN held AS b USING (contact)
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY ALL
