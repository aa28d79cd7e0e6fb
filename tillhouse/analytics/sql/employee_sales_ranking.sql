SELECT
    *,
    if(store_id IS NULL, NULL, rank() OVER (team ORDER BY sales_amount DESC))::INTEGER
        AS store_rank,
    if(
        store_id IS NOT NULL AND sum(sales_amount) OVER team > 0,
        100 * sales_amount::DOUBLE / sum(sales_amount) OVER team,
        NULL
    ) AS store_share_percentage
FROM (
    SELECT
        e.employee_id, full_name, job_title, e.store_id,
        count(order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count,
        coalesce(sum(total_amount), 0) AS sales_amount
    FROM silver_employees AS e
    LEFT JOIN silver_orders AS o ON o.employee_id = e.employee_id AND order_id IS NOT NULL
    WHERE e.employee_id IS NOT NULL
    GROUP BY ALL
)
WINDOW team AS (PARTITION BY store_id)
