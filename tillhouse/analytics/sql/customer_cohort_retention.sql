WITH cohorts AS (
    SELECT
        customer_id,
        date_trunc('month', min(order_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_orders
    GROUP BY customer_id
)
SELECT
    cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    100 * active_customers / cohort_size AS retention_percentage,
    sum(total_amount) AS sales_amount
FROM customer_orders
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
