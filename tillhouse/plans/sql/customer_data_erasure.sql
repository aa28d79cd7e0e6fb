SELECT
    model, customer_id, erased,
    count(*) AS row_count,
    count(coalesce(email, phone)) FILTER (NOT erased) AS contact_count,
    sum(coalesce(total_spend, 0))::DECIMAL(38, 2) AS total_spend
FROM (
    SELECT *, coalesce(customer_id IN (
        SELECT customer_id FROM silver_customers
        EXCEPT
        SELECT customer_id FROM silver_orders WHERE order_date >= '2024-04-01'
    ), false) AS erased
    FROM (
        SELECT
            model, {{id rec ->> 'customer_id'}} AS customer_id, {{email rec ->> 'email'}} AS email,
            {{phone rec ->> 'phone'}} AS phone, {{number rec ->> 'total_spend'}} AS total_spend
        FROM (
            SELECT 'bronze_customers' AS model, rec FROM current_records WHERE feed = 'customers'
            UNION ALL
            SELECT 'snapshot_customers', rec FROM latest_raw_records
            WHERE feed = 'customers' AND entity_id IS NOT NULL
        )
        UNION ALL
        SELECT 'silver_customers', customer_id, email, phone, total_spend FROM silver_customers
    )
)
GROUP BY ALL
