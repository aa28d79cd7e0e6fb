SELECT
    * EXCLUDE (days),
    days[(len(days) + 1) // 2]::INTEGER AS median_delivery_days,
    days[(9 * len(days) + 9) // 10]::INTEGER AS p90_delivery_days,
    (rank() OVER (PARTITION BY region, month ORDER BY profit_amount DESC))::INTEGER
        AS region_profit_rank
FROM (
    SELECT
        store_id, date_trunc('month', order_date)::DATE AS month, region,
        count(*) AS order_count,
        count(*) FILTER (profit_amount < 0) AS loss_order_count,
        sum(profit_amount) AS profit_amount,
        avg(CASE delivery_status WHEN 'On Time' THEN 100 WHEN 'Delayed' THEN 0 END)
            AS on_time_percentage,
        count(*) FILTER (delivery_status = 'Potentially Delayed') AS overdue_count,
        list_sort(list(delivery_date - order_date) FILTER (delivery_date IS NOT NULL)) AS days
    FROM silver_orders
    LEFT JOIN silver_stores USING (store_id)
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
