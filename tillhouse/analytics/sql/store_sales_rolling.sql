SELECT
    store_id, full_date,
    sum(if(order_date = full_date, amount, 0)) AS revenue,
    sum(if(full_date - order_date BETWEEN 0 AND 6, amount, 0)) AS revenue_7_days,
    sum(if(full_date - order_date BETWEEN 0 AND 27, amount, 0)) AS revenue_28_days,
    sum(if(order_date BETWEEN date_trunc('month', full_date) AND full_date, amount, 0))
        AS revenue_month_to_date
FROM sold_items
CROSS JOIN dim_date
WHERE store_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY store_id, full_date
