SELECT
    c.campaign_id, budget, total_revenue AS claimed_revenue,
    sum(if(order_date BETWEEN start_date AND end_date, total_amount, 0)) AS attributed_revenue,
    coalesce(sum(total_amount), 0) - attributed_revenue AS outside_window_revenue,
    claimed_revenue - attributed_revenue AS revenue_gap,
    if(budget > 0, 100 * (attributed_revenue - budget)::DOUBLE / budget, NULL) AS attributed_roi
FROM silver_campaigns AS c
LEFT JOIN silver_orders AS o ON o.campaign_id = c.campaign_id AND order_id IS NOT NULL
WHERE c.campaign_id IS NOT NULL
GROUP BY c.campaign_id, budget, total_revenue
