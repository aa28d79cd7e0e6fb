SELECT
    season, day_of_week, day_name, holiday_flag,
    count(DISTINCT full_date) AS day_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount), 0) AS revenue,
    revenue::DOUBLE / day_count AS average_daily_revenue
FROM dim_date
LEFT JOIN sold_items ON order_date = full_date
GROUP BY season, day_of_week, day_name, holiday_flag
