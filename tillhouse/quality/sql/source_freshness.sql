SELECT
    feed, checked_at, newest_file_at,
    floor((epoch_us(checked_at) - epoch_us(newest_file_at)) / 1e6)::BIGINT AS age_seconds,
    if(feed = 'products', 12, 1) AS warn_after_days,
    CASE
        WHEN age_seconds <= warn_after_days * 86400 THEN 'pass'
        WHEN age_seconds <= 200 * 86400 THEN 'warn'
        ELSE 'error'
    END AS status
FROM unnest(['orders', 'products', 'customers', 'employees', 'stores', 'suppliers', 'campaigns'])
    AS feeds(feed)
CROSS JOIN unnest(['2024-10-01', '2024-10-08', '2025-04-10']::TIMESTAMP[]) AS times(checked_at)
LEFT JOIN (SELECT feed, max(file_last_modified) AS newest_file_at FROM deliveries GROUP BY feed)
    USING (feed)
