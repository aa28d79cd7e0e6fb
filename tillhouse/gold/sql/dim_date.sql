SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_key,
    day::DATE AS full_date,
    strftime(day, '%Y')::INTEGER AS year,
    ((month(day) + 2) // 3)::INTEGER AS quarter,
    strftime(day, '%m')::INTEGER AS month,
    strftime(day, '%V')::INTEGER AS week,
    strftime(day, '%w')::INTEGER AS day_of_week,
    strftime(day, '%a') AS day_name,
    -- The US federal holidays of the period.
    date_key IN (20240527, 20240619, 20240704, 20240902) AS holiday_flag,
    ['Winter', 'Spring', 'Summer', 'Fall'][quarter(day + INTERVAL 1 MONTH)] AS season
FROM generate_series(DATE '2024-04-01', DATE '2024-09-27', INTERVAL 1 DAY) AS days(day)
