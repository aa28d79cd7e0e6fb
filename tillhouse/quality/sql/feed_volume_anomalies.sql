WITH busy AS (
    SELECT feed, file_last_modified::DATE AS landing_date, sum(len(elements)) AS records
    FROM parsed_deliveries
    GROUP BY ALL
),
days AS (
    SELECT
        feed,
        unnest(generate_series(min(landing_date), max(landing_date), INTERVAL 1 DAY))::DATE
            AS landing_date
    FROM busy
    GROUP BY feed
)
SELECT
    feed, landing_date, coalesce(records, 0)::BIGINT AS record_count,
    if(count(*) OVER past = 14, avg(record_count) OVER past, NULL) AS baseline_mean,
    if(count(*) OVER past = 14, stddev_samp(record_count) OVER past, NULL) AS baseline_stddev,
    (abs(record_count - baseline_mean) > 3 * baseline_stddev + 1e-9) IS TRUE AS is_anomaly
FROM days
LEFT JOIN busy USING (feed, landing_date)
WINDOW past AS (PARTITION BY feed ORDER BY landing_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
