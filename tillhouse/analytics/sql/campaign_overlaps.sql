WITH windows AS (
    SELECT campaign_id, target_audience_segment, start_date, end_date
    FROM dim_campaigns
    WHERE campaign_id IS NOT NULL AND target_audience_segment <> '' AND start_date <= end_date
)
SELECT
    a.*,
    count(b.campaign_id) AS overlapping_campaigns,
    count(*) FILTER (a.start_date BETWEEN b.start_date AND b.end_date) AS running_at_start
FROM windows AS a
LEFT JOIN windows AS b
    ON a.target_audience_segment = b.target_audience_segment AND a.campaign_id <> b.campaign_id
    AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY ALL
