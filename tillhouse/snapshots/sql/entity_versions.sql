-- The versions after three runs. An entity's states in the runs are a, b and c.
WITH june AS (FROM latest_raw_records BEFORE '2024-06-01'),
august AS (FROM latest_raw_records BEFORE '2024-08-01'),
states AS (
    SELECT
        feed, entity_id, a, b, c,
        b.entity_id IS NOT NULL
            AND (a.entity_id IS NULL OR coalesce(b.updated_at > a.updated_at, false)) AS b_opens,
        c.entity_id IS NOT NULL AND (
            b.entity_id IS NULL
            OR coalesce(c.updated_at > if(b_opens, b.updated_at, a.updated_at), false)
        ) AS c_opens,
        CASE WHEN b.entity_id IS NULL THEN TIMESTAMP '2024-08-01' WHEN b_opens THEN b.updated_at END
            AS closed_by_b,
        CASE WHEN c.entity_id IS NULL THEN TIMESTAMP '2024-10-01' WHEN c_opens THEN c.updated_at END
            AS closed_by_c
    FROM june AS a
    FULL JOIN august AS b USING (feed, entity_id)
    FULL JOIN latest_raw_records AS c USING (feed, entity_id)
    WHERE feed <> 'orders'
)
SELECT
    unnest(a), TIMESTAMP '2024-06-01' AS opened_at, coalesce(closed_by_b, closed_by_c) AS valid_to
FROM states WHERE a.entity_id IS NOT NULL
UNION ALL SELECT unnest(b), TIMESTAMP '2024-08-01', closed_by_c FROM states WHERE b_opens
UNION ALL SELECT unnest(c), TIMESTAMP '2024-10-01', NULL FROM states WHERE c_opens
