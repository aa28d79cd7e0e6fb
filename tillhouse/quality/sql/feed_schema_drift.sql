WITH RECURSIVE nodes(feed, landed_at, path, content) AS (
    SELECT feed, file_last_modified, NULL::VARCHAR, rec
    FROM delivered_records
    WHERE json_type(rec) = 'OBJECT'
    UNION ALL
    SELECT feed, landed_at, if(is_list, path || '[]', concat_ws('.', path, name)), child
    FROM (
        SELECT
            feed, landed_at, path,
            json_type(content) = 'ARRAY' AS is_list,
            unnest(json_keys(content)) AS name,
            unnest(list_concat(content -> '$.*', content -> '$[*]')) AS child
        FROM nodes
    )
)
SELECT
    feed, path,
    CASE json_type(content)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(json_type(content))
    END AS json_type,
    count(*) AS value_count, min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
