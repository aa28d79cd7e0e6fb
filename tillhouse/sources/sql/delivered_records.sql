-- The records of all deliveries, numbered in file order and in arrival order.
SELECT
    *,
    row_number() OVER (ORDER BY source_file, row_num, position) AS filed,
    row_number() OVER (ORDER BY file_last_modified, source_file, row_num, position) AS arrived,
    rec ->> ('$.' || feed[:-2] || '_id') AS raw_id
FROM (
    SELECT
        feed, source_file, row_num, file_last_modified, is_current,
        generate_subscripts(elements, 1)::INTEGER AS position,
        unnest(elements) AS rec
    FROM parsed_deliveries
)
