SELECT
    feed, source_file, row_num, 0 AS position,
    CASE
        WHEN {{id raw_data}} IS NULL THEN 'empty'
        ELSE if(json_valid(raw_data), 'no_root_array', 'invalid_json')
    END AS reason
FROM current_documents
WHERE elements IS NULL
UNION ALL
SELECT feed, source_file, row_num, position, if(field_count IS NULL, 'not_an_object', 'missing_id')
FROM flattened_records
WHERE entity_id IS NULL
