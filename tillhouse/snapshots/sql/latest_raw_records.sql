SELECT
    feed, raw_id AS entity_id, {{time rec ->> 'last_modified_date'}} AS updated_at,
    source_file, row_num, position, rec
FROM current_records
QUALIFY row_number() OVER (
    PARTITION BY feed, raw_id ORDER BY updated_at DESC NULLS FIRST, filed DESC
) = 1
