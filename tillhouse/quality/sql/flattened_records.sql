SELECT
    feed, source_file, row_num, position, entity_id,
    if(json_type(rec) = 'OBJECT', len(json_keys(rec)), NULL)::INTEGER AS field_count, rec
FROM current_records
