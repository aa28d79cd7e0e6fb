SELECT
    feed, source_file, row_num, file_last_modified, len(elements)::INTEGER AS record_count,
    TIMESTAMP '2024-10-01' AS loaded_at, 'run-20241001T000000' AS batch_id
FROM current_documents
