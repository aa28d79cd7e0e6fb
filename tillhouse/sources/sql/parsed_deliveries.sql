-- The deliveries with their root arrays, and whether each is the latest of its document.
SELECT
    * EXCLUDE (root),
    if(json_type(root) = 'ARRAY', json_extract(root, '$[*]'), NULL) AS elements,
    file_last_modified = max(file_last_modified) OVER document AS is_current,
    min(file_last_modified) OVER document AS first_landed_at
FROM (
    SELECT *, if(json_valid(raw_data), raw_data, NULL) -> ('$.' || feed || '_data') AS root
    FROM deliveries
)
WINDOW document AS (PARTITION BY feed, source_file, row_num)
