-- The winning record of each entity. Records without an id compete within their document.
SELECT * FROM current_records
QUALIFY row_number() OVER (
    PARTITION BY feed, entity_id, if(entity_id IS NULL, source_file || ':' || row_num, '')
    ORDER BY
        CASE
            WHEN feed = 'orders' THEN {{time rec ->> 'order_date'}}
            WHEN feed IN ('customers', 'products') THEN {{date rec ->> 'last_modified_date'}}
            ELSE {{time rec ->> 'last_modified_date'}}
        END DESC NULLS LAST,
        filed DESC
) = 1
