SELECT
    md5({{key_part raw_id}} || '-' || {{key_part source_snapshot_date}}) AS product_history_key,
    entity_id AS product_id, source_snapshot_date, source_file,
    {{pascal rec ->> 'name'}} AS product_name,
    concat_ws(' - ', {{id rec ->> 'name'}}, {{id rec ->> 'short_description'}}, {{id specs}})
        AS full_description,
    {{trimmed['.,;:/()&%-] rec ->> 'short_description'}} AS short_description,
    {{trimmed['.,;:/()&%_=-] specs}} AS technical_specs,
    {{pascal rec ->> 'category'}} AS category,
    {{pascal rec ->> 'subcategory'}} AS subcategory,
    {{pascal rec ->> 'product_line'}} AS product_line,
    concat_ws(' > ', nullif(category, ''), nullif(subcategory, ''), nullif(product_line, ''))
        AS product_hierarchy,
    {{title rec ->> 'brand'}} AS brand,
    {{title rec ->> 'color'}} AS color,
    {{title rec ->> 'size'}} AS size,
    {{money rec ->> 'unit_price'}} AS unit_price,
    {{money rec ->> 'cost_price'}} AS cost_price,
    if(unit_price > 0, 100 * (unit_price::DOUBLE - cost_price) / unit_price, NULL)
        AS profit_margin_percentage,
    {{whole rec ->> 'stock_quantity'}} AS stock_quantity,
    {{whole rec ->> 'reorder_level'}} AS reorder_level,
    stock_quantity < reorder_level AS low_stock_flag,
    {{id rec ->> 'supplier_id'}} AS supplier_id,
    {{trimmed {{sorted_text rec -> 'dimensions'}} }} AS dimensions,
    {{weight regexp_replace(rec ->> 'weight', '[^0-9.-]', '', 'g')}} AS weight_kg,
    {{trimmed rec ->> 'warranty_period'}} AS warranty_period,
    {{flag rec ->> 'is_featured'}} AS is_featured,
    {{date rec ->> 'launch_date'}} AS launch_date,
    {{date rec ->> 'last_modified_date'}} AS last_modified_date
FROM (
    SELECT
        *,
        {{file_date source_file}} AS source_snapshot_date,
        {{sorted_text rec -> 'technical_specs'}} AS specs
    FROM current_records
    WHERE feed = 'products'
    QUALIFY filed = max(filed) OVER (PARTITION BY entity_id, source_snapshot_date)
)
