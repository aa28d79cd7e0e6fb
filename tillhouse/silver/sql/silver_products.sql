SELECT
    entity_id AS product_id, source_file, row_num,
    {{pascal rec ->> 'name'}} AS product_name,
    {{trimmed['.,;:/()&%-] rec ->> 'short_description'}} AS short_description,
    {{trimmed['.,;:/()&%_=-] {{sorted_text rec -> 'technical_specs'}} }} AS technical_specs,
    {{pascal rec ->> 'category'}} AS category,
    {{pascal rec ->> 'subcategory'}} AS subcategory,
    {{pascal rec ->> 'product_line'}} AS product_line,
    {{title['&.-] rec ->> 'brand'}} AS brand,
    {{title['&/-] rec ->> 'color'}} AS color,
    {{trimmed['.-] rec ->> 'size'}} AS size,
    {{id rec ->> 'supplier_id'}} AS supplier_id,
    {{money rec ->> 'unit_price'}} AS unit_price,
    {{money rec ->> 'cost_price'}} AS cost_price,
    coalesce({{whole rec ->> 'stock_quantity'}}, 0) AS stock_quantity,
    coalesce({{whole rec ->> 'reorder_level'}}, 0) AS reorder_level,
    {{date rec ->> 'last_modified_date'}} AS last_modified_date,
    concat_ws(
        ' - ', nullif(product_name, ''), nullif(short_description, ''), nullif(technical_specs, '')
    ) AS product_full_description,
    concat_ws(' > ', nullif(category, ''), nullif(subcategory, ''), nullif(product_line, ''))
        AS product_hierarchy,
    if(unit_price > 0, 100 * (unit_price::DOUBLE - cost_price) / unit_price, NULL)
        AS profit_margin_percentage,
    stock_quantity < reorder_level AS low_stock_flag
FROM newest_records
WHERE feed = 'products'
