SELECT
    entity_id AS store_id, source_file, row_num,
    {{pascal coalesce(rec ->> 'store_name', rec ->> 'name')}} AS store_name,
    {{title['#.,/-] coalesce(rec ->> '$.address.street', rec ->> 'street')}} AS street,
    {{title['-] coalesce(rec ->> '$.address.city', rec ->> 'city')}} AS city,
    {{upper coalesce(rec ->> '$.address.state', rec ->> 'state')}} AS state,
    {{upper coalesce(rec ->> '$.address.country', rec ->> 'country')}} AS country,
    {{postal postal_text}} AS postal_code,
    postal_code IS NULL AS invalid_postal_code_flag,
    concat_ws(
        ', ', nullif(street, ''), nullif(city, ''), nullif(state, ''), {{id postal_text}},
        nullif(country, '')
    ) AS standardized_address,
    {{title['&/-] rec ->> 'region'}} AS region,
    {{title['&/-] rec ->> 'store_type'}} AS store_type,
    coalesce({{number rec ->> 'size_sq_ft'}}, 0) AS size_sq_ft,
    {{date rec ->> 'opening_date'}} AS opening_date,
    coalesce({{money rec ->> 'sales_target'}}, 0) AS sales_target,
    coalesce({{money rec ->> 'current_sales'}}, 0) AS current_sales,
    coalesce({{whole rec ->> 'employee_count'}}, 0) AS employee_count,
    {{time rec ->> 'last_modified_date'}} AS last_modified_date,
    if(size_sq_ft > 10000, 'Large', if(size_sq_ft >= 5000, 'Medium', 'Small'))
        AS store_size_category,
    if(opening_date <= '2024-10-01', 2024 - year(opening_date), NULL)::INTEGER AS store_age_years,
    if(sales_target > 0, 100 * current_sales::DOUBLE / sales_target, NULL)
        AS sales_target_achievement_percentage,
    if(size_sq_ft > 0, current_sales::DOUBLE / size_sq_ft, NULL) AS revenue_per_sq_ft,
    if(employee_count > 0, current_sales::DOUBLE / employee_count, NULL) AS employee_efficiency,
    coalesce(round(sales_target_achievement_percentage, 11) < 90, false) AS performance_issue_flag
FROM (
    SELECT
        *,
        coalesce(
            rec ->> '$.address.zip_code', rec ->> '$.address.postal_code',
            rec ->> 'zip_code', rec ->> 'postal_code'
        ) AS postal_text
    FROM newest_records
    WHERE feed = 'stores'
)
