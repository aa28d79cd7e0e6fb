SELECT
    entity_id AS customer_id, source_file, row_num,
    {{title['-] rec ->> 'first_name'}} AS first_name,
    {{title['-] rec ->> 'last_name'}} AS last_name,
    trim(concat_ws(' ', first_name, last_name), ' ') AS full_name,
    {{email rec ->> 'email'}} AS email,
    email IS NULL AS invalid_email_flag,
    {{phone rec ->> 'phone'}} AS phone,
    phone IS NULL AS invalid_phone_flag,
    {{title rec ->> '$.address.street'}} AS street,
    {{title rec ->> '$.address.city'}} AS city,
    {{upper rec ->> '$.address.state'}} AS state,
    {{upper rec ->> '$.address.country'}} AS country,
    {{trimmed rec ->> '$.address.zip_code'}} AS zip_code,
    concat_ws(
        ', ', nullif(street, ''), nullif(city, ''), nullif(state, ''), nullif(zip_code, ''),
        nullif(country, '')
    ) AS standardized_address,
    {{upper rec ->> 'income_bracket'}} AS income_bracket,
    {{title rec ->> 'occupation'}} AS occupation,
    {{upper rec ->> 'loyalty_tier'}} AS loyalty_tier,
    {{upper rec ->> 'preferred_communication'}} AS preferred_communication,
    {{upper rec ->> 'preferred_payment_method'}} AS preferred_payment_method,
    {{flag rec ->> 'marketing_opt_in'}} AS marketing_opt_in,
    {{date rec ->> 'birth_date'}} AS birth_date,
    {{date rec ->> 'registration_date'}} AS registration_date,
    {{date rec ->> 'last_purchase_date'}} AS last_purchase_date,
    {{date rec ->> 'last_modified_date'}} AS last_modified_date,
    coalesce({{whole rec ->> 'total_purchases'}}, 0) AS total_purchases,
    coalesce({{number rec ->> 'total_spend'}}, 0) AS total_spend,
    (2024 - year(birth_date))::INTEGER AS customer_age,
    CASE
        WHEN customer_age BETWEEN 18 AND 35 THEN 'Young'
        WHEN customer_age BETWEEN 36 AND 55 THEN 'Middle-aged'
        WHEN customer_age > 55 THEN 'Senior'
    END AS customer_segment
FROM newest_records
WHERE feed = 'customers'
