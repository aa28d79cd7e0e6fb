SELECT
    entity_id AS supplier_id, source_file, row_num,
    {{title['&.,/-] rec ->> 'supplier_name'}} AS supplier_name,
    {{title['-] contact ->> 'contact_person'}} AS contact_name,
    {{email contact ->> 'email'}} AS email,
    email IS NULL AS invalid_email_flag,
    {{phone contact ->> 'phone'}} AS phone,
    phone IS NULL AS invalid_phone_flag,
    {{trimmed contact ->> 'address'}} AS raw_address,
    {{trimmed pieces[1]}} AS street,
    {{title pieces[2]}} AS city,
    {{upper pieces[3]}} AS state,
    {{postal pieces[4]}} AS postal_code,
    postal_code IS NULL AS invalid_postal_code_flag,
    {{upper pieces[5]}} AS country,
    concat_ws(
        ', ', nullif(street, ''), nullif(city, ''), nullif(state, ''), {{id pieces[4]}},
        nullif(country, '')
    ) AS standardized_address,
    {{title rec ->> 'payment_terms'}} AS payment_terms,
    {{title['&/-] rec ->> 'supplier_type'}} AS supplier_type,
    {{time rec ->> 'last_modified_date'}} AS last_modified_date
FROM (
    SELECT
        *,
        rec -> 'contact_information' AS contact,
        string_split((contact ->> 'address') || ',,,,', ',') AS pieces
    FROM newest_records
    WHERE feed = 'suppliers'
)
