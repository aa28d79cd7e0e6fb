WITH contacts AS (
    SELECT
        feed, entity_id, field,
        CASE
            WHEN field <> 'postal'
                THEN if(feed = 'suppliers', rec -> 'contact_information', rec) ->> field
            WHEN feed = 'customers' THEN rec ->> '$.address.zip_code'
            WHEN feed = 'suppliers'
                THEN string_split(rec ->> '$.contact_information.address', ',')[4]
            ELSE coalesce(
                rec ->> '$.address.zip_code', rec ->> '$.address.postal_code',
                rec ->> 'zip_code', rec ->> 'postal_code'
            )
        END AS raw_value
    FROM newest_records
    JOIN (
        VALUES
            ('customers', 'email'), ('customers', 'phone'), ('customers', 'postal'),
            ('employees', 'email'), ('employees', 'phone'),
            ('suppliers', 'email'), ('suppliers', 'phone'), ('suppliers', 'postal'),
            ('stores', 'postal')
    ) AS fields(feed, field) USING (feed)
    WHERE entity_id IS NOT NULL
)
SELECT *, if({{id raw_value}} IS NULL, 'missing', 'invalid') AS problem
FROM contacts
WHERE CASE field
    WHEN 'email' THEN {{email raw_value}}
    WHEN 'phone' THEN {{phone raw_value}}
    ELSE {{postal raw_value}}
END IS NULL
