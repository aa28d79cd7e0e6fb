WITH spellings AS (
    SELECT feed || '.' || path AS field, rec ->> ('$.' || path) AS raw_value, count(*) AS records
    FROM current_records
    JOIN (
        VALUES
            ('customers', 'last_name'), ('customers', 'address.street'),
            ('customers', 'address.city'), ('customers', 'loyalty_tier'),
            ('products', 'name'), ('products', 'category'), ('products', 'brand'),
            ('campaigns', 'campaign_type')
    ) AS fields(feed, path) USING (feed)
    GROUP BY ALL
)
SELECT
    field, raw_value,
    CASE
        WHEN field = 'customers.last_name' THEN {{title['-] raw_value}}
        WHEN field LIKE 'customers.address.%' THEN {{title raw_value}}
        WHEN field = 'customers.loyalty_tier' THEN {{upper raw_value}}
        WHEN field = 'products.brand' THEN {{title['&.-] raw_value}}
        WHEN field = 'campaigns.campaign_type' THEN {{title['&/-] raw_value}}
        ELSE {{pascal raw_value}}
    END AS standard_value,
    records AS record_count,
    count(*) OVER (PARTITION BY field, standard_value) AS spelling_count
FROM spellings
WHERE raw_value IS NOT NULL
