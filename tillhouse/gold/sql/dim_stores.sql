SELECT
    md5({{key_part store_id}}) AS store_key, store_id, store_name, standardized_address AS address,
    region, store_type, opening_date, store_size_category AS size_category
FROM silver_stores
