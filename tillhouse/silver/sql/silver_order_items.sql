SELECT
    md5({{key_part order_id}} || '-' || item_number) AS order_item_key,
    * EXCLUDE (filed),
    (discount_percentage::DECIMAL(30, 6) * 0.01)::DECIMAL(18, 8) AS discount_rate
FROM record_items
QUALIFY row_number() OVER (
    PARTITION BY order_id, item_number ORDER BY order_date DESC NULLS LAST, filed DESC
) = 1
