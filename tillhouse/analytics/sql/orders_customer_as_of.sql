SELECT
    order_id, customer_id, order_datetime, updated_at AS valid_from,
    {{upper rec ->> 'loyalty_tier'}} AS loyalty_tier,
    {{upper rec ->> '$.address.state'}} AS state
FROM silver_orders
LEFT JOIN entity_versions
    ON feed = 'customers' AND entity_id = customer_id
    AND updated_at <= order_datetime AND coalesce(valid_to, 'infinity') > order_datetime
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY opened_at DESC) = 1
