WITH fields AS (
    SELECT feed, unnest(names) AS field, kind
    FROM (
        VALUES
            ('orders', 'time', ['order_date']),
            ('orders', 'date', ['shipping_date', 'delivery_date', 'estimated_delivery_date']),
            ('orders', 'number', ['discount_amount', 'order_items.discount_amount']),
            ('orders', 'money', ['shipping_cost', 'tax_amount']),
            ('orders', 'money', ['order_items.unit_price', 'order_items.cost_price']),
            ('orders', 'whole', ['order_items.quantity']),
            ('products', 'money', ['unit_price', 'cost_price']),
            ('products', 'whole', ['stock_quantity', 'reorder_level']),
            ('products', 'date', ['launch_date', 'last_modified_date']),
            ('customers', 'whole', ['total_purchases']),
            ('customers', 'number', ['total_spend']),
            ('customers', 'date', ['birth_date', 'registration_date']),
            ('customers', 'date', ['last_purchase_date', 'last_modified_date']),
            ('employees', 'date', ['hire_date']),
            ('employees', 'number', ['salary']),
            ('employees', 'time', ['last_modified_date']),
            ('campaigns', 'date', ['start_date', 'end_date']),
            ('campaigns', 'money', ['budget', 'total_cost', 'total_revenue']),
            ('campaigns', 'number', ['roi_calculation']),
            ('campaigns', 'time', ['last_modified_date']),
            ('stores', 'number', ['size_sq_ft']),
            ('stores', 'date', ['opening_date']),
            ('stores', 'money', ['sales_target', 'current_sales']),
            ('stores', 'whole', ['employee_count']),
            ('stores', 'time', ['last_modified_date']),
            ('suppliers', 'time', ['last_modified_date'])
    ) AS declared(feed, kind, names)
),
holders AS (
    SELECT feed, false AS is_item, rec AS holder FROM current_records
    UNION ALL
    SELECT feed, true, unnest(rec -> '$.order_items[*]') FROM current_records WHERE feed = 'orders'
),
texts AS (
    SELECT
        f.*, is_item,
        {{id holder ->> replace(field, 'order_items.', '')}} AS content,
        CASE
            WHEN kind IN ('date', 'time') THEN {{time content}} IS NOT NULL
            WHEN kind = 'money' THEN {{money content}} IS NOT NULL
            WHEN kind = 'whole' THEN {{whole content}} IS NOT NULL
            WHEN field LIKE '%discount_amount' THEN {{rate content}} IS NOT NULL
            WHEN field = 'roi_calculation' THEN {{ratio content}} IS NOT NULL
            ELSE {{number content}} IS NOT NULL
        END AS readable
    FROM fields AS f
    LEFT JOIN holders AS h ON h.feed = f.feed AND is_item = (field LIKE 'order_items.%')
)
SELECT
    feed, field, kind,
    count(is_item) AS total_count,
    count(is_item) - count(content) AS missing_count,
    count(content) FILTER (NOT readable) AS unreadable_count,
    count(*) FILTER (readable) AS readable_count
FROM texts
GROUP BY ALL
