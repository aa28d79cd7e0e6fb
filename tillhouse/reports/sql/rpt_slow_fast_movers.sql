SELECT
    *,
    if(
        average_stock_turnover_ratio IS NULL,
        'No Movement',
        ['Slow-Moving', 'Medium-Moving', 'Medium-Moving', 'Fast-Moving'][
            ntile(4) OVER (ORDER BY round(average_stock_turnover_ratio, 9) NULLS LAST, product_key)
        ]
    ) AS product_movement_category
FROM (
    SELECT
        product_key, product_id, product_name, category, subcategory,
        sum(sold_quantity)::BIGINT AS total_sold_quantity,
        avg(stock_turnover_ratio) AS average_stock_turnover_ratio,
        sum(inventory_value) AS total_inventory_value
    FROM described_inventory
    GROUP BY ALL
)
