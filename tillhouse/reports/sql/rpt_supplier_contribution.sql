SELECT
    supplier_key, supplier_id, supplier_name, category,
    quantity AS supplier_purchased_quantity,
    total AS total_category_purchased_quantity,
    if(total > 0, 100 * quantity / total, NULL) AS supplier_contribution_percentage
FROM (
    SELECT
        supplier_key, supplier_id, supplier_name, category,
        sum(purchased_quantity)::BIGINT AS quantity,
        if(category IS NULL, NULL, sum(quantity) OVER (PARTITION BY category))::BIGINT AS total
    FROM described_inventory
    GROUP BY supplier_key, supplier_id, supplier_name, product_key, category
)
