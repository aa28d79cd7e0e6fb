SELECT
    supplier_key, supplier_id, supplier_name,
    quantity AS total_purchased_quantity,
    total AS all_supplier_purchased_quantity,
    share AS supplier_purchase_share_percentage,
    if(share >= 50, 'Very High', if(share >= 30, 'High', if(share >= 15, 'Medium', 'Low')))
        AS supplier_concentration_risk
FROM (
    SELECT
        supplier_key, supplier_id, supplier_name,
        sum(purchased_quantity)::BIGINT AS quantity,
        (sum(quantity) OVER ())::BIGINT AS total,
        if(total > 0, 100 * quantity / total, NULL) AS share
    FROM described_inventory
    GROUP BY supplier_key, supplier_id, supplier_name
)
