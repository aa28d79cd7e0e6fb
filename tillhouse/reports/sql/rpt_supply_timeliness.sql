SELECT
    *,
    if(supply_status = 'On Time', inventory_snapshot_count, 0) AS on_time_snapshot_count,
    if(supply_status = 'Delayed', inventory_snapshot_count, 0) AS delayed_snapshot_count,
    if(supply_status = 'On Time', 100, 0)::DECIMAL(5, 2) AS on_time_percentage,
    if(supply_status = 'Delayed', 100, 0)::DECIMAL(5, 2) AS delayed_percentage
FROM (
    SELECT
        supplier_key, supplier_id, supplier_name, supplier_type,
        store_key, store_id, store_name, region, store_type,
        date_key, full_date, year, month, quarter,
        if(snapshot_gap_flag, 'Delayed', 'On Time') AS supply_status,
        count(DISTINCT inventory_key) AS inventory_snapshot_count,
        sum(purchased_quantity)::BIGINT AS total_purchased_quantity,
        sum(sold_quantity)::BIGINT AS total_sold_quantity,
        sum(ending_stock)::BIGINT AS total_ending_inventory,
        sum(inventory_value) AS total_inventory_value,
        avg(snapshot_gap_days) AS average_snapshot_gap_days
    FROM described_inventory
    GROUP BY ALL
)
