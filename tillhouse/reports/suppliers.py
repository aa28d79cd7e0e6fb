"""Reports on supplier contribution, concentration risk and supply timeliness."""

from __future__ import annotations

from tillhouse.reports.fragments import date_join, dimension_join, money, percentage

_SUPPLIER_JOIN = dimension_join("supplier", "supplier_name")

# Each supplier's share of a category's purchases, with one row per product supplied. The struct
# join key is null-safe, which keeps both plan branches identical so the fact table is aggregated
# only once. The REBALANCE hint lets a skewed category be split across tasks.
SUPPLIER_CONTRIBUTION = f"""
WITH supplied AS (
    SELECT supplier_key, category, quantity
    FROM (
        SELECT supplier_key, product_key, try_sum(purchased_quantity) AS quantity
        FROM {{fact_inventory}}
        GROUP BY supplier_key, product_key
    )
    {dimension_join("product", "category")}
), categories AS (
    SELECT /*+ REBALANCE */ struct(category) AS name,
        if(category IS NULL, NULL, try_sum(quantity)) AS total
    FROM supplied
    GROUP BY category
)
SELECT
    supplier_key, supplier_id, supplier_name, category,
    quantity AS supplier_purchased_quantity,
    total AS total_category_purchased_quantity,
    {percentage("quantity", "total")} AS supplier_contribution_percentage
FROM supplied
LEFT JOIN categories ON name = struct(category)
{_SUPPLIER_JOIN}
"""

# Each supplier's share of all purchases and the resulting concentration risk level.
SUPPLIER_CONCENTRATION_RISK = f"""
WITH supplied AS (
    SELECT supplier_key, try_sum(purchased_quantity) AS quantity
    FROM {{fact_inventory}}
    GROUP BY supplier_key
), shares AS (
    SELECT *, {percentage("quantity", "everything")} AS share
    FROM (SELECT *, (SELECT try_sum(quantity) FROM supplied) AS everything FROM supplied)
)
SELECT
    supplier_key, supplier_id, supplier_name,
    quantity AS total_purchased_quantity,
    everything AS all_supplier_purchased_quantity,
    share AS supplier_purchase_share_percentage,
    CASE
        WHEN share >= 50 THEN 'Very High'
        WHEN share >= 30 THEN 'High'
        WHEN share >= 15 THEN 'Medium'
        ELSE 'Low'
    END AS supplier_concentration_risk
FROM shares
{_SUPPLIER_JOIN}
"""

# Stock snapshots per supplier, store and day. A snapshot after a gap counts as delayed. The fact
# table has one row per inventory key, so count(*) avoids the shuffle of a distinct count.
SUPPLY_TIMELINESS = f"""
SELECT
    supplier_key, supplier_id, supplier_name, supplier_type,
    store_key, store_id, store_name, region, store_type, date_key, full_date, year, month, quarter,
    supply_status, snapshots AS inventory_snapshot_count, total_purchased_quantity,
    total_sold_quantity, total_ending_inventory, total_inventory_value, average_snapshot_gap_days,
    on_time AS on_time_snapshot_count,
    late AS delayed_snapshot_count,
    CAST({percentage("on_time", "snapshots")} AS decimal(5,2)) AS on_time_percentage,
    CAST({percentage("late", "snapshots")} AS decimal(5,2)) AS delayed_percentage
FROM (
    SELECT
        supplier_key, store_key, date_key,
        if(snapshot_gap_flag, 'Delayed', 'On Time') AS supply_status,
        count(*) AS snapshots,
        try_sum(purchased_quantity) AS total_purchased_quantity,
        try_sum(sold_quantity) AS total_sold_quantity,
        try_sum(ending_stock) AS total_ending_inventory,
        {money("inventory_value")} AS total_inventory_value,
        avg(snapshot_gap_days) AS average_snapshot_gap_days,
        count_if(NOT snapshot_gap_flag) AS on_time,
        count_if(snapshot_gap_flag) AS late
    FROM {{fact_inventory}}
    GROUP BY ALL
)
{dimension_join("supplier", "supplier_name", "supplier_type")}
{dimension_join("store", "store_name", "region", "store_type")}
{date_join("full_date", "year", "month", "quarter")}
"""
