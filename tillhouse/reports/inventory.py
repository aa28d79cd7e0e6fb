"""Reports on stock value and turnover."""

from __future__ import annotations

from tillhouse.reports.fragments import date_join, dimension_join, money

_PRODUCT_JOIN = dimension_join("product", "product_name", "category", "subcategory")

# Ending stock and its value. A product's whole stock is shown at each of its stores.
INVENTORY_VALUATION = f"""
SELECT
    date_key, full_date, product_key, product_id, product_name, category, subcategory,
    store_key, store_id, store_name, supplier_key, supplier_id, supplier_name,
    ending_stock, inventory_value
FROM {{fact_inventory}}
{date_join("full_date")}
{_PRODUCT_JOIN}
{dimension_join("store", "store_name")}
{dimension_join("supplier", "supplier_name")}
"""

# The turnover ratio and its class per product, store and day.
STOCK_TURNOVER = f"""
SELECT
    product_key, product_id, product_name, category, subcategory, store_key, store_id, store_name,
    date_key, full_date, sold_quantity, beginning_stock, ending_stock, stock_turnover_ratio,
    CASE
        WHEN stock_turnover_ratio IS NULL THEN 'No Turnover Data'
        WHEN stock_turnover_ratio = 0 THEN 'No Movement'
        WHEN stock_turnover_ratio >= 1 THEN 'High Turnover'
        ELSE 'Low Turnover'
    END AS turnover_category
FROM {{fact_inventory}}
{_PRODUCT_JOIN}
{dimension_join("store", "store_name")}
{date_join("full_date")}
"""

# Products classed by the quartile of their mean turnover. Means are compared to nine places, so the
# order in which they were summed cannot move a product.
#
# No task ranks all products. A product's place is its place in its cell (equal means and equal
# leading digits of the key), plus the products in earlier cells of its band, plus those in earlier
# bands. Bands are steps of a 64th in the logarithm, so there are a few thousand at most. The cell's
# window orders by every measure so that all branches need the same columns and share one scan.
# Grouping the offsets shows that a cell has one, so a reader who needs no class ranks nothing.
SLOW_AND_FAST_MOVERS = f"""
WITH totals AS (
    SELECT
        product_key, try_sum(sold_quantity) AS sold, avg(stock_turnover_ratio) AS mean,
        {money("inventory_value")} AS worth,
        round(avg(stock_turnover_ratio), 9) AS level, left(product_key, 3) AS digits
    FROM {{fact_inventory}}
    GROUP BY product_key
), in_cells AS (
    SELECT *, row_number() OVER cell AS place, count(*) OVER (PARTITION BY level, digits) AS size
    FROM totals
    WINDOW cell AS (PARTITION BY level, digits ORDER BY product_key, sold, mean, worth)
), cells AS (
    SELECT level, digits, size,
        coalesce(floor(64 * sign(level) * log1p(1e9 * abs(level))), 1000000) AS band
    FROM in_cells
    WHERE place = 1
), bands AS (
    SELECT products, inline(transform(sizes, own -> struct(
        own.band AS band,
        aggregate(sizes, 0L, (sum, other) -> sum + if(other.band < own.band, other.size, 0)) AS lead
    )))
    FROM (
        SELECT collect_list(struct(band, size)) AS sizes, sum(size) AS products
        FROM (SELECT band, sum(size) AS size FROM cells GROUP BY band)
    )
), offsets AS (
    SELECT /*+ BROADCAST(bands) */ struct(level, digits) AS cell, products,
        lead + sum(size) OVER (PARTITION BY band ORDER BY level, digits) - size AS lead
    FROM cells LEFT JOIN bands USING (band)
)
SELECT
    product_key, product_id, product_name, category, subcategory, sold AS total_sold_quantity,
    mean AS average_stock_turnover_ratio, worth AS total_inventory_value,
    CASE
        WHEN mean IS NULL THEN 'No Movement'
        WHEN lead + place <= (products + 3) DIV 4 THEN 'Slow-Moving'
        WHEN lead + place > products - products DIV 4 THEN 'Fast-Moving'
        ELSE 'Medium-Moving'
    END AS product_movement_category
FROM in_cells
LEFT JOIN (
    SELECT cell, first(products) AS products, first(lead) AS lead FROM offsets GROUP BY cell
) ON cell = struct(level, digits)
{_PRODUCT_JOIN}
"""
