"""Inventory per product, store and snapshot date, inferred from stock snapshots and sales.

The product feed reports chain-wide stock. It is repeated for every store that ever had an order
for the product, so stock and inventory value must not be summed across stores.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    lag,
    lit,
    map_from_entries,
    struct,
    try_add,
    try_element_at,
    try_subtract,
    try_sum,
    when,
)

from tillhouse.functions.arithmetic import extended_amount, is_true, zero_if_null, ratio
from tillhouse.functions.keys import surrogate_key
from tillhouse.session import shuffle_parallelism
from tillhouse.silver.order_items import is_sold


def derive_inventory(
    history: DataFrame, items: DataFrame, period: tuple[date, date] | None = None
) -> DataFrame:
    """Derive stock movements per product, store and snapshot date, optionally within ``period``.

    Purchases are inferred as the change in stock plus that day's sales. ``period`` is inclusive.
    Beginning stock still comes from earlier snapshots, and product-store pairs from all orders.

    The output is much larger than either input, so it is never shuffled: window functions run per
    product before the join fans out to stores, and daily sales are pre-aggregated into a map. Best
    sellers do not skew the join, having one row per store on one side and one per day on the other.
    """
    num_partitions = shuffle_parallelism(history.sparkSession)
    is_sale, in_period = is_sold(), lit(True)
    if period:
        history = history.filter(col("source_snapshot_date") <= period[1])
        is_sale &= col("order_date").between(*period)
        in_period = col("inventory_date").between(*period)
    joined = (
        _sales_by_store(items, is_sale, num_partitions)
        .join(
            _with_previous_snapshot(history, num_partitions).filter(in_period),
            "product_id",
        )
        .withColumn(
            "sold_quantity",
            zero_if_null(try_element_at("sold_by_day", "inventory_date")),
        )
    )
    sold = col("sold_quantity")
    beginning = zero_if_null("beginning_stock")
    ending = zero_if_null("ending_stock")
    purchased = try_add(try_subtract(ending, beginning), sold)
    key_columns = [col("product_id"), col("store_id")]
    return joined.select(
        surrogate_key(*key_columns, col("date_text")).alias("inventory_key"),
        *key_columns,
        "inventory_date",
        "beginning_stock",
        purchased.alias("purchased_quantity"),
        "sold_quantity",
        "ending_stock",
        "inventory_value",
        ratio(sold, (beginning.cast("double") + ending) / 2).alias(
            "stock_turnover_ratio"
        ),
        # Each snapshot has a single supplier, so all purchases are attributed to that supplier.
        when(purchased > 0, 100.0)
        .otherwise(0.0)
        .alias("supplier_contribution_percentage"),
        "reorder_level",
        "supplier_id",
        "snapshot_gap_days",
        is_true(col("snapshot_gap_days") > 1).alias("snapshot_gap_flag"),
        is_true(col("ending_stock") < col("reorder_level")).alias("low_stock_flag"),
        is_true(purchased < 0).alias("negative_inferred_purchase_flag"),
    )


def _with_previous_snapshot(history: DataFrame, width: int) -> DataFrame:
    """Add the previous stock level and gap in days to each snapshot. Null dates sort last.

    Date formatting is slow, so the surrogate key's date string is built before the store fan-out.
    """
    snapshot_date = col("source_snapshot_date")
    window = Window.partitionBy("product_id").orderBy(snapshot_date.asc_nulls_last())
    previous_date = lag(snapshot_date).over(window)
    gap_days = when(previous_date.isNull(), 0).otherwise(
        datediff(snapshot_date, previous_date)
    )
    return history.repartition(width, "product_id").select(
        "product_id",
        snapshot_date.alias("inventory_date"),
        snapshot_date.cast("string").alias("date_text"),
        lag("stock_quantity").over(window).alias("beginning_stock"),
        col("stock_quantity").alias("ending_stock"),
        extended_amount("stock_quantity", "cost_price").alias("inventory_value"),
        "reorder_level",
        "supplier_id",
        gap_days.alias("snapshot_gap_days"),
    )


def _sales_by_store(items: DataFrame, is_sale: Column, width: int) -> DataFrame:
    """Build a map of date to quantity sold for each product-store pair that has an order."""
    key_columns = ["product_id", "store_id"]
    map_entry = when(col("day").isNotNull(), struct("day", "quantity"))
    return (
        items.dropna(subset=key_columns)
        .groupBy(*key_columns, when(is_sale, col("order_date")).alias("day"))
        .agg(try_sum("quantity").alias("quantity"))
        .repartition(width, "product_id")
        .groupBy(*key_columns)
        .agg(map_from_entries(collect_list(map_entry)).alias("sold_by_day"))
    )
