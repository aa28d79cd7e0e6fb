"""Time series derived from the product snapshots.

The history has one row per product and day, so each product's window partition is bounded by the
number of days, regardless of sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    try_sum,
    when,
)

from tillhouse.functions.arithmetic import extended_amount, zero_if_null, ratio
from tillhouse.functions.dates import days_between
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schedule import LATEST_RUN
from tillhouse.silver.order_items import daily_sales, is_sold


def product_price_periods(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Collapse each product's snapshots into periods of unchanged price, cost and supplier."""
    tracked_cols = ["unit_price", "cost_price", "supplier_id"]
    periods = _collapse_consecutive_snapshots(
        _read_stock_snapshots(Warehouse(spark, source_dir, target_dir)), tracked_cols
    )
    return periods.select(
        "product_id",
        col("first_day").alias("valid_from"),
        col("next_first_day").alias("valid_to"),
        *tracked_cols,
        "snapshot_count",
    )


def daily_stock_filled(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Forward-fill stock quantity and value for every day between a product's snapshots."""
    snapshots = _read_stock_snapshots(Warehouse(spark, source_dir, target_dir)).dropna(
        subset=["stock_quantity"]
    )
    day = col("day")
    return (
        snapshots.withColumn(
            "until", coalesce(date_sub(lead(day).over(_product_window(day)), 1), day)
        )
        .withColumn("stock_date", explode(days_between(day, col("until"))))
        .select(
            "product_id",
            "stock_date",
            "stock_quantity",
            extended_amount("stock_quantity", "cost_price").alias("stock_value"),
            datediff("stock_date", day).alias("age_days"),
        )
    )


def inventory_aging(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Value each product's latest stock using FIFO, and report the age of each cost layer.

    The quantity received at a snapshot is the change in stock plus the units sold since the
    previous snapshot, valued at its own cost price. The oldest units are consumed first, so the
    remaining stock consists of the most recent receipts.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    day = col("day")
    stock = col("stock")
    received = col("received")
    quantity_type = "decimal(20,0)"

    def clip_at_zero(value: Column) -> Column:
        return greatest(value, lit(0))

    def lag_diff(value: Column) -> Column:
        return value - lag(value).over(_product_window(day))

    snapshots = _read_stock_snapshots(warehouse).dropna(subset=["stock_quantity"])
    stock_levels = snapshots.withColumn(
        "stock", clip_at_zero(col("stock_quantity")).cast(quantity_type)
    )
    sales = (
        daily_sales(warehouse.read("silver_order_items"))
        .groupBy("product_id", col("order_date").alias("day"))
        .agg(F.sum(col("sold_quantity").cast(quantity_type)).alias("sold"))
    )
    newest_first = _product_window(day.desc())
    unallocated_stock = (
        first(stock).over(newest_first) - F.sum(received).over(newest_first) + received
    )
    inferred_receipts = coalesce(
        lag_diff(stock) + clip_at_zero(lag_diff(col("sold"))), stock
    )
    return (
        stock_levels.unionByName(sales, allowMissingColumns=True)
        .withColumn("sold", zero_if_null(F.sum("sold").over(_product_window(day))))
        .filter(stock.isNotNull())
        .withColumn("received", clip_at_zero(inferred_receipts))
        .withColumn(
            "remaining_quantity", least(received, unallocated_stock).try_cast("bigint")
        )
        .withColumn("age_days", datediff(first(day).over(newest_first), day))
        .filter(col("remaining_quantity") > 0)
        .select(
            "product_id",
            day.alias("received_date"),
            col("cost_price").alias("unit_cost"),
            "remaining_quantity",
            extended_amount("remaining_quantity", "cost_price").alias(
                "remaining_value"
            ),
            "age_days",
        )
    )


def low_stock_episodes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Find the periods a product stayed below its reorder level, and the units sold in each.

    Sales are assigned to episodes with a union and a per-product window to avoid a range join.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    snapshots = _read_stock_snapshots(warehouse).dropna(subset=["low_stock_flag"])
    episode = struct(
        col("first_day").alias("start_date"),
        col("last_day").alias("last_low_date"),
        col("next_first_day").alias("recovered_date"),
        "snapshot_count",
        "lowest_stock",
    )
    episode_starts = (
        _collapse_consecutive_snapshots(
            snapshots, ["low_stock_flag"], F.min("stock_quantity").alias("lowest_stock")
        )
        .filter("low_stock_flag")
        .select("product_id", col("first_day").alias("day"), episode.alias("starting"))
    )
    sales = (
        warehouse.read("silver_order_items")
        .filter(is_sold())
        .dropna(subset=["product_id", "store_id", "order_date"])
        .groupBy("product_id", col("order_date").alias("day"))
        .agg(try_sum("quantity").alias("sold"))
    )
    return (
        episode_starts.unionByName(sales, allowMissingColumns=True)
        .withColumn(
            "episode",
            last("starting", ignorenulls=True).over(_product_window(col("day"))),
        )
        .filter(col("day") <= col("episode.last_low_date"))
        .groupBy("product_id", "episode")
        .agg(zero_if_null(try_sum("sold")).alias("sold_quantity"))
        .select("product_id", "episode.*", "sold_quantity")
    )


def product_reorder_plan(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = LATEST_RUN.day,
    demand_days: int = 28,
    cover_days: int = 14,
) -> DataFrame:
    """Calculate each product's days of cover and the quantity to order from its supplier.

    The order keeps the last known stock at or above the reorder level for ``cover_days``, assuming
    the same average daily demand as in the ``demand_days`` before ``as_of``.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    snapshots = (
        _read_stock_snapshots(warehouse)
        .dropna(subset=["stock_quantity"])
        .filter(col("day") <= as_of)
    )
    recent_sales = (
        warehouse.read("silver_order_items")
        .filter(is_sold() & datediff(lit(as_of), "order_date").between(1, demand_days))
        .groupBy("product_id")
        .agg(try_sum("quantity").alias("sold"))
    )
    stock = col("stock_quantity")
    sold = greatest("sold", lit(0)).cast("double")
    shortfall = sold * cover_days / demand_days + zero_if_null("reorder_level") - stock
    return (
        latest_per_key(snapshots, ["product_id"], ["day"])
        .join(recent_sales, "product_id", "left")
        .select(
            "product_id",
            "supplier_id",
            col("day").alias("stock_date"),
            stock,
            "reorder_level",
            (sold / demand_days).alias("daily_demand"),
            ratio(greatest(stock, lit(0)), sold / demand_days).alias("days_of_cover"),
            ceil(greatest(shortfall, lit(0))).alias("order_quantity"),
        )
    )


def _read_stock_snapshots(warehouse: Warehouse) -> DataFrame:
    history = warehouse.read("silver_products_history")
    snapshots = history.withColumnRenamed("source_snapshot_date", "day")
    return snapshots.dropna(subset=["product_id", "day"])


def _product_window(order_col: Column) -> WindowSpec:
    return Window.partitionBy("product_id").orderBy(order_col)


def _collapse_consecutive_snapshots(
    snapshots: DataFrame, tracked_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Merge a product's consecutive snapshots whose ``tracked_cols`` are equal (null-safe)."""
    day, state = col("day"), struct(*tracked_cols)
    has_changed = ~state.eqNullSafe(lag(state).over(_product_window(day)))
    return (
        snapshots.withColumn("changed_on", when(has_changed, day))
        .withColumn("first_day", F.max("changed_on").over(_product_window(day)))
        .groupBy("product_id", "first_day", *tracked_cols)
        .agg(
            F.max(day).alias("last_day"), count("*").alias("snapshot_count"), *agg_exprs
        )
        .withColumn(
            "next_first_day", lead("first_day").over(_product_window(col("first_day")))
        )
    )
