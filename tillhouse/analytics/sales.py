"""Sales analytics by product, location and time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    inline,
    lit,
    lower,
    map_from_entries,
    row_number,
    struct,
    transform,
    try_element_at,
    try_multiply,
    try_sum,
    when,
)

from tillhouse.functions.arithmetic import (
    extended_amount,
    zero_if_null,
    percentage,
    ratio,
    sum_money,
)
from tillhouse.functions.dates import days_between, start_of_month
from tillhouse.functions.keys import prepend_key_hash
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup, lookup_as_of
from tillhouse.operators.ranking import with_position
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schedule import REPORTING_CALENDAR, Calendar
from tillhouse.session import shuffle_parallelism
from tillhouse.silver.order_items import daily_sales, is_sold, item_revenue

# A product qualifies for a class if higher-ranked products total less than this percent of revenue.
_ABC_THRESHOLDS = {"A": 80, "B": 95}
_ROLLING_DAYS = (7, 28)
# Bit set in a subtotal's grouping ID (total_level) when the column is rolled up.
_GROUPING_BITS = {"region": 4, "category": 2, "month": 1}


def read_sold_items(warehouse: Warehouse) -> DataFrame:
    """Read the items of completed and delivered orders, with their revenue before discounts."""
    items = warehouse.read("silver_order_items").filter(is_sold())
    return items.withColumns(
        {"revenue": item_revenue(), "month": start_of_month("order_date")}
    )


def completed_sales_daily(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sum the quantity sold in completed and delivered orders per product, store and day."""
    return daily_sales(
        Warehouse(spark, source_dir, target_dir).read("silver_order_items")
    )


def sales_rollup(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Aggregate units, revenue, margin and orders by region, category and month, with subtotals.

    ``total_level`` is a bitmask of the rolled-up columns: 4 for region, 2 for category, 1 for month.

    A cube with a distinct count would keep eight entries per item in memory. Instead, grouping keys
    are deduplicated within each order, so the final aggregation only keeps totals per key.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    regions = warehouse.read("silver_stores").select("store_id", "region")
    items = lookup(read_sold_items(warehouse), regions, ["store_id"])
    items = lookup(items, _read_product_categories(warehouse), ["product_id"])
    margin = extended_amount("quantity", col("unit_price") - col("cost_price"))
    dimensions = struct(*_GROUPING_BITS).alias("place")
    amounts = [col("quantity").alias("units"), "revenue", margin.alias("gross_margin")]
    items = materialize(items.select("order_id", dimensions, *amounts))
    measures = ["units", "revenue", "gross_margin"]
    sales = items.select(inline(_build_rollup_keys(col("place"))), *measures)
    order_rollup_keys = array_distinct(flatten(transform("places", _build_rollup_keys)))
    orders = (
        items.dropna(subset=["order_id"])
        .repartition(shuffle_parallelism(spark), "order_id")
        .groupBy(*prepend_key_hash("order_id"))
        .agg(collect_set("place").alias("places"))
        .select(inline(order_rollup_keys), "order_id")
    )
    sums = [try_sum(name).alias(name) for name in measures]
    return (
        sales.unionByName(orders, allowMissingColumns=True)
        .groupBy("total_level", *_GROUPING_BITS)
        .agg(*sums, count("order_id").alias("order_count"))
    )


def top_products_per_store(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each store and month."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    grain = ["store_id", "month", "product_id"]
    rank_window = Window.partitionBy("store_id", "month").orderBy(
        desc("revenue"), "product_id"
    )
    # The rank limit is also applied before the shuffle, so large stores shuffle few rows per task.
    top_products = (
        read_sold_items(warehouse)
        .dropna(subset=grain)
        .groupBy(*grain)
        .agg(*_units_and_revenue())
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
    )
    product_names = warehouse.read("silver_products").select(
        "product_id", "product_name"
    )
    return lookup(top_products, product_names, ["product_id"]).select(
        "store_id",
        "month",
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
    )


def product_abc_classes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share."""
    revenues = (
        read_sold_items(Warehouse(spark, source_dir, target_dir))
        .dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(sum_money("revenue").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = with_position(
        revenues, [desc("revenue"), "product_id"], accumulate="revenue"
    )
    running_total = col("running_total")
    total = col("group_total")
    prior_total = running_total - col("revenue")

    def is_below(limit: int) -> Column:
        exact_check = try_multiply(prior_total, lit(100)) < try_multiply(
            total, lit(limit)
        )
        return coalesce(exact_check, percentage(prior_total, total) < limit)

    classes = [when(is_below(limit), name) for name, limit in _ABC_THRESHOLDS.items()]
    return ranked.select(
        "product_id",
        "revenue",
        col("position").alias("revenue_rank"),
        percentage(running_total, total).alias("cumulative_percentage"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def store_sales_rolling(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Compute daily, rolling and month-to-date revenue per store for every calendar day.

    Windows at the start of the calendar include sales from before its first day.
    """
    start = min(
        calendar.first_day - timedelta(max(_ROLLING_DAYS) - 1),
        calendar.first_day.replace(day=1),
    )
    day = col("full_date")
    daily_revenue = (
        read_sold_items(Warehouse(spark, source_dir, target_dir))
        .dropna(subset=["store_id", "order_date"])
        .groupBy("store_id", "order_date")
        .agg(sum_money("revenue").alias("revenue"))
        .groupBy("store_id")
        .agg(
            map_from_entries(collect_list(struct("order_date", "revenue"))).alias(
                "by_day"
            )
        )
        .withColumn(
            "full_date", explode(days_between(lit(start), lit(calendar.last_day)))
        )
        .select(
            "store_id",
            day,
            zero_if_null(try_element_at("by_day", day)).alias("revenue"),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy(day)
    month_window = Window.partitionBy("store_id", start_of_month(day)).orderBy(day)
    windows = {
        f"revenue_{n}_days": store_window.rowsBetween(1 - n, 0) for n in _ROLLING_DAYS
    }
    windows["revenue_month_to_date"] = month_window
    sums = {name: try_sum("revenue").over(window) for name, window in windows.items()}
    return daily_revenue.withColumns(sums).filter(day >= calendar.first_day)


def calendar_sales_profile(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Summarize daily sales by season, weekday and holiday for staffing and campaign planning.

    All calendar days are counted, including those with no sales.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    daily_totals = (
        read_sold_items(warehouse)
        .groupBy(col("order_date").alias("full_date"))
        .agg(*_units_and_revenue())
    )
    return (
        warehouse.read("dim_date")
        .join(daily_totals, "full_date", "left")
        .fillna(0)
        .groupBy("season", "day_of_week", "day_name", "holiday_flag")
        .agg(
            count("*").alias("day_count"),
            try_sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            ratio(sum_money("revenue"), count("*")).alias("average_daily_revenue"),
        )
    )


def product_return_rates(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute the percentage of shipped units returned for each product and its category."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    returned = lower("order_status") == "returned"
    products = materialize(
        warehouse.read("silver_order_items")
        .filter(
            (is_sold() | returned)
            & (col("quantity") > 0)
            & col("product_id").isNotNull()
        )
        .groupBy("product_id")
        .agg(
            try_sum("quantity").alias("shipped_units"),
            zero_if_null(try_sum(when(returned, col("quantity")))).alias(
                "returned_units"
            ),
            zero_if_null(sum_money(when(returned, item_revenue()))).alias(
                "returned_revenue"
            ),
        )
        .join(_read_product_categories(warehouse), "product_id", "left")
    )
    category_rate = percentage(try_sum("returned_units"), try_sum("shipped_units"))
    categories = products.groupBy("category").agg(
        category_rate.alias("category_return_percentage")
    )
    return lookup(products, categories, ["category"]).select(
        *products.columns,
        percentage(col("returned_units"), col("shipped_units")).alias(
            "return_percentage"
        ),
        "category_return_percentage",
    )


def order_items_price_as_of(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compare each item's price with the list price in the latest snapshot as of its order date."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    columns = ["order_item_key", "product_id", "order_date", "unit_price"]
    list_prices = warehouse.read("silver_products_history").select(
        "product_id",
        col("source_snapshot_date").alias("snapshot_date"),
        col("unit_price").alias("list_price"),
    )
    items = warehouse.reusable("silver_order_items", *columns)
    priced = lookup_as_of(
        items, list_prices.dropna(), "product_id", "order_date", "snapshot_date"
    )
    difference = col("unit_price") - col("list_price")
    return priced.select(
        *columns, "snapshot_date", "list_price", difference.alias("price_difference")
    )


def _build_rollup_keys(place: Column) -> Column:
    """Expand a (region, category, month) struct into one grouping key per rollup level."""

    def build_key(level: int) -> Column:
        key_columns = [
            (lit(None) if level & bit else place[name]).alias(name)
            for name, bit in _GROUPING_BITS.items()
        ]
        return struct(lit(level).alias("total_level"), *key_columns)

    return array(*map(build_key, range(2 ** len(_GROUPING_BITS))))


def _read_product_categories(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("silver_products").select("product_id", "category")


def _units_and_revenue() -> list[Column]:
    return [try_sum("quantity").alias("units"), sum_money("revenue").alias("revenue")]
