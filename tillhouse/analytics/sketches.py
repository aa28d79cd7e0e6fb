"""Approximate aggregations using mergeable, bounded-size sketches.

Each map task shuffles one sketch per group instead of raw rows, so skew in stores or campaign
types does not increase the shuffle cost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    when,
)

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, zero_if_null
from tillhouse.functions.dates import start_of_month
from tillhouse.gold.marketing import in_campaign_window
from tillhouse.operators.frames import literal_rows, union_labelled
from tillhouse.operators.joins import lookup
from tillhouse.plans.warehouse import Warehouse
from tillhouse.storage.tables import Table

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14
# Maximum quantile rank error, as a fraction of the row count.
_RANK_ERROR = 0.001
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MAX_EXACT_DOUBLE = 10**13


def approx_campaign_reach(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers reached per campaign type and month, per type, and overall.

    One HyperLogLog sketch is stored per type and month. These are merged for the coarser grains.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    orders = warehouse.read("silver_orders").dropna(subset=["order_id", "customer_id"])
    windows = warehouse.read("silver_campaigns").select(
        "campaign_id", "campaign_type", "start_date", "end_date"
    )
    sketch_table = Table(spark, warehouse.path("summaries", "campaign_reach"))
    sketch_table.replace(
        lookup(orders, windows, ["campaign_id"], "inner")
        .filter(in_campaign_window())
        .groupBy("campaign_type", start_of_month("order_date").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _HLL_PRECISION).alias("customers"),
        )
    )
    return merge_reach_sketches(sketch_table.read())


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into the scopes ``type_month``, ``type`` and ``all``."""
    grain = ["campaign_type", "month"]

    def merge_by(columns: list[str]) -> DataFrame:
        totals = sketches.groupBy(*columns).agg(
            zero_if_null(F.sum("orders")).alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("reach"),
        )
        keys = [col(key) if key in columns else lit(None).alias(key) for key in grain]
        return totals.select(*keys, "order_count", "reach")

    scopes = {"type_month": grain, "type": grain[:1], "all": []}
    return union_labelled(
        "scope", {scope: merge_by(columns) for scope, columns in scopes.items()}
    )


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of order value, per store and across all stores."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    orders = warehouse.reusable("silver_orders", "order_id", "store_id", "total_amount")
    scoped_orders = (
        orders.dropna(subset=["order_id"])
        .withColumn("scope", explode(lit(["store", "all"])))
        .withColumn("store_id", when(col("scope") == "store", col("store_id")))
        .select("scope", "store_id", "order_id", "total_amount")
    )
    # A row with a null order ID and amount ensures the "all" scope appears even with no orders.
    placeholder_row = literal_rows(spark, [{"scope": "all"}])
    amount = col("total_amount")
    keys = ["scope", "store_id"]
    rounded = amount.cast("double")
    values = percentile_approx(
        rounded, list(_QUANTILES.values()), round(1 / _RANK_ERROR)
    )
    estimates = (
        scoped_orders.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(count("order_id").alias("order_count"), values.alias("values"))
        .select(
            *keys, "order_count", posexplode_outer("values").alias("index", "estimate")
        )
    )
    # The sketch stores doubles, which lose cent precision on large amounts. Look up the originals.
    large = scoped_orders.filter(~amount.between(-_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE))
    originals = large.groupBy(*keys, rounded.alias("estimate")).agg(
        F.min(amount).alias("original")
    )
    value = coalesce("original", col("estimate").try_cast(MONEY_TOTAL_TYPE))
    quantiles = [
        F.max(when(col("index") == i, value)).alias(name)
        for i, name in enumerate(_QUANTILES)
    ]
    joined = lookup(estimates, originals, [*keys, "estimate"], match_nulls=True)
    return joined.groupBy(*keys, "order_count").agg(*quantiles)


def approx_frequent_products(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    min_percent: float = 1,
) -> DataFrame:
    """Find products that make up at least ``min_percent`` of a store's order items.

    The frequent-items sketch never undercounts, so there are no false negatives. It is sized to
    overcount by less than a fifth of the threshold.
    """
    max_products = math.ceil(100 / min_percent)
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(2 * max_products), lit(20 * max_products)
    )
    return (
        Warehouse(spark, source_dir, target_dir)
        .read("silver_order_items")
        .dropna(subset=["store_id", "product_id"])
        .groupBy("store_id")
        .agg(top_products.alias("leaders"), count("*").alias("store_item_count"))
        .select(
            "store_id",
            inline("leaders").alias("product_id", "estimated_count"),
            "store_item_count",
        )
        .filter(col("estimated_count") * 100 >= col("store_item_count") * min_percent)
    )
