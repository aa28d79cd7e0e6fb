"""Campaign reach, revenue attribution and audience overlap. Includes orders of every status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillhouse.functions.arithmetic import zero_if_null, sum_money
from tillhouse.gold.marketing import (
    count_campaign_customers,
    in_campaign_window,
    compute_roi,
    aggregate_campaign_purchases,
)
from tillhouse.operators.joins import lookup
from tillhouse.plans.warehouse import Warehouse


def campaign_customer_metrics(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count each campaign's customers, and the first-time and repeat buyers in its window."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    campaigns = warehouse.read("silver_campaigns")
    orders = warehouse.read("silver_orders")
    return count_campaign_customers(aggregate_campaign_purchases(campaigns, orders))


def campaign_roi_reconciliation(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile each campaign's claimed revenue with its orders, counting the budget once."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    daily_sales = (
        warehouse.read("silver_orders")
        .dropna(subset=["order_id", "campaign_id"])
        .groupBy("campaign_id", "order_date")
        .agg(sum_money("total_amount").alias("sales"))
    )
    attributed_revenue = zero_if_null(
        sum_money(when(in_campaign_window(), col("sales")))
    )
    outside_window_revenue = zero_if_null(
        sum_money(when(~in_campaign_window(), col("sales")))
    )
    return (
        warehouse.read("silver_campaigns")
        .dropna(subset=["campaign_id"])
        .withColumnRenamed("total_revenue", "claimed_revenue")
        .join(daily_sales, "campaign_id", "left")
        .groupBy("campaign_id", "budget", "claimed_revenue")
        .agg(
            attributed_revenue.alias("attributed_revenue"),
            outside_window_revenue.alias("outside_window_revenue"),
            (col("claimed_revenue") - attributed_revenue).alias("revenue_gap"),
            compute_roi(attributed_revenue, col("budget")).alias("attributed_roi"),
        )
    )


def campaign_overlaps(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count other campaigns for the same audience active during each campaign and at its start.

    To avoid a pairwise self-join, overlaps are computed as the campaigns started by a window's end
    minus those ended before its start. Both are running totals over the audience's distinct dates.
    """
    audience_col = "target_audience_segment"
    start_date = col("start_date")
    end_date = col("end_date")
    columns = ["campaign_id", audience_col, "start_date", "end_date"]
    campaigns = (
        Warehouse(spark, source_dir, target_dir)
        .reusable("dim_campaigns", *columns)
        .filter(
            col("campaign_id").isNotNull()
            & (col(audience_col) != "")
            & (start_date <= end_date)
        )
    )
    is_start = col("edge") == "start_date"
    cumulative_window = Window.partitionBy(audience_col).orderBy("day")
    running_totals = (
        campaigns.unpivot(audience_col, [start_date, end_date], "edge", "day")
        .groupBy(audience_col, "day")
        .agg(count_if(is_start).alias("starts"), count_if(~is_start).alias("ends"))
        .select(
            audience_col,
            "day",
            F.sum("starts").over(cumulative_window).alias("begun"),
            (F.sum("ends").over(cumulative_window) - col("ends")).alias("over"),
        )
    )
    totals_at_start = running_totals.toDF(
        audience_col, "start_date", "begun_by_start", "over_by_start"
    )
    totals_at_end = running_totals.drop("over").toDF(
        audience_col, "end_date", "begun_by_end"
    )
    joined = lookup(campaigns, totals_at_start, [audience_col, "start_date"])
    joined = lookup(joined, totals_at_end, [audience_col, "end_date"])
    ended_or_self_count = col("over_by_start") + 1
    return joined.select(
        *columns,
        (col("begun_by_end") - ended_or_self_count).alias("overlapping_campaigns"),
        (col("begun_by_start") - ended_or_self_count).alias("running_at_start"),
    )
