"""Store, employee and delivery performance metrics. Orders of any status are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    try_sum,
    when,
)

from tillhouse.functions.arithmetic import percentage, sum_money
from tillhouse.functions.dates import start_of_month
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_rank
from tillhouse.plans.warehouse import Warehouse


def order_timing_profile(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Aggregate orders by week, time of day and delivery status.

    Each group has an order count and mean processing and shipping days.
    """
    orders = Warehouse(spark, source_dir, target_dir).read("silver_orders")
    week_columns = ["order_year", "order_quarter", "order_month", "order_week"]
    return orders.groupBy(*week_columns, "order_time_of_day", "delivery_status").agg(
        count("*").alias("order_count"),
        avg("processing_days").alias("average_processing_days"),
        avg("shipping_days").alias("average_shipping_days"),
    )


def store_monthly_scorecard(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute monthly profit, loss and delivery metrics per store, with a regional profit rank.

    Delivery time quantiles are exact. They are computed from a histogram with one-day buckets,
    which avoids sorting all orders of a high-volume store in a single partition.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    status = col("delivery_status")
    days = col("days")
    histogram = (
        warehouse.read("silver_orders")
        .dropna(subset=["order_id", "store_id", "order_date"])
        .groupBy(
            "store_id",
            start_of_month("order_date").alias("month"),
            datediff("delivery_date", "order_date").alias("days"),
        )
        .agg(
            count("*").alias("orders"),
            count("delivery_date").alias("delivered"),
            count_if(col("profit_amount") < 0).alias("losses"),
            try_sum("profit_amount").alias("profit"),
            count_if(status == "On Time").alias("on_time"),
            count_if(status.isin("On Time", "Delayed")).alias("judged"),
            count_if(status == "Potentially Delayed").alias("overdue"),
        )
    )
    store_month_window = Window.partitionBy("store_id", "month")
    cumulative = histogram.withColumns(
        {
            "delivered_by_then": F.sum("delivered").over(
                store_month_window.orderBy(days)
            ),
            "all_delivered": F.sum("delivered").over(store_month_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = (
            col("delivered_by_then") * 100 >= col("all_delivered") * percent
        )
        return F.min(when(meets_threshold, days))

    measures = {
        "order_count": F.sum("orders"),
        "loss_order_count": F.sum("losses"),
        "profit_amount": try_sum("profit"),
        "on_time_percentage": percentage(F.sum("on_time"), F.sum("judged")),
        "overdue_count": F.sum("overdue"),
        "median_delivery_days": percentile(50),
        "p90_delivery_days": percentile(90),
    }
    scorecard = cumulative.groupBy("store_id", "month").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    regions = warehouse.read("silver_stores").select("store_id", "region")
    ranked = with_rank(
        lookup(scorecard, regions, ["store_id"]),
        "profit_amount",
        "store_id",
        ["region", "month"],
    )
    rank = col("rank").cast("int").alias("region_profit_rank")
    return ranked.select("store_id", "month", "region", *measures, rank)


def employee_sales_ranking(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute each employee's sales across all stores, with rank and share in their home store."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    sales = (
        warehouse.read("silver_orders")
        .dropna(subset=["order_id", "employee_id"])
        .groupBy("employee_id")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            sum_money("total_amount").alias("sales_amount"),
        )
    )
    employees = (
        warehouse.read("silver_employees")
        .select("employee_id", "full_name", "job_title", "store_id")
        .dropna(subset=["employee_id"])
        .join(sales, "employee_id", "left")
        .fillna(0)
    )
    has_store = col("store_id").isNotNull()
    share = percentage(col("sales_amount"), col("group_total"))
    return with_rank(employees, "sales_amount", "employee_id", ["store_id"]).select(
        *employees.columns,
        when(has_store, col("rank").cast("int")).alias("store_rank"),
        when(has_store, share).alias("store_share_percentage"),
    )
