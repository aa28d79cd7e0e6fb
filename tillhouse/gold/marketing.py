"""Build the marketing fact table and its underlying first and repeat purchase metrics.

Orders are included regardless of status. Orders with a null customer ID are treated as a single
anonymous customer, who can be new to a campaign but never counts as a first or repeat purchaser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
)

from tillhouse.functions.arithmetic import is_true, zero_if_null, percentage, sum_money
from tillhouse.functions.dates import days_between
from tillhouse.functions.keys import surrogate_key
from tillhouse.gold.dimensions import members
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup

PURCHASE_COLUMNS = [
    "order_id",
    "customer_id",
    "campaign_id",
    "order_date",
    "total_amount",
]


def in_campaign_window() -> Column:
    """Check if ``order_date`` is in the campaign window; false if it is open-ended or reversed."""
    return is_true(col("order_date").between(col("start_date"), col("end_date")))


def compute_roi(sales: Column, cost: Column) -> Column:
    """Return net gain as a percentage of cost, or null if the cost is not positive."""
    return percentage(sales - cost, cost)


def add_purchase_flags(orders: DataFrame) -> DataFrame:
    """Flag each order as a first purchase (on the customer's earliest order date) or a repeat.

    ``orders`` is scanned twice and should be materialized.
    """
    valid_orders = orders.select(*PURCHASE_COLUMNS).dropna(subset=["order_id"])
    joined = lookup(
        valid_orders, _get_first_purchase_dates(valid_orders), ["customer_id"]
    )
    return joined.select(*PURCHASE_COLUMNS, "first_purchase_date").withColumns(
        _purchase_flag_columns()
    )


def aggregate_campaign_purchases(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales by campaign, customer and day in the campaign window, with purchase flags.

    A customer is new to a campaign if their first purchase is on or after its start date. This
    avoids comparing each order with every earlier order.
    """
    purchases = materialize(
        orders.dropna(subset=["order_id", "order_date"])
        .groupBy("campaign_id", "customer_id", "order_date")
        .agg(sum_money("total_amount").alias("sales"))
    )
    windows = campaigns.select("campaign_id", "start_date", "end_date")
    in_window = lookup(purchases, windows, ["campaign_id"], "inner").filter(
        in_campaign_window()
    )
    joined = lookup(
        in_window,
        _get_first_purchase_dates(purchases),
        ["customer_id"],
        match_nulls=True,
    )
    is_new = col("first_purchase_date") >= col("start_date")
    return joined.withColumns({"is_new_customer": is_new, **_purchase_flag_columns()})


def count_campaign_customers(purchases: DataFrame) -> DataFrame:
    """Count total, first-purchase and repeat-purchase customers per campaign.

    ``purchases`` is the output of :func:`aggregate_campaign_purchases`.
    """
    return (
        purchases.groupBy("campaign_id", "customer_id")
        .agg(*(bool_or(flag).alias(flag) for flag in _purchase_flag_columns()))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("total_campaign_customers"),
            count_if("is_first_purchase").alias("first_purchase_customers"),
            count_if("is_repeat_purchase").alias("repeat_purchase_customers"),
        )
    )


def marketing_fact(
    campaigns: DataFrame, orders: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build one row per campaign and calendar day in its window, including days with no sales.

    Every row reports the full campaign budget as its cost, and the campaign-level repeat rate.
    """
    purchases = aggregate_campaign_purchases(campaigns, orders)
    daily_totals = purchases.groupBy(
        "campaign_id", col("order_date").alias("full_date")
    ).agg(
        sum_money("sales").alias("sales"),
        count_if("is_new_customer").alias("new_customers"),
    )
    campaign_days = (
        _explode_campaign_days(campaigns, dates)
        .join(count_campaign_customers(purchases), "campaign_id", "left")
        .join(daily_totals, ["campaign_id", "full_date"], "left")
    )
    sales = zero_if_null("sales")
    budget = col("budget")
    repeat_rate = percentage(
        col("repeat_purchase_customers"), col("total_campaign_customers")
    )
    return campaign_days.select(
        surrogate_key(col("campaign_key"), col("date_key")).alias(
            "marketing_performance_key"
        ),
        "campaign_key",
        "date_key",
        "campaign_id",
        "full_date",
        sales.alias("total_sales_influenced"),
        zero_if_null("new_customers").alias("new_customers_acquired"),
        repeat_rate.alias("repeat_purchase_rate"),
        budget.alias("total_campaign_cost"),
        compute_roi(sales, budget).alias("roi"),
    )


def _get_first_purchase_dates(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(
        F.min("order_date").alias("first_purchase_date")
    )


def _purchase_flag_columns() -> dict[str, Column]:
    has_customer = col("customer_id").isNotNull()
    order_date = col("order_date")
    first_purchase_date = col("first_purchase_date")
    return {
        "is_first_purchase": is_true(
            has_customer & (order_date == first_purchase_date)
        ),
        "is_repeat_purchase": is_true(
            has_customer & (order_date > first_purchase_date)
        ),
    }


def _explode_campaign_days(campaigns: DataFrame, dates: DataFrame) -> DataFrame:
    """Explode campaign windows into days, clipped to the date dimension, to avoid a range join."""
    date_bounds = dates.agg(array(F.min("full_date"), F.max("full_date"))).scalar()
    clipped_start = greatest("start_date", col("span")[0])
    clipped_end = least("end_date", col("span")[1])
    return (
        members(campaigns, "campaign", "budget", "start_date", "end_date")
        .dropna(subset=["start_date", "end_date"])
        .withColumn("span", date_bounds)
        .withColumn("full_date", explode(days_between(clipped_start, clipped_end)))
        .join(dates.select("full_date", "date_key"), "full_date")
    )
