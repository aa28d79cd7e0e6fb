"""Incremental campaign lift estimation using coarsened exact matching.

Each campaign-attributed order is compared with unattributed (control) orders in the same stratum:
same week, same loyalty tier and a similar customer order count in the preceding weeks. This needs
only per-stratum aggregates, with no pairwise joins. Orders are compared rather than weekly spend
to avoid selection bias: a week with more orders is more likely to contain an attributed one, so
attribution alone would look like an effect.

``incremental_sales`` therefore measures a campaign's effect on order value. Order data cannot show
whether the campaign also caused the visit; ``incremental_sales_ceiling`` assumes that it did.
For campaigns with a randomized holdout group, ``holdout`` measures the total effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    log2,
    sqrt,
    trunc,
    when,
)

from tillhouse.analytics.customers import read_customer_orders
from tillhouse.analytics.holdout import holdout_lift, read_audience
from tillhouse.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    percentage,
    ratio,
    sum_money,
)
from tillhouse.gold.marketing import in_campaign_window
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup
from tillhouse.plans.warehouse import Warehouse

_LOOK_BACK_WEEKS = 8
_STRATUM_COLUMNS = ["week", "tier", "activity"]


def campaign_incremental_lift(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute influenced and incremental sales for each campaign with known buyers.

    The ``holdout_`` columns are null unless the campaign's audience has a holdout group.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    campaigns = warehouse.reusable(
        "silver_campaigns", "campaign_id", "start_date", "end_date"
    )
    order_columns = ["customer_id", "campaign_id", "order_date", "total_amount"]
    orders = materialize(read_customer_orders(warehouse).select(*order_columns))
    matched_estimates = estimate_lift(
        orders, campaigns, warehouse.read("silver_customers")
    )
    holdout_estimates = holdout_lift(
        orders, campaigns, read_audience(spark, source_dir)
    )
    return matched_estimates.join(holdout_estimates, "campaign_id", "left")


def estimate_lift(
    orders: DataFrame, campaigns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate each campaign's lift from orders with a non-null customer ID and date.

    ``matched_sales`` is the influenced sales of orders that have controls in their stratum. The
    estimates cover only those orders and are null if there are none. ``standard_error`` applies to
    ``incremental_sales`` and accounts for within-customer correlation across weeks.
    """
    windows = campaigns.select("campaign_id", "start_date", "end_date")
    amount_col = "total_amount"
    purchases = materialize(
        lookup(orders, windows, ["campaign_id"])
        .withColumn("campaign_id", when(in_campaign_window(), col("campaign_id")))
        .groupBy(
            "customer_id", trunc("order_date", "week").alias("week"), "campaign_id"
        )
        .agg(
            F.count("*").alias("orders"),
            sum_money(amount_col).alias("sales"),
            F.sum(F.pow(amount_col, 2)).alias("squares"),
        )
    )
    tiers = materialize(
        customers.select("customer_id", "loyalty_tier")
        .unionByName(purchases.select("customer_id"), allowMissingColumns=True)
        .dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(coalesce(F.max("loyalty_tier"), lit("")).alias("tier"))
    )
    weeks = materialize(_build_customer_weeks(purchases).join(tiers, "customer_id"))
    stratified = lookup(purchases, weeks, ["customer_id", "week"])
    is_attributed = col("campaign_id").isNotNull()
    order_baselines = _compute_order_baselines(stratified.filter(~is_attributed))
    baselines = order_baselines.join(
        _compute_spend_baselines(weeks, tiers), _STRATUM_COLUMNS
    )
    matched = materialize(
        lookup(stratified.filter(is_attributed), baselines, _STRATUM_COLUMNS)
    )
    totals = _aggregate_campaign_totals(matched)
    variances = _compute_independent_variances(matched)

    # Estimate variance inflation due to repeat customers from buyers, and apply it to controls too.
    variance = col("own_variance") + col("peer_variance")
    incremental_share = percentage(col("incremental_sales"), col("matched_sales"))
    design_effect = greatest(ratio(col("buyer_variance"), col("own_variance")), lit(1))
    return totals.join(variances, "campaign_id").select(
        "campaign_id",
        "buyers",
        "influenced_sales",
        "matched_sales",
        "incremental_sales",
        sqrt(design_effect * variance).alias("standard_error"),
        incremental_share.alias("incremental_percentage"),
        "incremental_sales_ceiling",
    )


def _aggregate_campaign_totals(matched: DataFrame) -> DataFrame:
    """Aggregate by buyer and then by campaign, since buyers are the independent sampling units."""
    is_matched = col("order_mean").isNotNull()
    orders = col("orders")
    excess = col("excess")
    # Allocate a buyer's weekly spend lift across campaigns in proportion to their order counts.
    spend_lift = (col("spend") - col("spend_mean")) * orders / col("campaign_orders")
    mean_lift = F.sum(excess) / F.sum(orders)
    explained_sum_squares = mean_lift * (
        2 * F.sum(excess * orders) - mean_lift * F.sum(orders**2)
    )
    residual_sum_squares = F.sum(excess**2) - explained_sum_squares
    return (
        matched.groupBy("campaign_id", "customer_id")
        .agg(
            sum_money("sales").alias("sales"),
            sum_money(when(is_matched, col("sales"))).alias("matched"),
            F.sum(when(is_matched, orders)).alias("orders"),
            F.sum(col("sales") - orders * col("order_mean")).alias("excess"),
            F.sum(when(is_matched, spend_lift)).alias("ceiling"),
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("buyers"),
            sum_money("sales").alias("influenced_sales"),
            zero_if_null(sum_money("matched")).alias("matched_sales"),
            F.sum(excess).try_cast(MONEY_TOTAL_TYPE).alias("incremental_sales"),
            F.sum("ceiling")
            .try_cast(MONEY_TOTAL_TYPE)
            .alias("incremental_sales_ceiling"),
            residual_sum_squares.alias("buyer_variance"),
        )
    )


def _compute_independent_variances(matched: DataFrame) -> DataFrame:
    """Compute each campaign's treatment and baseline variances, assuming independent orders."""
    treated_variance = col("orders") * col("order_variance")
    return (
        matched.groupBy(
            "campaign_id", *_STRATUM_COLUMNS, "order_variance", "peer_orders"
        )
        .agg(F.sum("orders").alias("orders"))
        .groupBy("campaign_id")
        .agg(
            F.sum(treated_variance).alias("own_variance"),
            F.sum(treated_variance * col("orders") / col("peer_orders")).alias(
                "peer_variance"
            ),
        )
    )


def _build_customer_weeks(purchases: DataFrame) -> DataFrame:
    """Build one row per customer and week with a purchase in that week or its lookback window.

    Customers are dormant in all other weeks. ``activity`` is a log2 bucket of the order count in
    the lookback window, or 0 if there were no orders.
    """
    is_current = col("weeks_later") == 0
    prior_orders = zero_if_null(F.sum(when(~is_current, col("orders"))))
    campaign_orders = when(is_current & col("campaign_id").isNotNull(), col("orders"))
    return (
        purchases.withColumn(
            "weeks_later", explode(lit(list(range(_LOOK_BACK_WEEKS + 1))))
        )
        .groupBy("customer_id", date_add("week", col("weeks_later") * 7).alias("week"))
        .agg(
            ceil(log2(prior_orders + 1)).alias("activity"),
            sum_money(when(is_current, col("sales"))).alias("spend"),
            F.sum(campaign_orders).alias("campaign_orders"),
        )
    )


def _compute_order_baselines(controls: DataFrame) -> DataFrame:
    """Compute the count, mean and variance of unattributed order values per stratum."""
    count = F.sum("orders")
    total = F.sum(col("sales").cast("double"))
    sum_squared_deviations = greatest(F.sum("squares") - total * total / count, lit(0))
    return controls.groupBy(*_STRATUM_COLUMNS).agg(
        count.alias("peer_orders"),
        (total / count).alias("order_mean"),
        ratio(sum_squared_deviations, count - 1).alias("order_variance"),
    )


def _compute_spend_baselines(weeks: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute mean spend per stratum for customers with no campaign orders, non-buyers included."""
    is_treated = col("campaign_orders").isNotNull()
    is_dormant = col("activity") == 0
    strata = weeks.groupBy(*_STRATUM_COLUMNS).agg(
        count_if(~is_dormant).alias("active"),
        count_if(is_treated).alias("reached"),
        sum_money(when(~is_treated, col("spend"))).alias("peer_spend"),
    )
    total_active = F.sum("active").over(Window.partitionBy("week", "tier"))
    stratum_size = when(is_dormant, col("count") - total_active).otherwise(
        col("active")
    )
    mean_spend = ratio(col("peer_spend"), stratum_size - col("reached")).alias(
        "spend_mean"
    )
    return strata.join(tiers.groupBy("tier").count(), "tier").select(
        *_STRATUM_COLUMNS, mean_spend
    )
