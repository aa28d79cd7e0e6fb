"""Campaign lift estimation using randomized holdout groups.

Within a campaign and segment, customers are randomly assigned to treatment or control (holdout).
The difference in mean spend during the campaign window, over all orders regardless of campaign tag,
therefore estimates the effect per recipient. Segments differ in spend and holdout rate, so they are
never pooled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    min_by,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, zero_if_null
from tillhouse.functions.text import blank_to_null
from tillhouse.gold.marketing import in_campaign_window
from tillhouse.operators.joins import lookup
from tillhouse.storage.files import Folder

AUDIENCE_SCHEMA = "assignment_id bigint, campaign_id string, customer_id string, segment string, held_out boolean"

_AUDIENCE_KEYS = ["campaign_id", "customer_id"]


def read_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read campaign audiences, returning an empty DataFrame if the source directory has none."""
    names = Folder(spark, source_dir).names("campaign_audience.parquet")
    return spark.read.schema(AUDIENCE_SCHEMA).parquet(
        *(f"{source_dir}/{name}" for name in names)
    )


def holdout_lift(
    orders: DataFrame, campaigns: DataFrame, audience: DataFrame
) -> DataFrame:
    """Compute the recipient count, lift and standard error for each campaign.

    Only segments with both a treatment and a control group are included. Customers assigned to
    both groups of a campaign, or to neither, are excluded.
    """
    assignments = (
        audience.withColumns(
            {name: blank_to_null(col(name)) for name in _AUDIENCE_KEYS}
        )
        .dropna(subset=[*_AUDIENCE_KEYS, "held_out"])
        .groupBy(*_AUDIENCE_KEYS)
        .agg(
            min_by("segment", "assignment_id").alias("segment"),
            bool_and("held_out").alias("held_out"),
            bool_or("held_out").alias("ever_held_out"),
        )
        .filter(col("held_out") == col("ever_held_out"))
    )
    daily_spend = orders.groupBy(col("customer_id").alias("buyer"), "order_date").agg(
        F.sum(col("total_amount").cast("double")).alias("amount")
    )
    windows = campaigns.select("campaign_id", "start_date", "end_date")
    customer_spend = (
        lookup(assignments, windows, ["campaign_id"], "inner")
        .join(
            daily_spend,
            (col("customer_id") == col("buyer")) & in_campaign_window(),
            "left",
        )
        .groupBy(*_AUDIENCE_KEYS, "segment", "held_out")
        .agg(zero_if_null(F.sum("amount")).alias("spend"))
    )
    treated, control = (
        when(col("held_out") == flag, col("spend")) for flag in (False, True)
    )

    def variance_of_mean(group: Column) -> Column:
        return try_divide(coalesce(var_samp(group), var_samp("spend")), count(group))

    recipients = col("recipients")
    return (
        customer_spend.groupBy("campaign_id", "segment")
        .agg(
            count(treated).alias("recipients"),
            (avg(treated) - avg(control)).alias("effect"),
            (variance_of_mean(treated) + variance_of_mean(control)).alias("variance"),
        )
        .dropna(subset=["effect"])
        .groupBy("campaign_id")
        .agg(
            F.sum(recipients).alias("holdout_recipients"),
            F.sum(recipients * col("effect"))
            .try_cast(MONEY_TOTAL_TYPE)
            .alias("holdout_lift"),
            sqrt(F.sum(recipients**2 * col("variance"))).alias(
                "holdout_standard_error"
            ),
        )
    )
