"""Source freshness checks based on the time since each feed last delivered a file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, when

from tillhouse.functions.dates import time_literal
from tillhouse.operators.frames import union_labelled
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.landing import read_landing

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class FreshnessThresholds:
    warn_after_days: int = 1
    error_after_days: int = 200


# Product snapshots may arrive as rarely as weekly; the other feeds are expected daily.
FRESHNESS_THRESHOLDS = {feed.name: FreshnessThresholds() for feed in FEEDS} | {
    "products": FreshnessThresholds(12)
}
CHECK_TIMES = (datetime(2024, 10, 1), datetime(2024, 10, 8), datetime(2025, 4, 10))


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    check_times: Sequence[datetime] = CHECK_TIMES,
    limits: Mapping[str, FreshnessThresholds] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Return the age and status of each feed's latest file at each check time.

    The status is ``pass``, ``warn`` or ``error``.
    """
    landing_dfs = {feed.name: read_landing(spark, source_dir, feed) for feed in FEEDS}
    return check_freshness(landing_dfs, check_times, limits)


def check_freshness(
    landing_dfs: Mapping[str, DataFrame],
    check_times: Sequence[datetime],
    limits: Mapping[str, FreshnessThresholds] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Check the freshness of landing logs, keyed by feed name.

    Only the landing timestamp is read. An empty log gets the ``error`` status.
    """
    result_dfs = {
        name: _check_feed_freshness(df, check_times, limits[name])
        for name, df in landing_dfs.items()
    }
    return union_labelled("feed", result_dfs)


def _check_feed_freshness(
    landing_df: DataFrame, check_times: Sequence[datetime], limits: FreshnessThresholds
) -> DataFrame:
    age = (col("checked_at") - col("newest_file_at")).cast("decimal(24,6)")
    seconds = floor(age).cast("bigint")
    status = (
        when(
            seconds.isNull() | (seconds > limits.error_after_days * _SECONDS_PER_DAY),
            "error",
        )
        .when(seconds > limits.warn_after_days * _SECONDS_PER_DAY, "warn")
        .otherwise("pass")
    )
    return (
        landing_df.agg(F.max("file_last_modified").alias("newest_file_at"))
        .withColumn("checked_at", explode(array(*map(time_literal, check_times))))
        .select(
            "checked_at",
            "newest_file_at",
            seconds.alias("age_seconds"),
            lit(limits.warn_after_days).alias("warn_after_days"),
            status.alias("status"),
        )
    )
