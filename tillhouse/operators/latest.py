"""Deduplicate by key, keeping the latest row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from tillhouse.functions.keys import prepend_key_hash


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Nulls sort last, and null keys form their own group.

    Spark plans the row number filter as a window group limit on both sides of the shuffle. Each
    map task therefore emits one row per key, so skewed keys are reduced before the shuffle.
    Unlike ``max_by`` over a struct, this still allows column pruning.
    """
    key_window = Window.partitionBy(*prepend_key_hash(*keys))
    recency_window = key_window.orderBy(*map(desc_nulls_last, order_by))
    return (
        df.withColumn("_recency", row_number().over(recency_window))
        .filter(col("_recency") == 1)
        .drop("_recency")
    )
