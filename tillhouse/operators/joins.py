"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, last, octet_length, struct, to_json

from tillhouse.operators.frames import materialize
from tillhouse.session import prepare_session

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def materialize_for_join(
    table: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it fits the threshold.

    Size is measured on the uncompressed rows. Larger tables use a sort-merge join, where adaptive
    query execution (AQE) splits the skewed partitions of the other side.
    """
    prepare_session(table.sparkSession)
    materialized_df = materialize(table)
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = materialized_df.select(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(materialized_df)
        if total_bytes <= broadcast_bytes
        else materialized_df.hint("merge")
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key, splitting skewed keys across tasks.

    AQE broadcasts the table if its runtime size allows, and otherwise splits the skewed partitions
    of ``df``. The skew join optimization requires both sides to come directly from a shuffle, which
    is not true of a table aggregated by the join key. The rebalance hint adds that shuffle.

    Set ``match_nulls`` for a null-safe join.
    """
    prepare_session(df.sparkSession)
    table = table.hint("rebalance")
    if not match_nulls:
        return df.join(table, list(join_keys), how)
    key_struct = struct(*join_keys)
    lookup_df = table.withColumn("_key", key_struct).drop(*join_keys)
    return df.withColumn("_key", key_struct).join(lookup_df, "_key", how).drop("_key")


def lookup_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    join_key: str,
    event_date_col: str,
    version_date_col: str,
) -> DataFrame:
    """As-of join each event to the latest version of its key on or before the event date.

    Unmatched events get nulls. ``versions_df`` must have one row per key and date. The window runs
    over each key's distinct dates rather than its events, so a heavily skewed key costs no more
    than any other. ``events_df`` is read twice and should be materialized.
    """
    version_struct = struct(
        *(column for column in versions_df.columns if column != join_key)
    )
    event_dates_df = events_df.select(join_key, event_date_col).dropna().distinct()
    valid_versions_df = versions_df.dropna(subset=[join_key, version_date_col]).select(
        join_key,
        col(version_date_col).alias(event_date_col),
        version_struct.alias("_version"),
    )
    is_event = col("_version").isNull()
    as_of_window = (
        Window.partitionBy(join_key)
        .orderBy(event_date_col, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_df = (
        valid_versions_df.unionByName(event_dates_df, allowMissingColumns=True)
        .withColumn("_answer", last("_version", ignorenulls=True).over(as_of_window))
        .filter(is_event)
        .select(join_key, event_date_col, "_answer.*")
    )
    return lookup(events_df, as_of_df, [join_key, event_date_col])
