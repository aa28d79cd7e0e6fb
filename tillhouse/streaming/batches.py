"""Shared helpers for starting streaming queries and ordering records by arrival."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import materialize
from tillhouse.sources.records import FILE_ORDER
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.tables import Table

# These columns uniquely identify a source record and define its arrival order.
ARRIVAL_ORDER = ["file_last_modified", *FILE_ORDER]


def arrival() -> Column:
    return struct(*ARRIVAL_ORDER)


def materialize_batch(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize a micro-batch DataFrame for reuse and return it in the ``spark`` session.

    Caching is not enough: an eviction or cache miss would rerun the stream's stateful operator.
    A stateful stream's own session also has adaptive query execution (AQE) disabled.
    """
    return materialize(df.hint("rebalance"), spark)


def is_batch_committed(table: Table | KeyedTable, batch_id: int) -> bool:
    """Return whether the table already committed this batch. Only the last batch is replayed."""
    return table.last_commit().notes.get("batch") == batch_id


def start_foreach_batch(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    base_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``apply_batch`` on each batch of new or updated rows, checkpointing under ``base_path``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Without
    one, it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", f"{base_path}/progress")
        .trigger(**trigger)
        .start()
    )
