"""Streaming ingestion into the same bronze tables that batch runs use."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.bronze.documents import upsert_documents
from tillhouse.schedule import Run
from tillhouse.storage.tables import Table
from tillhouse.streaming.batches import is_batch_committed, start_foreach_batch


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def start_bronze_upsert(
    landing: DataFrame,
    table: Table,
    interval: str | None = None,
    clock: Callable[[], datetime] = utc_now,
    screen: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Upsert a feed's documents as they arrive. An older version never overwrites a newer one.

    Each micro-batch is passed through ``screen`` and timestamped using ``clock``.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            upsert_documents(table, screen(batch_df), Run(clock()), batch=batch_id)

    return start_foreach_batch(landing, apply_batch, table.path, interval)
