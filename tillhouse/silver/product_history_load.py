"""Incremental loading of the product history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.frames import materialize
from tillhouse.silver.products import clean_product_history
from tillhouse.storage.merge import sync_columns, upsert
from tillhouse.storage.tables import Table

# Default watermark when the history table has no dated rows yet.
_INITIAL_WATERMARK = date(1900, 1, 1)


def load_product_history(
    table: Table,
    bronze: DataFrame,
    columns: Sequence[str] = ("*",),
    full_refresh: bool = False,
) -> None:
    """Upsert snapshots from files dated after the latest stored snapshot.

    Undated, late-arriving or corrected files are therefore only picked up by the initial load or a
    ``full_refresh``. The table schema evolves to match ``columns``.
    """
    if full_refresh or not table.exists():
        table.replace(clean_product_history(bronze).select(*columns))
        return
    watermark = (
        table.read().agg(F.max("source_snapshot_date")).first()[0] or _INITIAL_WATERMARK
    )
    snapshots = clean_product_history(
        bronze.filter(col("file_date") > watermark)
    ).select(*columns)
    sync_columns(table, snapshots.schema)
    upsert(table, materialize(snapshots), ["product_history_key"])
