"""Upserts and schema evolution for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.storage.tables import Table, column_types

MOST_APPENDS = 100


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert rows, replacing existing rows with the same key, in a single commit.

    Only the affected partitions are rewritten, so a row's key must determine its partition.
    ``df`` must have unique, non-null keys and is evaluated more than once.
    """
    if not table.exists():
        table.replace(df)
        return
    partitions = table.partitions_of(df)
    unchanged = table.read(partitions).join(df.select(*keys), list(keys), "left_anti")
    table.replace_partitions(df.unionByName(unchanged), partitions)


def insert_missing(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Append rows whose key is not in the table. Has the same preconditions as :func:`upsert`."""
    if table.exists():
        df = df.join(table.read_around(df), list(keys), "left_anti").select(*df.columns)
    append_and_compact(table, df)


def append_and_compact(table: Table, df: DataFrame, **metadata: object) -> None:
    """Append rows and compact each fragmented partition into one directory, in a single commit."""
    fragmented_partitions = find_fragmented_partitions(table)
    rows_to_compact = table.read_or_empty(df.schema, fragmented_partitions)
    table.replace_partitions(
        df.unionByName(rows_to_compact), fragmented_partitions, **metadata
    )


def find_fragmented_partitions(table: Table) -> list[str]:
    """Return the partitions with enough small appends to slow down reads."""
    folders = table.last_commit().folders
    return [
        partition for partition in folders if len(folders[partition]) >= MOST_APPENDS
    ]


def sync_columns(table: Table, model: StructType) -> None:
    """Evolve a stored table's schema to match its model.

    Removed columns are dropped, columns with changed types are cast, and new columns are null in
    existing rows. The table is rewritten, so a dropped column's values cannot reappear later.
    """
    existing = table.read()
    if column_types(existing.schema) == column_types(model):
        return
    new_columns = {
        name: lit(None) for name in model.names if name not in existing.columns
    }
    columns = [col(field.name).cast(field.dataType) for field in model]
    table.replace(existing.withColumns(new_columns).select(*columns))
