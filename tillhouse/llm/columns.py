"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tillhouse.operators.joins import materialize_for_join


def text_or_empty(name: str) -> Column:
    return coalesce(col(name), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    names = df.schema[temp_column].dataType.names
    return df.withColumns({name: col(temp_column)[name] for name in names}).drop(
        temp_column
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build an (ID, text hash) key that distinguishes documents with null or duplicate IDs."""
    return F.struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    )


def join_findings(
    docs: DataFrame,
    join_key: Column,
    findings: DataFrame,
    build_outputs: Callable[[Column], Column],
    broadcast_bytes: int,
) -> DataFrame:
    """Left-join per-document findings onto ``docs`` and add the derived output columns.

    ``findings`` must have at most one row per ``join_key`` value, stored in its ``row`` column.
    ``build_outputs`` maps a document's finding (null if unmatched) to a struct of new columns.
    The documents are shuffled only if ``findings`` is too large to broadcast.
    """
    key_column = unique_column_name(docs, "row")
    finding_column = unique_column_name(docs, "found")
    lookup_df = materialize_for_join(findings, broadcast_bytes).select(
        F.struct("*").alias(finding_column)
    )
    joined = docs.withColumn(key_column, join_key).join(
        lookup_df, col(key_column) == col(finding_column)["row"], "left"
    )
    return flatten_struct(joined, build_outputs(col(finding_column))).drop(
        key_column, finding_column
    )
