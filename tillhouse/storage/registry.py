"""Register tables and views in the Spark catalog so any session can query the warehouse with SQL.

Every entry is an external table or a view, so replacing one does not affect the data. Entries
that were not created by Tillhouse are never replaced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.storage.files import Folder
from tillhouse.storage.tables import Table

_COMMENT_PREFIX = "Tillhouse"


def register_table(name: str, table: Table) -> None:
    """Point an external table at the current version. Readers switch to it atomically."""
    spark = table.spark
    schema = table.read().schema
    location = _quote_literal(table.location())
    if _is_replaceable(spark, name):
        columns = [
            (column.name, column.dataType) for column in spark.catalog.listColumns(name)
        ]
        if is_registered(name, table) and columns == table.read().dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
        f"LOCATION {location} COMMENT {_quote_literal(_table_comment(table))}"
    )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    _is_replaceable(spark, name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT '{_COMMENT_PREFIX} report' AS {query}"
    )


def is_registered(name: str, table: Table) -> bool:
    """Return whether ``name`` exists in this session's catalog and refers to ``table``."""
    catalog = table.spark.catalog
    return catalog.tableExists(name) and catalog.getTable(
        name
    ).description == _table_comment(table)


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(location)}")


def _table_comment(table: Table) -> str:
    return f"{_COMMENT_PREFIX} table {Folder(table.spark, table.path).uri()}"


def _is_replaceable(spark: SparkSession, name: str) -> bool:
    """Return whether the entry exists. Raise if it is managed or was not created by Tillhouse."""
    if not spark.catalog.tableExists(name):
        return False
    entry = spark.catalog.getTable(name)
    if entry.tableType == "MANAGED" or not (entry.description or "").startswith(
        _COMMENT_PREFIX
    ):
        raise ValueError(
            f"{name} is already in the catalog, and was not put there by {_COMMENT_PREFIX}"
        )
    return True


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
