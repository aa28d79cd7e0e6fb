"""Publish a warehouse to the Spark catalog and show that later writes are visible to readers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import literal_rows
from tillhouse.plans.catalog import SCHEMAS
from tillhouse.plans.loads import restate_inventory_month
from tillhouse.plans.refresh import refresh, run_log
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schedule import PREVIOUS_RUN, Run
from tillhouse.session import run_concurrently


def warehouse_catalog_publish(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    schemas: Mapping[str, str] = SCHEMAS,
    month: date = date(2024, 7, 1),
    first_run: Run = PREVIOUS_RUN,
) -> DataFrame:
    """Publish all models, backfill a month of inventory and return row counts before and after.

    Counts are queried from a separate session. If the warehouse has never been built, it is first
    built as of ``first_run``.
    """
    warehouse = Warehouse(spark, source_dir, target_dir, first_run)
    if not run_log(spark, warehouse.target_dir).exists():
        refresh(warehouse)
    table_names = warehouse.publish(schemas)
    counts_before = _count_from_new_session(spark, table_names)
    restate_inventory_month(warehouse, Warehouse(spark, source_dir), month)
    counts_after = _count_from_new_session(spark, table_names)
    summary_rows = [
        {
            "schema_name": table.namespace[-1],
            "model": table.name,
            "object_type": "view" if table.tableType == "VIEW" else "table",
            "rows_before": lit(rows_before).cast("bigint"),
            "rows_after": lit(rows_after).cast("bigint"),
        }
        for table, rows_before, rows_after in zip(
            map(spark.catalog.getTable, table_names), counts_before, counts_after
        )
    ]
    return literal_rows(spark, summary_rows)


def _count_from_new_session(spark: SparkSession, table_names: list[str]) -> list[int]:
    session = spark.newSession()
    return run_concurrently(
        session,
        lambda name: session.sql(f"SELECT count(*) FROM {name}").first()[0],
        table_names,
    )
