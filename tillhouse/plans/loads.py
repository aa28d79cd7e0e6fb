"""Jobs that replay incremental loads over a series of runs and backfill fact tables."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_sum

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.arithmetic import sum_money
from tillhouse.gold.inventory import inventory_fact
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.catalog import SILVER
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schedule import LATEST_RUN, PREVIOUS_RUN, SCHEDULED_RUNS, Run
from tillhouse.silver.order_item_load import OrderItemLoad
from tillhouse.silver.product_history_load import load_product_history
from tillhouse.sources.feeds import FEEDS, MASTER_FEEDS, ORDERS, PRODUCTS
from tillhouse.sources.landing import DOCUMENT_KEY
from tillhouse.sources.receipts import LandingLog
from tillhouse.sources.records import record_count, with_document
from tillhouse.storage.tables import Table

_HISTORY = "silver_products_history"
_HISTORY_GRAIN = ("product_history_key", "product_id", "source_snapshot_date")

# Stock history columns per run. The later schema drops one column and adds two.
STOCK_HISTORY_COLUMNS = {
    PREVIOUS_RUN: (*_HISTORY_GRAIN, "stock_quantity", "warranty_period", "loaded_at"),
    LATEST_RUN: (
        *_HISTORY_GRAIN,
        "stock_quantity",
        "weight_kg",
        "is_featured",
        "loaded_at",
    ),
}


def replay_runs(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    runs: Sequence[Run],
    model_names: Sequence[str],
) -> Warehouse:
    """Build the given models once per run and return the resulting warehouse."""
    warehouse = Warehouse(spark, source_dir, target_dir, runs[-1])
    for run in runs:
        Warehouse(spark, source_dir, warehouse.target_dir, run).build(*model_names)
    return warehouse


def bronze_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[Run] = SCHEDULED_RUNS,
) -> DataFrame:
    """Upsert all feeds into bronze for each run and list the stored documents."""
    tables = [f"bronze_{feed.name}" for feed in FEEDS]
    warehouse = replay_runs(spark, source_dir, target_dir, runs, tables)
    return list_bronze_documents(warehouse).drop("first_landed_at")


def list_bronze_documents(warehouse: Warehouse) -> DataFrame:
    """List every bronze document with its landing timestamps, record count and audit columns."""
    dfs_by_feed = {
        feed.name: with_document(warehouse.bronze(feed)).select(
            *DOCUMENT_KEY,
            "file_last_modified",
            "first_landed_at",
            record_count(feed).alias("record_count"),
            *AUDIT_COLUMNS,
        )
        for feed in FEEDS
    }
    return union_labelled("feed", dfs_by_feed)


def snapshot_histories(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[Run] = SCHEDULED_RUNS,
) -> DataFrame:
    """Update the six SCD Type 2 tables for each run and return all record versions."""
    tables = {feed.name: f"snapshot_{feed.name}" for feed in MASTER_FEEDS}
    warehouse = replay_runs(spark, source_dir, target_dir, runs, list(tables.values()))
    dfs_by_feed = {feed: warehouse.read(table) for feed, table in tables.items()}
    return union_labelled("feed", dfs_by_feed).drop("payload", *AUDIT_COLUMNS)


def products_history_incremental(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[Run] = SCHEDULED_RUNS,
) -> DataFrame:
    """Incrementally load the product history for each run and return stock levels and prices."""
    history_df = replay_runs(spark, source_dir, target_dir, runs, [_HISTORY]).read(
        _HISTORY
    )
    measures = ["stock_quantity", "reorder_level", "unit_price", "cost_price"]
    return history_df.select(
        *_HISTORY_GRAIN, "source_file", *measures, "supplier_id", "loaded_at"
    )


def products_history_schema_sync(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    columns_by_run: Mapping[Run, Sequence[str]] = STOCK_HISTORY_COLUMNS,
) -> DataFrame:
    """Load a subset of the product history columns, evolving the table schema between runs.

    Writes to a separate table to preserve the schema of the full history, which inventory depends on.
    """
    path = Warehouse(spark, source_dir, target_dir).path(SILVER, "stock_history")
    table = Table(spark, path, col("source_snapshot_date"))
    for run, columns in columns_by_run.items():
        load_product_history(
            table, Warehouse(spark, source_dir, run=run).bronze(PRODUCTS), columns
        )
    return table.read()


def order_items_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[Run] = SCHEDULED_RUNS,
) -> DataFrame:
    """Merge each run's newly landed orders into the order items table and return the change log."""
    path = Warehouse(spark, source_dir, target_dir).path(SILVER, "merged_order_items")
    loader = OrderItemLoad(spark, path)
    for run in runs:
        loader.merge(LandingLog(spark, source_dir, ORDERS), run)
    item_cols = [
        "order_id",
        "item_number",
        "order_status",
        "product_id",
        "quantity",
        "source_file",
    ]
    return loader.changes.read().select(
        "run_at", "order_item_key", "change_type", *item_cols
    )


def inventory_fact_backfill(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    month: date = date(2024, 7, 1),
    first_run: Run = PREVIOUS_RUN,
) -> DataFrame:
    """Backfill one month of the inventory fact from all files and return the table's daily totals.

    If the fact table does not exist, it is first built as of ``first_run``. The backfill is
    computed concurrently, so each job can use the cores the other leaves idle.
    """
    warehouse = Warehouse(spark, source_dir, target_dir, first_run)
    with ThreadPoolExecutor(1) as pool:
        build_future = None
        if not warehouse.table("fact_inventory").exists():
            build_future = pool.submit(
                inheritable_thread_target(spark)(warehouse.build), "fact_inventory"
            )
        restate_inventory_month(
            warehouse, Warehouse(spark, source_dir), month, after=build_future
        )
    return (
        warehouse.read("fact_inventory")
        .groupBy("date_key")
        .agg(
            count("*").alias("row_count"),
            count_if(col("store_key").isNull()).alias("unknown_store_rows"),
            count_if(col("supplier_key").isNull()).alias("unknown_supplier_rows"),
            try_sum("sold_quantity").alias("sold_quantity"),
            try_sum("purchased_quantity").alias("purchased_quantity"),
            sum_money("inventory_value").alias("inventory_value"),
        )
    )


def restate_inventory_month(
    target: Warehouse, source: Warehouse, month: date, after: Future | None = None
) -> None:
    """Overwrite one month of the inventory fact in ``target`` using the inputs from ``source``.

    The month filter is applied before snapshots fan out by store, and other partitions are not
    rewritten. ``after`` is a pending build of the target table that must succeed before the
    partition is replaced.
    """
    period = month.replace(day=1), month.replace(
        day=monthrange(month.year, month.month)[1]
    )
    inventory_df, *dimension_dfs = source.inputs_of(
        "fact_inventory", silver_inventory={"period": period}
    )
    month_df = inventory_df.filter(col("inventory_date").between(*period))
    fact_df = inventory_fact(month_df, *dimension_dfs).dropna(subset=["date_key"])
    target.table("fact_inventory").replace_partitions(
        fact_df, [f"{month:%Y-%m}"], after
    )
