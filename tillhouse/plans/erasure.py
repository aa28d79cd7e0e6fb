"""Erase customers' personal data from a warehouse and prevent later loads from restoring it."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.bronze.erasure import erase_from_documents, erase_from_history
from tillhouse.functions.arithmetic import is_true, zero_if_null, sum_money
from tillhouse.functions.text import blank_to_null
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.sources.records import payload_text, read_records, with_document
from tillhouse.storage.merge import insert_missing

MODELS = _BRONZE, _HISTORY, _SILVER = (
    "bronze_customers",
    "snapshot_customers",
    "silver_customers",
)

_log = logging.getLogger(__name__)


def customer_data_erasure(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    active_since: date = date(2024, 4, 1),
) -> DataFrame:
    """Erase customers with no recent orders, reload the feed and summarize the remaining data."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    warehouse.build(*MODELS)
    recent_orders_df = warehouse.read("silver_orders").filter(
        col("order_date") >= active_since
    )
    active_ids_df = recent_orders_df.select("customer_id").distinct()
    erase_customers(
        warehouse,
        warehouse.read(_SILVER).join(active_ids_df, "customer_id", "left_anti"),
    )
    warehouse.build(*MODELS)
    return summarize_remaining_data(warehouse)


def erase_customers(warehouse: Warehouse, customers_df: DataFrame) -> list[str]:
    """Erase each ``customer_id`` in ``customers_df`` from the bronze, snapshot and silver tables.

    The IDs are persisted first and applied by every later load, so an interrupted erasure is safe
    to retry. The landing log is not modified. Superseded files are deleted only if this
    ``warehouse`` instance wrote them. Folders from earlier runs may still contain erased values,
    so they are logged and returned for the retention job to expire.
    """
    ids_df = customers_df.select(blank_to_null(col("customer_id")).alias("customer_id"))
    insert_missing(warehouse.erasures, ids_df.dropna().distinct(), ["customer_id"])
    for name, erase_fn in (
        (_BRONZE, erase_from_documents),
        (_HISTORY, erase_from_history),
    ):
        table = warehouse.table(name)
        table.replace(erase_fn(table.read(), warehouse.erasures.read()))
    warehouse.build(_SILVER)
    for name in MODELS:
        warehouse.table(name).discard_own_leftovers()
    stale_folders = [
        folder for name in MODELS for folder in warehouse.table(name).unused_folders()
    ]
    if stale_folders:
        _log.warning(
            "The erasure is complete once these folders have expired: %s", stale_folders
        )
    return stale_folders


def summarize_remaining_data(warehouse: Warehouse) -> DataFrame:
    """Return the erasure flag, row count, valid contact count and spend per model and customer."""
    fields = ["customer_id", "email", "phone", "total_spend"]
    payload_cols = [
        CUSTOMERS.fields[name].read(payload_text(name, "document")) for name in fields
    ]
    bronze_df, history_df, silver_df = (warehouse.table(name).read() for name in MODELS)
    dfs_by_model = {
        _BRONZE: read_records(bronze_df, CUSTOMERS, fields).select(
            *CUSTOMERS.values(*fields)
        ),
        _HISTORY: with_document(history_df, "payload")
        .select(*payload_cols)
        .toDF(*fields),
        _SILVER: silver_df.select(*fields),
    }
    grouped = union_labelled("model", dfs_by_model).groupBy("model", "customer_id")
    measures = {
        "row_count": count("*"),
        "contact_count": count(coalesce("email", "phone")),
        "total_spend": sum_money(zero_if_null("total_spend")),
    }
    return (
        grouped.agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(
            warehouse.erasures.read().withColumn("erased", lit(True)),
            "customer_id",
            "left",
        )
        .select(
            "model", "customer_id", is_true(col("erased")).alias("erased"), *measures
        )
    )
