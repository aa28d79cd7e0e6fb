"""Flatten raw records, select the latest record per entity, and quarantine invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, when

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.text import blank_to_null
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.catalog import AUDIT
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.snapshots.histories import current_state
from tillhouse.sources.feeds import FEEDS, MASTER_FEEDS, Feed
from tillhouse.sources.landing import DOCUMENT_KEY
from tillhouse.sources.records import (
    FILE_ORDER,
    field_count,
    payload_json,
    payload_text,
    read_payloads,
    root_array,
    with_document,
)
from tillhouse.storage.tables import Table


def feed_records_flatten(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return one row per record across all feeds, with its source metadata and JSON payload."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    record_dfs = {
        feed.name: read_payloads(warehouse.bronze(feed), feed).select(
            *FILE_ORDER,
            blank_to_null(payload_text(feed.id_field)).alias("entity_id"),
            field_count("payload").alias("field_count"),
            payload_json().alias("payload"),
        )
        for feed in FEEDS
    }
    return union_labelled("feed", record_dfs)


def snapshot_current_state(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the latest raw record per master-data entity, as used in snapshot change detection."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    state_dfs = {
        feed.name: current_state(warehouse.bronze(feed), feed) for feed in MASTER_FEEDS
    }
    return union_labelled("feed", state_dfs).drop(*AUDIT_COLUMNS)


def bad_input_quarantine(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid input with its raw text and reason, and store valid records separately.

    Return the quarantined rows without their raw text.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    checked_df = union_labelled(
        "feed",
        {feed.name: validate_input(warehouse.bronze(feed), feed) for feed in FEEDS},
    )
    quarantine_table = Table(spark, warehouse.path(AUDIT, "quarantine"))
    valid_table = Table(spark, warehouse.path(AUDIT, "sound_records"))
    is_valid = col("reason").isNull()
    outputs = {
        quarantine_table: checked_df.filter(~is_valid),
        valid_table: checked_df.filter(is_valid).drop("reason"),
    }
    run_concurrently(spark, lambda table: table.replace(outputs[table]), outputs)
    return quarantine_table.read().drop("raw_text")


def validate_input(documents_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record, plus one row at position 0 per invalid document.

    ``reason`` holds the validation error and is null for valid records.
    """
    document_error = (
        when(blank_to_null(col("raw_data")).isNull(), "empty")
        .when(col("document").isNull(), "invalid_json")
        .when(col("elements").isNull(), "no_root_array")
    )
    record_error = when(
        blank_to_null(payload_text(feed.id_field)).isNull(),
        when(field_count("payload").isNull(), "not_an_object").otherwise("missing_id"),
    )
    invalid_text = when(col("elements").isNull(), col("raw_data"))
    return (
        with_document(documents_df)
        .withColumn("elements", root_array(feed))
        .select(
            *DOCUMENT_KEY,
            "elements",
            document_error.alias("fault"),
            invalid_text.alias("text"),
        )
        .select("*", posexplode_outer("elements").alias("index", "payload"))
        .dropna(how="all", subset=["fault", "index"])
        .select(
            *DOCUMENT_KEY,
            coalesce(col("index") + 1, lit(0)).alias("position"),
            coalesce("fault", record_error).alias("reason"),
            coalesce("text", payload_json()).alias("raw_text"),
        )
    )
