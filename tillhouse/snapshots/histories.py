"""SCD Type 2 history tables. Each run compares a feed's current state with the open versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.dates import time_literal
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.parsing import read_time
from tillhouse.operators.latest import latest_per_key
from tillhouse.schedule import Run
from tillhouse.sources.feeds import Feed
from tillhouse.sources.records import (
    FILE_ORDER,
    payload_json,
    payload_text,
    read_payloads,
)
from tillhouse.storage.tables import Table

_OPEN = "open"


def version_status() -> Column:
    """Return a version's partition value. Closed versions are immutable and never rewritten."""
    return when(col("valid_to").isNull(), _OPEN).otherwise("closed")


def current_state(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest raw record per entity ID, without normalizing the ID.

    A record with a missing or unparseable modification time is treated as the latest.
    """
    records = read_payloads(bronze, feed).withColumns(
        {
            "entity_id": payload_text(feed.id_field),
            "updated_at": read_time(payload_text("last_modified_date")),
        }
    )
    order_by = [col("updated_at").isNull(), "updated_at", *FILE_ORDER]
    return latest_per_key(records, ["entity_id"], order_by).select(
        "entity_id",
        "updated_at",
        *FILE_ORDER,
        payload_json().alias("payload"),
        *AUDIT_COLUMNS,
    )


def opening_versions(bronze: DataFrame, feed: Feed, run: Run) -> DataFrame:
    """Build one open version per entity, as for an initial load."""
    opened_at = time_literal(run.at)
    return (
        current_state(bronze, feed)
        .dropna(subset=["entity_id"])
        .select(
            "entity_id",
            opened_at.alias("opened_at"),
            col("updated_at").alias("valid_from"),
            lit(None).cast("timestamp_ntz").alias("valid_to"),
            "source_file",
            surrogate_key(col("entity_id"), opened_at, col("updated_at")).alias(
                "version_id"
            ),
            "payload",
            *AUDIT_COLUMNS,
        )
    )


def advance_versions(
    open_versions: DataFrame, candidates: DataFrame, run: Run
) -> DataFrame:
    """Return the existing open versions, closed where needed, plus the versions this run opens.

    A candidate is inserted if its ID has no open version or if it is strictly newer, in which case
    the old version is closed at the candidate's ``valid_from``. If either timestamp is null, the
    old version stays open. A version with no matching candidate is closed at the run time.
    """
    joined = open_versions.select(
        "entity_id", struct(*candidates.columns).alias("old")
    ).join(
        candidates.select("entity_id", struct("*").alias("new")), "entity_id", "full"
    )
    old, new = col("old"), col("new")
    is_newer = new.valid_from > old.valid_from
    closed_at = when(new.isNull(), time_literal(run.at)).when(is_newer, new.valid_from)
    versions = array(
        old.withField("valid_to", closed_at), when(old.isNull() | is_newer, new)
    )
    return (
        joined.select(explode(versions).alias("version")).dropna().select("version.*")
    )


def merge_history(table: Table, bronze: DataFrame, feed: Feed, run: Run) -> None:
    """Merge a run into the history table in a single commit. The merge is idempotent."""
    versions = opening_versions(bronze, feed, run)
    if table.exists():
        versions = advance_versions(table.read([_OPEN]), versions, run)
    table.replace_partitions(versions, [_OPEN])
