"""Shared helpers for entity tables: deduplication, name standardization and validation flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.text import NAME_PUNCTUATION, full_name, title_case
from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.feeds import Feed, raw
from tillhouse.sources.landing import DOCUMENT_KEY
from tillhouse.sources.records import FILE_ORDER, read_records


def entity_key(entity_id: Column) -> list[Column]:
    """Return an entity's deduplication key. Records with a null ID are grouped by document key."""
    return [entity_id, *(when(entity_id.isNull(), col(name)) for name in DOCUMENT_KEY)]


def get_latest_records(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the most recently modified record per entity; ties go to the last in file order.

    Records are returned as raw text, so cleaning runs only on the deduplicated rows.
    """
    return latest_per_key(
        read_records(bronze, feed),
        entity_key(feed.value(feed.id_field)),
        [feed.value("last_modified_date"), *FILE_ORDER],
    )


def person_name_columns() -> list[Column]:
    """Return standardized ``first_name``, ``last_name`` and ``full_name`` columns."""
    first, last = (
        title_case(raw(field), NAME_PUNCTUATION)
        for field in ("first_name", "last_name")
    )
    return [
        first.alias("first_name"),
        last.alias("last_name"),
        full_name(first, last).alias("full_name"),
    ]


def with_invalid_flag(name: str, value: Column) -> list[Column]:
    """Return a validated column and a flag marking missing or invalid values."""
    return [value.alias(name), value.isNull().alias(f"invalid_{name}_flag")]
