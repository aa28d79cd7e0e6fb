"""Audits of field values that cleaning changes, rejects, or silently converts to null or zero."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tillhouse.functions.text import (
    LABEL_PUNCTUATION,
    NAME_PUNCTUATION,
    blank_to_null,
    pascal_case,
    title_case,
    upper_case,
)
from tillhouse.operators.frames import (
    literal_rows,
    materialize,
    union_all,
    union_labelled,
)
from tillhouse.operators.joins import lookup
from tillhouse.plans.warehouse import Warehouse
from tillhouse.silver.entities import get_latest_records
from tillhouse.silver.products import BRAND_MARKS
from tillhouse.silver.stores import store_postal_text
from tillhouse.silver.suppliers import supplier_address_part
from tillhouse.sources import feeds
from tillhouse.sources.feeds import Feed, FieldType, raw
from tillhouse.sources.records import read_records

Standardizer = Callable[[Column], Column]

STANDARDIZATION_RULES: dict[Feed, dict[str, Standardizer]] = {
    feeds.CUSTOMERS: {
        "last_name": partial(title_case, marks=NAME_PUNCTUATION),
        "address.street": title_case,
        "address.city": title_case,
        "loyalty_tier": upper_case,
    },
    feeds.PRODUCTS: {
        "name": pascal_case,
        "category": pascal_case,
        "brand": partial(title_case, marks=BRAND_MARKS),
    },
    feeds.CAMPAIGNS: {"campaign_type": partial(title_case, marks=LABEL_PUNCTUATION)},
}

_CAST_TYPES = ("number", "whole", "money", "date", "time")
_OUTCOMES = ("missing", "unreadable", "readable")


def text_standardization(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Map each raw spelling of a name or label to its standard form, and count its variants."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    spellings_df = materialize(
        union_all(
            _count_spelling_variants(warehouse.bronze(feed), feed, rules)
            for feed, rules in STANDARDIZATION_RULES.items()
        )
    )
    join_keys = ["field", "standard_value"]
    counts_df = spellings_df.groupBy(*join_keys).agg(count("*").alias("spelling_count"))
    return lookup(spellings_df, counts_df, join_keys).select(
        *spellings_df.columns, "spelling_count"
    )


def contact_validation(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List each entity's missing and invalid emails, phones and postal codes with raw values."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    personal_fields = {feeds.EMAIL: raw("email"), feeds.PHONE: raw("phone")}
    fields_by_feed = {
        feeds.CUSTOMERS: {**personal_fields, feeds.POSTAL: raw("address.zip_code")},
        feeds.EMPLOYEES: personal_fields,
        feeds.SUPPLIERS: {
            feeds.EMAIL: raw("contact_information.email"),
            feeds.PHONE: raw("contact_information.phone"),
            feeds.POSTAL: supplier_address_part("postal_code"),
        },
        feeds.STORES: {feeds.POSTAL: store_postal_text()},
    }
    invalid_dfs = {
        feed.name: _find_invalid_contacts(warehouse.bronze(feed), feed, fields)
        for feed, fields in fields_by_feed.items()
    }
    return union_labelled("feed", invalid_dfs)


def cast_failure_audit(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count the missing, unparseable and valid values of every numeric, date and time field."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    outcome_dfs = {
        feed.name: _cast_outcomes(warehouse.bronze(feed), feed) for feed in feeds.FEEDS
    }
    counts_df = (
        union_labelled("feed", outcome_dfs)
        .groupBy("feed", "field")
        .agg(
            count("*").alias("total_count"),
            *(
                count_if(col("outcome") == name).alias(f"{name}_count")
                for name in _OUTCOMES
            ),
        )
    )
    declared_fields = [
        {"feed": feed.name, "field": _field_name(path), "kind": feed.fields[path].name}
        for feed in feeds.FEEDS
        for path in _cast_paths(feed)
    ]
    return (
        literal_rows(spark, declared_fields)
        .join(counts_df, ["feed", "field"], "left")
        .fillna(0)
    )


def _count_spelling_variants(
    bronze_df: DataFrame, feed: Feed, rules: Mapping[str, Standardizer]
) -> DataFrame:
    """Count records per raw value, grouping first so each distinct value is standardized once."""
    names = {path: lit(f"{feed.name}.{path}") for path in rules}
    entries = [
        struct(names[path].alias("field"), raw(path).alias("raw_value"))
        for path in rules
    ]
    standardized = [
        when(col("field") == names[path], standardize(col("raw_value")))
        for path, standardize in rules.items()
    ]
    return (
        read_records(bronze_df, feed, [path.partition(".")[0] for path in rules])
        .select(inline(array(*entries)))
        .dropna()
        .groupBy("field", "raw_value")
        .agg(
            coalesce(*standardized).alias("standard_value"),
            count("*").alias("record_count"),
        )
    )


def _find_invalid_contacts(
    bronze_df: DataFrame, feed: Feed, fields: Mapping[FieldType, Column]
) -> DataFrame:
    entries = [
        struct(
            lit(field_type.name).alias("field"),
            raw_value.alias("raw_value"),
            _failure_reason(raw_value, field_type, "invalid").alias("problem"),
        )
        for field_type, raw_value in fields.items()
    ]
    return (
        get_latest_records(bronze_df, feed)
        .select(feed.value(feed.id_field).alias("entity_id"), inline(array(*entries)))
        .dropna(subset=["entity_id", "problem"])
    )


def _cast_outcomes(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row with the cast outcome of each typed value, including values inside arrays."""

    def classify_value(path: str, raw_value: Column) -> Column:
        outcome = _failure_reason(raw_value, feed.fields[path], "unreadable").otherwise(
            "readable"
        )
        return struct(lit(_field_name(path)).alias("field"), outcome.alias("outcome"))

    def classify_field(path: str) -> Column:
        array_path, array_marker, element_field = path.partition("[].")
        if not array_marker:
            return array(classify_value(path, raw(path)))
        elements = coalesce(raw(array_path), array())
        return transform(
            elements, lambda element: classify_value(path, element[element_field])
        )

    paths = _cast_paths(feed)
    records_df = read_records(
        bronze_df, feed, [path.partition("[]")[0] for path in paths]
    )
    return records_df.select(inline(concat(*map(classify_field, paths))))


def _failure_reason(
    raw_value: Column, field_type: FieldType, invalid_label: str
) -> Column:
    """Return ``missing`` if null or blank, ``invalid_label`` if unparseable, otherwise null."""
    return when(blank_to_null(raw_value).isNull(), "missing").when(
        field_type.read(raw_value).isNull(), invalid_label
    )


def _cast_paths(feed: Feed) -> list[str]:
    return [
        path
        for path, field_type in feed.fields.items()
        if field_type.name in _CAST_TYPES
    ]


def _field_name(path: str) -> str:
    return path.replace("[]", "")
