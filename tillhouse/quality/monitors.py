"""Schema drift and daily volume monitors over the full delivery history of each feed."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    sqrt,
    to_date,
    when,
)

from tillhouse.functions.arithmetic import is_true, zero_if_null
from tillhouse.functions.dates import days_between
from tillhouse.operators.frames import union_labelled
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.landing import delivered_documents, read_landing
from tillhouse.sources.records import record_count, with_document

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Captures an optional key, then a value's first character or a closing bracket. Assumes valid JSON.
_MEMBER = re.compile(
    rf"[\s,]*+(?:({_STRING})\s*+:\s*+)?(?=(\S))(?:{_STRING}|[-+.\w]++|.)"
)
_JSON_TYPES = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}


def feed_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each feed's JSON paths and value types with counts and first and last seen times.

    Paths join keys with ``.`` and mark array elements with ``[]``, e.g. ``order_items[].quantity``.
    """
    document_dfs = {
        feed.name: delivered_documents(read_landing(spark, source_dir, feed))
        for feed in FEEDS
    }
    parsed_df = with_document(union_labelled("feed", document_dfs))
    valid_json = when(col("document").isNotNull(), col("raw_data")).alias("raw_data")
    return (
        _count_json_values(parsed_df.select("feed", "file_last_modified", valid_json))
        .groupBy("feed", "path", "json_type")
        .agg(
            F.sum("values").alias("value_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def feed_volume_anomalies(
    spark: SparkSession, source_dir: str, baseline_days: int = 14, deviations: int = 3
) -> DataFrame:
    """Count each feed's records per landing date and flag anomalies against a rolling baseline."""
    count_dfs = {
        feed.name: with_document(
            delivered_documents(read_landing(spark, source_dir, feed))
        ).select(
            to_date("file_last_modified").alias("day"),
            record_count(feed).alias("records"),
        )
        for feed in FEEDS
    }
    daily_df = _fill_missing_days(
        union_labelled("feed", count_dfs)
        .groupBy("feed", "day")
        .agg(F.sum("records").alias("records"))
    )
    window = (
        Window.partitionBy("feed")
        .orderBy("landing_date")
        .rowsBetween(-baseline_days, -1)
    )
    count = col("record_count").cast("decimal(16,0)")
    n = baseline_days
    baseline_sum = when(F.count("*").over(window) == n, F.sum(count).over(window))
    # Scale the variance by n(n-1) and the difference from the mean by n. Both are then integers,
    # so rounding cannot affect a day that falls exactly on the threshold.
    scaled_variance = (
        n * F.sum(count * count).over(window) - baseline_sum * baseline_sum
    )
    scaled_diff = n * count - baseline_sum
    return daily_df.withColumns(
        {
            "baseline_mean": baseline_sum.cast("double") / n,
            "baseline_stddev": sqrt(scaled_variance.cast("double") / (n * (n - 1))),
            "is_anomaly": is_true(
                (n - 1) * scaled_diff * scaled_diff
                > deviations**2 * n * scaled_variance
            ),
        }
    )


def _fill_missing_days(daily_df: DataFrame) -> DataFrame:
    day = col("day")
    next_delivery_day = lead(day).over(Window.partitionBy("feed").orderBy(day))
    return (
        daily_df.withColumn("until", coalesce(date_sub(next_delivery_day, 1), day))
        .withColumn("landing_date", explode(days_between(day, col("until"))))
        .select(
            "feed",
            "landing_date",
            zero_if_null(when(col("landing_date") == day, col("records"))).alias(
                "record_count"
            ),
        )
    )


def _count_json_values(documents_df: DataFrame) -> DataFrame:
    """Count record values by feed, JSON path and type for each batch of valid documents.

    This runs in Python because Spark's built-in functions cannot recurse. They would need one pass
    per nesting level and one row per value.
    """
    root_keys = {feed.name: feed.table for feed in FEEDS}
    keys = ["feed", "path", "json_type"]
    aggregations = [("values", "sum"), ("landed_at", "min"), ("landed_at", "max")]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = zip(batch["feed"].to_pylist(), batch["raw_data"])
            path_counts = [
                (
                    index,
                    _unescape_keys(path),
                    _JSON_TYPES.get(first_char, "number"),
                    count,
                )
                for index, (feed, text) in enumerate(documents)
                for (path, first_char), count in Counter(
                    _iter_json_values(text.as_py(), root_keys[feed])
                ).items()
            ]
            if path_counts:
                indices, *columns = map(pa.array, zip(*path_counts))
                feeds, timestamps = (
                    batch[name].take(indices) for name in ("feed", "file_last_modified")
                )
                table = pa.table(
                    [feeds, *columns, timestamps], [*keys, "values", "landed_at"]
                )
                summary = table.group_by(keys, use_threads=False).aggregate(
                    aggregations
                )
                yield from summary.rename_columns(
                    [*keys, "values", "first", "last"]
                ).to_batches()

    metrics_ddl = "values bigint, first timestamp_ntz, last timestamp_ntz"
    schema = f"feed string, path string, json_type string, {metrics_ddl}"
    return documents_df.mapInArrow(aggregate_batches, schema)


def _iter_json_values(text: str | None, root_key: str) -> Iterator[tuple[str, str]]:
    """Yield the path and first character of each value inside the records, at any depth.

    The stack holds the path prefix of each open object or array, or None for containers outside
    a record, whose direct members are not yielded.
    """
    prefixes: list[str | None] = [None]
    in_root_array = False
    for key, first_char in _MEMBER.findall((text or "").rstrip()):
        if first_char in "]}":
            prefixes.pop()
        elif (prefix := prefixes[-1]) is not None:
            path = prefix + key[1:-1]
            yield path, first_char
            if first_char in "[{":
                prefixes.append(path + ("." if first_char == "{" else "[]"))
        elif first_char in "[{":
            if len(prefixes) == 2:
                in_root_array = (
                    first_char == "[" and _unescape_keys(key[1:-1]) == root_key
                )
            prefixes.append(
                ""
                if len(prefixes) == 3 and in_root_array and first_char == "{"
                else None
            )


def _unescape_keys(path: str) -> str:
    return (
        json.loads(f'"{path}"').encode(errors="replace").decode()
        if "\\" in path
        else path
    )
