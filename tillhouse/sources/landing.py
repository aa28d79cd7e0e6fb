"""Landing logs: one Parquet table per feed, with one row per document delivery.

A document is keyed by its source file and row number. Files may be redelivered, and the same
delivery may be logged twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first

from tillhouse.functions.dates import time_literal
from tillhouse.functions.keys import prepend_key_hash
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.repeats import merge_duplicates_for_parsing
from tillhouse.sources.feeds import Feed

LANDING_SCHEMA = "source_file string, row_num bigint, file_last_modified timestamp_ntz, raw_data string"
DOCUMENT_KEY = ["source_file", "row_num"]
DELIVERY_KEY = [*DOCUMENT_KEY, "file_last_modified"]


def landing_path(source_dir: str, feed: Feed) -> str:
    return f"{source_dir}/{feed.table}.parquet"


def read_landing(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Read a feed's landing log, optionally filtered to rows that landed before a cutoff."""
    landing = spark.read.schema(LANDING_SCHEMA).parquet(landing_path(source_dir, feed))
    if landed_before is None:
        return landing
    return landing.filter(col("file_last_modified") < time_literal(landed_before))


def stream_landing(
    spark: SparkSession, source_dir: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed's landing log as a stream of the Parquet files added to its directory."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path(source_dir, feed))


def current_documents(landing: DataFrame) -> DataFrame:
    """Return the latest delivery of each document, even if it is malformed."""
    return latest_per_key(landing, DOCUMENT_KEY, ["file_last_modified"])


def delivered_documents(landing: DataFrame) -> DataFrame:
    """Return all deliveries, including superseded ones, deduplicated by delivery key."""

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*prepend_key_hash(*DELIVERY_KEY))
        return grouped.agg(first("raw_data").alias("raw_data")).select(
            *DELIVERY_KEY, "raw_data"
        )

    return merge_duplicates_for_parsing(landing, DELIVERY_KEY, deduplicate)
