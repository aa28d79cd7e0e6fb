"""Ingest manifests: track what an incremental table has loaded from a landing log.

Landing time alone is not a reliable watermark, because uploads can be slow and copies keep their
original timestamp. A manifest instead lists each Parquet file read from the log, with the landing
time before which its rows were ingested. It takes effect in the same commit as the rows it covers.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, unix_millis

from tillhouse.functions.dates import time_literal
from tillhouse.operators.frames import union_all
from tillhouse.sources.feeds import Feed
from tillhouse.sources.landing import LANDING_SCHEMA, landing_path
from tillhouse.storage.files import Folder
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.tables import Table


class FileWatermark(NamedTuple):
    """A per-file watermark. ``edition`` is a fingerprint that detects overwritten files."""

    edition: str
    before: datetime


IngestManifest = dict[str, FileWatermark]


@dataclass(frozen=True)
class LandingLog:
    spark: SparkSession
    source_dir: str
    feed: Feed

    def receipt(
        self, landed_before: datetime | None, previous: IngestManifest
    ) -> IngestManifest:
        """Build the manifest after ``previous``, covering the log's current rows up to a cutoff."""
        path = landing_path(self.source_dir, self.feed)
        fingerprint = concat_ws("@", "length", unix_millis("modificationTime"))
        files = (
            self.spark.read.format("binaryFile").load(path).select("path", fingerprint)
        )
        # Collects only one row per file, which planning any scan of the log requires anyway.
        return {
            path: FileWatermark(
                fingerprint,
                max(
                    landed_before or datetime.max,
                    _get_watermark(previous, path, fingerprint),
                ),
            )
            for path, fingerprint in files.collect()
        }

    def rows_between(
        self, previous: IngestManifest, current: IngestManifest
    ) -> DataFrame:
        """Read the rows covered by ``current`` but not ``previous``, skipping all other files."""
        paths_by_interval = defaultdict(list)
        for path, (fingerprint, end) in current.items():
            if (start := _get_watermark(previous, path, fingerprint)) < end:
                paths_by_interval[start, end].append(path)
        reader = self.spark.read.schema(LANDING_SCHEMA)
        landed_at = col("file_last_modified")
        dfs = [
            reader.parquet(*paths).filter(
                (lit(start == datetime.min) | (landed_at >= time_literal(start)))
                & (lit(end == datetime.max) | (landed_at < time_literal(end)))
            )
            for (start, end), paths in paths_by_interval.items()
        ]
        return union_all(dfs or [reader.parquet()])


def read_manifest(table: Table | KeyedTable) -> IngestManifest:
    manifest_path = table.last_commit().notes.get("receipt")
    entries = (
        json.loads(Folder(table.spark, table.path).read_text(manifest_path))
        if manifest_path
        else {}
    )
    return {
        path: FileWatermark(fingerprint, datetime.fromisoformat(cutoff))
        for path, (fingerprint, cutoff) in entries.items()
    }


def write_manifest(
    table: Table | KeyedTable, manifest: IngestManifest
) -> dict[str, str]:
    """Write a manifest under the table path and return the commit metadata that activates it."""
    manifest_path = f"receipts/{uuid.uuid4().hex}.json"
    Folder(table.spark, table.path).publish_text(
        manifest_path, json.dumps(manifest, default=str)
    )
    return {"receipt": manifest_path}


def _get_watermark(manifest: IngestManifest, path: str, fingerprint: str) -> datetime:
    entry = manifest.get(path)
    return entry.before if entry and entry.edition == fingerprint else datetime.min
