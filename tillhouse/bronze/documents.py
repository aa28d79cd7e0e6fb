"""Bronze tables: complete raw documents, upserted by source file and row.

Tables are partitioned by the date in the file name, which is derived from the key. New documents
are appended, and a partition is rewritten only when one of its documents is redelivered. Most
documents have no duplicates. They are identified from the key columns, so their payloads are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, max_by

from tillhouse.functions.arithmetic import is_true
from tillhouse.functions.dates import time_literal
from tillhouse.functions.keys import prepend_key_hash
from tillhouse.functions.parsing import date_in_name
from tillhouse.operators.repeats import merge_duplicates_for_parsing, merge_duplicates
from tillhouse.schedule import Run
from tillhouse.sources.landing import DOCUMENT_KEY
from tillhouse.sources.receipts import LandingLog, write_manifest, read_manifest
from tillhouse.storage.merge import find_fragmented_partitions
from tillhouse.storage.tables import Table

AUDIT_COLUMNS = ["loaded_at", "batch_id"]


def file_date() -> Column:
    """Extract the date from a row's source file name."""
    return date_in_name("source_file")


def bronze_documents(landing: DataFrame, run: Run) -> DataFrame:
    """Return the result of ``run`` loading the landing rows into an empty bronze table."""
    documents = _to_storage_schema(
        merge_duplicates_for_parsing(
            _add_audit_columns(landing, run), DOCUMENT_KEY, _merge_document_versions
        )
    )
    return repartition_documents(documents) if run.landed_before else documents


def repartition_documents(documents: DataFrame) -> DataFrame:
    """Rebalance documents for parsing, since one period's rows are skewed into a few log files."""
    return documents.hint("rebalance", *map(col, DOCUMENT_KEY))


def load_bronze(
    table: Table, log: LandingLog, run: Run, screen: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge a feed's landing log into its bronze table, applying the ``screen`` transform.

    With ``run.only_new``, the load is incremental: only rows that no previous run has processed are
    read, regardless of landing time. Cost then scales with the new data rather than the whole log.
    """
    previous_manifest = read_manifest(table) if run.only_new else {}
    manifest = log.receipt(run.landed_before, previous_manifest)
    landing = log.rows_between(previous_manifest, manifest)
    upsert_documents(table, landing, run, screen, **write_manifest(table, manifest))


def upsert_documents(
    table: Table,
    landing: DataFrame,
    run: Run,
    screen: Callable[[DataFrame], DataFrame] = lambda df: df,
    **metadata: object,
) -> None:
    """Upsert landing rows into a bronze table, keeping the latest delivery of each document.

    Every incoming document gets this run's audit values, and other stored documents are retained.
    ``screen`` may rewrite the payloads. It is applied after the merge, because the merge scans its
    input more than once.
    """
    deliveries = _add_audit_columns(landing, run)
    partitions_to_rewrite = []
    if table.exists():
        partitions_to_rewrite, partitions_to_read = _find_affected_partitions(
            table, landing
        )
        existing = (
            table.read(partitions_to_read)
            .drop("file_date")
            .withColumn("is_landing", lit(False))
        )
        deliveries = deliveries.unionByName(existing)
    documents = merge_duplicates(
        deliveries,
        DOCUMENT_KEY,
        lambda df: table.gathered(_merge_document_versions(df)),
    )
    # Coalesce to the input partition count so the few merged documents don't create small files.
    num_partitions = max(deliveries.rdd.getNumPartitions(), 1)
    table.replace_partitions(
        _to_storage_schema(screen(documents)).coalesce(num_partitions),
        partitions_to_rewrite,
        **metadata,
    )


def _find_affected_partitions(
    table: Table, landing: DataFrame
) -> tuple[list[str], list[str]]:
    """Return the partitions to rewrite, and the subset not fully covered by the incoming rows."""
    incoming = landing.groupBy(*DOCUMENT_KEY).agg(
        F.min("file_last_modified").alias("first"),
        F.max("file_last_modified").alias("last"),
    )
    first, last = col("first"), col("last")
    is_covered = (first <= col("first_landed_at")) & (last >= col("file_last_modified"))
    existing = table.read_around(landing)
    matched_partitions = (
        existing.join(incoming, DOCUMENT_KEY, "left")
        .groupBy(table.partition_name(existing))
        .agg(bool_and(is_true(is_covered)), count(first).alias("seen"))
        .filter(col("seen") > 0)
    )
    coverage = {
        name: is_covered for name, is_covered, _ in matched_partitions.collect()
    }
    partitions_to_rewrite = [*coverage, *find_fragmented_partitions(table)]
    return partitions_to_rewrite, [
        name for name in partitions_to_rewrite if not coverage.get(name)
    ]


def _add_audit_columns(landing: DataFrame, run: Run) -> DataFrame:
    return landing.withColumns(
        {
            "first_landed_at": col("file_last_modified"),
            "loaded_at": time_literal(run.at),
            "batch_id": lit(run.id),
            "is_landing": lit(True),
        }
    )


def _merge_document_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each document, with the audit values of the run loading it."""
    merged = deliveries.groupBy(*prepend_key_hash(*DOCUMENT_KEY)).agg(
        F.max("file_last_modified").alias("file_last_modified"),
        F.min("first_landed_at").alias("first_landed_at"),
        max_by("raw_data", "file_last_modified").alias("raw_data"),
        *(max_by(col_name, "is_landing").alias(col_name) for col_name in AUDIT_COLUMNS),
        F.max("is_landing").alias("is_landing"),
    )
    return merged.select(*deliveries.columns)


def _to_storage_schema(documents: DataFrame) -> DataFrame:
    """Select the bronze columns, materializing ``file_date`` to enable predicate pushdown."""
    landing_cols = [*DOCUMENT_KEY, "file_last_modified", "raw_data", "first_landed_at"]
    return documents.select(
        *landing_cols, *AUDIT_COLUMNS, file_date().alias("file_date")
    )
