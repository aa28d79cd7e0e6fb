"""Incrementally load order items from newly landed files and maintain a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, inline, lit, struct, when

from tillhouse.bronze.documents import (
    AUDIT_COLUMNS,
    bronze_documents,
    repartition_documents,
)
from tillhouse.functions.arithmetic import is_true
from tillhouse.functions.dates import time_literal
from tillhouse.operators.frames import materialize
from tillhouse.schedule import Run
from tillhouse.silver.order_items import item_versions, deduplicate_items
from tillhouse.sources.landing import DOCUMENT_KEY
from tillhouse.sources.receipts import (
    LandingLog,
    IngestManifest,
    write_manifest,
    read_manifest,
)
from tillhouse.sources.records import FILE_ORDER
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.tables import Table

_KEY = "order_item_key"
_LOG_COLUMNS = ["entry", "run_at", "change_type"]


class OrderItemLoad:
    """Maintain four tables in one directory, merging only the affected documents and orders.

    ``items`` is the order-item table. ``changes`` logs its inserts, updates and deletes.
    ``versions`` stores the items of all current documents, including superseded versions: when a
    redelivery removes a record, its items fall back to an older version without reparsing JSON.
    ``documents`` tracks each current document's landing time and order IDs.

    ``changes`` acts as a write-ahead log: a merge commits to it first, along with the ingest
    manifest, then updates the other tables. An interrupted merge is either never logged or is
    completed by the next merge, so every change is logged exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        item_key = ["order_id", "item_number"]
        self.items = KeyedTable(spark, f"{folder}/items", item_key)
        self.changes = Table(spark, f"{folder}/changes", col("entry"), gather=False)
        self.versions = KeyedTable(
            spark, f"{folder}/versions", [*item_key, *FILE_ORDER]
        )
        self.documents = KeyedTable(spark, f"{folder}/documents", DOCUMENT_KEY)

    def merge(self, log: LandingLog, run: Run) -> None:
        """Merge unprocessed rows from the order landing log, up to the run's cutoff."""
        if _last_merge_number(self.documents) < _last_merge_number(self.changes):
            self._take(log, read_manifest(self.changes), run)
        previous_manifest = read_manifest(self.documents)
        manifest = log.receipt(run.landed_before, previous_manifest)
        if manifest != previous_manifest or not self.changes.exists():
            self._take(log, manifest, run)

    def _take(self, log: LandingLog, receipt: IngestManifest, run: Run) -> None:
        """Apply the next merge to each table that has not yet committed it."""
        entry = _last_merge_number(self.documents) + 1
        batch = log.rows_between(read_manifest(self.documents), receipt)
        compared = materialize(self._compare_documents(batch))
        fresh = compared.filter("NOT is_stale").drop("is_stale")
        stale = compared.filter("is_stale")
        incoming = item_versions(repartition_documents(bronze_documents(batch, run)))
        if not stale.isEmpty():
            incoming = incoming.join(stale, DOCUMENT_KEY, "left_anti")
        incoming = materialize(incoming)
        if _last_merge_number(self.versions) < entry:
            self._merge_items(fresh, incoming, entry, receipt, run)
        order_ids = incoming.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct("order_id")).alias("held")
        )
        documents = fresh.drop("held").join(order_ids, DOCUMENT_KEY, "left")
        self.documents.put(
            documents, entry=entry, **write_manifest(self.documents, receipt)
        )

    def _compare_documents(self, batch: DataFrame) -> DataFrame:
        """Look up each document's stored order IDs and flag it as stale unless it is newer."""
        landed_at = F.max("file_last_modified").alias("landed_at")
        latest = batch.groupBy(*DOCUMENT_KEY).agg(landed_at)
        null_order_ids = lit(None).cast("array<struct<order_id:string>>")
        schema = latest.withColumn("held", null_order_ids).schema
        stored = self.documents.find(latest.select(*DOCUMENT_KEY), schema)
        return (
            latest.join(
                stored.withColumnRenamed("landed_at", "stored_at"), DOCUMENT_KEY, "left"
            )
            .withColumn("is_stale", is_true(col("landed_at") <= col("stored_at")))
            .drop("stored_at")
        )

    def _merge_items(
        self,
        fresh: DataFrame,
        incoming: DataFrame,
        entry: int,
        receipt: IngestManifest,
        run: Run,
    ) -> None:
        """Recompute the latest items for orders currently or previously in the fresh documents."""
        order_ids = incoming.select("order_id").union(fresh.select(inline("held")))
        stored = materialize(self.versions.find(order_ids, incoming.schema))
        if _last_merge_number(self.changes) < entry:
            current = incoming.unionByName(
                stored.join(fresh, DOCUMENT_KEY, "left_anti")
            )
            changes = _diff_items(
                deduplicate_items(stored), deduplicate_items(current)
            ).withColumns({"entry": lit(entry), "run_at": time_literal(run.at)})
            self.changes.append(
                changes, entry=entry, **write_manifest(self.changes, receipt)
            )
        if _last_merge_number(self.items) < entry:
            logged = self.changes.read([str(entry)])
            is_delete = col("change_type") == "delete"
            upserts, deletes = (
                logged.filter(cond).drop(*_LOG_COLUMNS)
                for cond in (~is_delete, is_delete)
            )
            self.items.put(upserts, deletes, entry=entry)
        self.versions.put(
            incoming, stored.join(fresh, DOCUMENT_KEY, "left_semi"), entry=entry
        )


def _last_merge_number(table: Table | KeyedTable) -> int:
    """Return the sequence number of the last merge committed to the table, or 0 if none."""
    return table.last_commit().notes.get("entry", 0)


def _diff_items(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return changed items, with new values for inserts and updates and old values for deletes."""
    joined = before.select(_KEY, struct(*after.columns).alias("old")).join(
        after.select(_KEY, struct("*").alias("new")), _KEY, "full"
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        joined.filter(
            ~old.dropFields(*AUDIT_COLUMNS).eqNullSafe(new.dropFields(*AUDIT_COLUMNS))
        )
        .withColumn("item", coalesce(new, old))
        .select("item.*", change_type.alias("change_type"))
    )
