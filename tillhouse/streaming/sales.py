"""Live hourly sales per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    max_by,
    min_by,
    struct,
    try_sum,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import start_of_hour
from tillhouse.functions.keys import prepend_key_hash
from tillhouse.operators.frames import materialize
from tillhouse.silver.order_items import is_sold
from tillhouse.silver.orders import with_item_totals
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.records import read_records
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.tables import Table
from tillhouse.streaming.batches import (
    arrival,
    is_batch_committed,
    materialize_batch,
    start_foreach_batch,
)

_GROUP_KEYS = ["store_id", "hour_start"]
_MEASURES = ["order_count", "units", "revenue"]


class HourlyStoreSales:
    """Maintains ``totals``: order count, units and revenue per store and hour.

    Each order is counted using its latest record by arrival, so an update can move or retract a
    sale. Totals are adjusted with deltas and never recomputed. The streaming aggregation emits an
    order's original contribution along with its latest record. Only the few resent orders are
    written to ``ledger``, which is read when an order has been received three or more times.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark, self._folder = spark, base_path
        self.ledger = KeyedTable(spark, f"{base_path}/ledger", ["order_id"])
        self.totals = Table(
            spark, f"{base_path}/totals", col("hour_start").cast("date")
        )

    def start(
        self, orders_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        fields = ["order_id", "store_id", "order_date", "order_status", "order_items"]
        sold_at = when(
            is_sold(ORDERS.value("order_status")), ORDERS.value("order_date")
        )
        entry = struct(
            *ORDERS.values("store_id"),
            start_of_hour(sold_at).alias("hour_start"),
            lit(1).cast("bigint").alias("order_count"),
            col("total_quantity").alias("units"),
            col("total_amount").alias("revenue"),
        )
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on replay.
        batch_time = col("batch_time")
        latest_df = (
            with_item_totals(read_records(orders_df, ORDERS, fields))
            .withColumns({"order_id": ORDERS.value("order_id"), "entry": entry})
            .withColumn("batch_time", current_timestamp())
            .dropna(subset=["order_id"])
            .groupBy(*prepend_key_hash("order_id"))
            .agg(
                max_by("entry", arrival()).alias("entry"),
                count("*").alias("times_sent"),
                min_by("entry", batch_time).alias("first_entry"),
                (F.min(batch_time) < F.max(batch_time)).alias("was_counted"),
            )
        )
        return start_foreach_batch(latest_df, self._apply_batch, self._folder, interval)

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the totals before the ledger, because the deltas need its pre-batch state."""
        history = struct(
            "order_id", "entry", "times_sent", "first_entry", "was_counted"
        )
        entries_df = batch_df.select(
            "entry.*", when(col("times_sent") > 1, history).alias("resent")
        )
        aggregated_df = materialize_batch(
            self._spark, _sum_measures(entries_df, "resent")
        )
        resent_df = aggregated_df.filter(col("resent").isNotNull()).select("resent.*")
        if not is_batch_committed(self.totals, batch_id):
            deltas_df = aggregated_df.drop("resent").unionByName(
                self._reversals(resent_df)
            )
            self._add_to_totals(deltas_df.dropna(subset=_GROUP_KEYS), batch_id)
        if not is_batch_committed(self.ledger, batch_id):
            self.ledger.put(resent_df.select("order_id", "entry"), batch=batch_id)

    def _reversals(self, resent_df: DataFrame) -> DataFrame:
        """Return negated entries that retract the previous contributions of resent orders."""
        counted_df = resent_df.filter("was_counted")
        lookup_keys_df = counted_df.filter(col("times_sent") > 2).select("order_id")
        ledger_df = self.ledger.find(
            lookup_keys_df, resent_df.select("order_id", "entry").schema
        )
        previous_df = counted_df.drop("entry").join(ledger_df, "order_id", "left")
        entries_df = previous_df.withColumn(
            "entry", coalesce("entry", "first_entry")
        ).select("entry.*")
        return entries_df.withColumns({name: -col(name) for name in _MEASURES})

    def _add_to_totals(self, deltas_df: DataFrame, batch_id: int) -> None:
        net_deltas_df = materialize(_sum_measures(deltas_df))
        affected_partitions = self.totals.partitions_of(net_deltas_df)
        stored_df = self.totals.read_or_empty(net_deltas_df.schema, affected_partitions)
        totals_df = _sum_measures(stored_df.unionByName(net_deltas_df)).filter(
            col("order_count") > 0
        )
        self.totals.replace_partitions(totals_df, affected_partitions, batch=batch_id)


def _sum_measures(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*_GROUP_KEYS, *keys).agg(
        *(try_sum(name).alias(name) for name in _MEASURES)
    )
