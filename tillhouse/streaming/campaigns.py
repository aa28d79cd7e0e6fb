"""Daily order and customer counts per active campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, datediff, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.gold.marketing import in_campaign_window
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.records import read_records
from tillhouse.storage.merge import insert_missing, upsert
from tillhouse.storage.tables import Table
from tillhouse.streaming.batches import (
    ARRIVAL_ORDER,
    materialize_batch,
    start_foreach_batch,
)

_GROUP_KEYS = ["campaign_id", "order_date"]


class CampaignDailyOrders:
    """Maintains ``counts`` per campaign and order date from records that arrived on time.

    Records that arrive more than ``grace_days`` after their order date go to ``late_records``
    instead. Lateness depends on when the record's file landed, not on processing time.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, grace_days: int = 14
    ) -> None:
        self._spark, self._folder = spark, base_path
        self._grace_days = grace_days
        order_date = col("order_date")
        self.timely_records = Table(spark, f"{base_path}/timely_records", order_date)
        self.late_records = Table(spark, f"{base_path}/late_records", order_date)
        self.counts = Table(spark, f"{base_path}/counts", order_date)

    def start(
        self, orders_df: DataFrame, campaigns_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        ``campaigns_df`` is the static, cleaned campaign table. Materialize it first, because every
        micro-batch reads it.
        """
        id_cols = ["order_id", "customer_id", "campaign_id"]
        records_df = (
            read_records(orders_df, ORDERS, [*id_cols, "order_date"])
            .select(
                *ARRIVAL_ORDER,
                *ORDERS.values(*id_cols),
                ORDERS.value("order_date").cast("date").alias("order_date"),
            )
            .dropna(subset=["order_id", *_GROUP_KEYS])
            .withColumn(
                "days_to_land", datediff(to_date("file_last_modified"), "order_date")
            )
        )
        windows_df = campaigns_df.select("campaign_id", "start_date", "end_date")

        def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
            active_df = lookup(batch_df, windows_df, ["campaign_id"], "inner").filter(
                in_campaign_window()
            )
            self._count(active_df.select(*batch_df.columns))

        return start_foreach_batch(records_df, apply_batch, self._folder, interval)

    def _count(self, batch_df: DataFrame) -> None:
        is_on_time = col("days_to_land") <= self._grace_days
        on_time_order_count = count_distinct(when(is_on_time, col("order_id")))
        records_df = materialize_batch(
            self._spark, batch_df.dropDuplicates(ARRIVAL_ORDER)
        )
        insert_missing(
            self.timely_records, records_df.filter(is_on_time), ARRIVAL_ORDER
        )
        insert_missing(self.late_records, records_df.filter(~is_on_time), ARRIVAL_ORDER)
        record_tables = (self.timely_records, self.late_records)
        stored_df = union_all(table.read_around(records_df) for table in record_tables)
        affected_df = lookup(
            stored_df,
            records_df.select(*_GROUP_KEYS).distinct(),
            _GROUP_KEYS,
            "left_semi",
        )
        aggregated_df = affected_df.groupBy(*_GROUP_KEYS).agg(
            on_time_order_count.alias("order_count"),
            count_distinct(when(is_on_time, col("customer_id"))).alias(
                "customer_count"
            ),
            (count_distinct("order_id") - on_time_order_count).alias(
                "late_order_count"
            ),
        )
        counts_df = materialize_batch(self._spark, aggregated_df)
        upsert(self.counts, counts_df, _GROUP_KEYS)
