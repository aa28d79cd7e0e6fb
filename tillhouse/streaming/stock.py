"""Streaming alerts for low stock and out-of-stock orders, based on product snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    lag,
    lead,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.arithmetic import is_true
from tillhouse.functions.parsing import date_in_name
from tillhouse.silver.order_items import item_value
from tillhouse.sources.feeds import ORDERS, PRODUCTS, raw
from tillhouse.sources.records import read_records
from tillhouse.storage.merge import insert_missing, upsert
from tillhouse.storage.tables import Table
from tillhouse.streaming.batches import arrival, materialize_batch, start_foreach_batch

_READING_KEY = ["product_id", "snapshot_date"]
_READING_COLUMNS = ["stock_quantity", "reorder_level", "supplier_id"]
_PRODUCT_DAY_KEY = ["product_id", "order_date"]


class LowStockAlerts:
    """Maintains ``alerts``: the snapshots in which a product's stock fell below its reorder level.

    A late or corrected snapshot can add, move or retract alerts, but only from its date onward.
    ``openings`` stores each product's last reading before each partition of ``readings``, so
    earlier partitions are never scanned. Alerts are recomputed only for products in the batch.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark, self._folder = spark, base_path
        snapshot_date = col("snapshot_date")
        self.readings = Table(spark, f"{base_path}/readings", snapshot_date)
        self.openings = Table(spark, f"{base_path}/openings", col("period"))
        self.alerts = Table(spark, f"{base_path}/alerts", snapshot_date)

    def start(
        self, products_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        readings_df = (
            _stock_reports(products_df)
            .dropna(subset=["reorder_level"])
            .groupBy(*_READING_KEY)
            .agg(max_by(struct(*_READING_COLUMNS), "arrival").alias("reading"))
            .select(*_READING_KEY, "reading.*")
        )
        return start_foreach_batch(
            readings_df, self._apply_batch, self._folder, interval
        )

    def _apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = materialize_batch(self._spark, batch_df)
        affected = self.readings.partitions_of(updates_df)
        upsert(self.readings, updates_df, _READING_KEY)
        start_candidates = [
            name
            for name in self.openings.partitions()
            if affected and name <= min(affected)
        ]
        start_period = max(start_candidates, default="")
        periods = sorted(
            name
            for name in self.readings.partitions()
            if affected and name >= start_period
        )
        opening_df = self.openings.read_or_empty(
            updates_df.schema, [start_period]
        ).drop("period")

        def join_batch_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return df.join(updates_df.select("product_id"), "product_id", how)

        alerts_df = _detect_low_stock_transitions(
            join_batch_keys(opening_df), join_batch_keys(self.readings.read(periods))
        )
        unchanged_df = join_batch_keys(
            self.alerts.read_or_empty(alerts_df.schema, periods), "left_anti"
        )
        self.alerts.replace_partitions(alerts_df.unionByName(unchanged_df), periods)
        if later_periods := periods[1:]:
            history_df = opening_df.unionByName(self.readings.read(periods[:-1]))
            self.openings.replace_partitions(
                _carry_forward_readings(history_df, later_periods), later_periods
            )


class OutOfStockOrders:
    """Maintains ``matches``: orders for products reported out of stock that day or the day before.

    Either side of the join can arrive first, with unbounded delay. Both are stored partitioned by
    order date, and each micro-batch joins its new rows on each side to the other's stored rows.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark, self._folder = spark, base_path
        order_date = col("order_date")
        self.order_lines = Table(spark, f"{base_path}/order_lines", order_date)
        self.stock_outs = Table(spark, f"{base_path}/stock_outs", order_date)
        self.matches = Table(spark, f"{base_path}/matches", order_date)

    def start(
        self, orders_df: DataFrame, products_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        lines_df = (
            read_records(orders_df, ORDERS, ["order_id", "order_date", "order_items"])
            .withColumn("order_date", ORDERS.value("order_date").cast("date"))
            .withColumn("item", explode(raw("order_items")))
            .withColumn("product_id", item_value(col("item"), "product_id"))
            .select(*ORDERS.values("order_id"), *_PRODUCT_DAY_KEY)
            .dropna()
        )
        affected_dates = array("snapshot_date", date_add("snapshot_date", 1))
        stock_outs_df = (
            _stock_reports(products_df)
            .filter(col("stock_quantity") <= 0)
            .select(*_READING_KEY, explode(affected_dates).alias("order_date"))
        )
        combined_df = lines_df.unionByName(stock_outs_df, allowMissingColumns=True)
        return start_foreach_batch(
            combined_df, self._apply_batch, self._folder, interval
        )

    def _apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        deduped_df = materialize_batch(self._spark, batch_df.distinct())
        lines_df = deduped_df.drop("snapshot_date").dropna()
        stock_outs_df = deduped_df.drop("order_id").dropna()
        insert_missing(self.order_lines, lines_df, lines_df.columns)
        insert_missing(self.stock_outs, stock_outs_df, stock_outs_df.columns)
        joined_df = lines_df.join(
            self.stock_outs.read_around(lines_df), _PRODUCT_DAY_KEY
        ).unionByName(
            self.order_lines.read_around(stock_outs_df).join(
                stock_outs_df, _PRODUCT_DAY_KEY
            )
        )
        matches_df = materialize_batch(
            self._spark, joined_df.select(*deduped_df.columns).distinct()
        )
        insert_missing(self.matches, matches_df, matches_df.columns)


def _stock_reports(products_df: DataFrame) -> DataFrame:
    """Return product records that have an ID, a stock quantity and a date in their file name."""
    fields = ["product_id", *_READING_COLUMNS]
    return (
        read_records(products_df, PRODUCTS, fields)
        .withColumn("snapshot_date", date_in_name("source_file"))
        .select(*PRODUCTS.values(*fields), "snapshot_date", arrival().alias("arrival"))
        .dropna(subset=[*_READING_KEY, "stock_quantity"])
    )


def _carry_forward_readings(
    readings_df: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Return each product's last reading before the start of each ``period`` (a month or a day)."""
    snapshot_date = col("snapshot_date")
    next_date = lead(snapshot_date).over(
        Window.partitionBy("product_id").orderBy(snapshot_date)
    )

    def is_opening_reading(period: Column) -> Column:
        return (snapshot_date < period.cast("date")) & ~is_true(
            col("next_day") < period.cast("date")
        )

    period_col = explode(F.filter(lit(list(periods)), is_opening_reading))
    return (
        readings_df.withColumn("next_day", next_date)
        .withColumn("period", period_col)
        .drop("next_day")
    )


def _detect_low_stock_transitions(
    opening_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Return low-stock readings that do not directly follow another low-stock reading.

    ``opening_df`` supplies each product's last reading before those in ``readings_df``.
    """
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    is_low = col("stock_quantity") < col("reorder_level")
    return (
        readings_df.withColumn("wanted", lit(True))
        .unionByName(opening_df, allowMissingColumns=True)
        .withColumns(
            {
                "previous_stock": lag("stock_quantity").over(product_window),
                "was_low": is_true(lag(is_low).over(product_window)),
            }
        )
        .filter(col("wanted") & is_low & ~col("was_low"))
        .select(
            *_READING_KEY,
            "stock_quantity",
            "reorder_level",
            "previous_stock",
            "supplier_id",
        )
    )
