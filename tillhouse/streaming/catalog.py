"""Registry of named streams, with their source feeds and warehouse output paths."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.catalog import BRONZE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tillhouse.sources.landing import stream_landing
from tillhouse.streaming.bronze import start_bronze_upsert
from tillhouse.streaming.campaigns import CampaignDailyOrders
from tillhouse.streaming.customers import CurrentCustomers
from tillhouse.streaming.sales import HourlyStoreSales
from tillhouse.streaming.stock import LowStockAlerts, OutOfStockOrders

LIVE = "live"

# Live table name -> (class that maintains it, streaming source feeds, static input models).
LIVE_TABLES = {
    "current_customers": (CurrentCustomers, [CUSTOMERS], []),
    "hourly_store_sales": (HourlyStoreSales, [ORDERS], []),
    "campaign_daily_orders": (CampaignDailyOrders, [ORDERS], ["silver_campaigns"]),
    "low_stock_alerts": (LowStockAlerts, [PRODUCTS], []),
    "out_of_stock_orders": (OutOfStockOrders, [ORDERS, PRODUCTS], []),
}
STREAMS = (BRONZE, *LIVE_TABLES)


def start_stream(
    warehouse: Warehouse,
    name: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start one of ``STREAMS``: a single query for a live table, or one per feed for bronze."""

    def read_feed(feed: Feed) -> DataFrame:
        return stream_landing(
            warehouse.spark, warehouse.source_dir, feed, files_per_batch
        )

    def load_bronze(feed: Feed) -> StreamingQuery:
        table = warehouse.table(f"bronze_{feed.name}")
        screen = partial(warehouse.screen, feed)
        return start_bronze_upsert(read_feed(feed), table, interval, screen=screen)

    if name == BRONZE:
        return [load_bronze(feed) for feed in FEEDS]
    stream_cls, feeds, models = LIVE_TABLES[name]
    inputs = [
        *map(read_feed, feeds),
        *(warehouse.reusable(model, "*") for model in models),
    ]
    return [
        stream_cls(warehouse.spark, warehouse.path(LIVE, name)).start(*inputs, interval)
    ]


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
