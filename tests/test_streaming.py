"""Streaming tests for late, duplicate and corrected deliveries, and mid-batch failure recovery.

All names and contact details are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest

from tests.hostile_feeds import generate_fuzzed_logs
from tests.support import (
    make_log_row,
    frame,
    measured_work,
    outage_before_commit,
    rows,
    write_logs,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schedule import LATEST_RUN
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS, STORES
from tillhouse.sources.landing import stream_landing
from tillhouse.streaming.bronze import start_bronze_upsert
from tillhouse.streaming.campaigns import CampaignDailyOrders
from tillhouse.streaming.catalog import LIVE, LIVE_TABLES, await_streams, start_stream
from tillhouse.streaming.customers import CurrentCustomers
from tillhouse.streaming.sales import HourlyStoreSales
from tillhouse.streaming.stock import LowStockAlerts, OutOfStockOrders


@pytest.fixture
def play(spark, tmp_path):
    """Return a function that writes and processes batches one at a time.

    The last batch fails before committing ``failing_table``, then the stream is restarted.
    """

    def run_batches(start_query, feeds, batches, failing_table):
        def process_available():
            streams = [
                stream_landing(spark, str(tmp_path / "inbox"), feed) for feed in feeds
            ]
            start_query(*streams).awaitTermination()

        for batch in batches:
            write_logs(tmp_path / "inbox", **batch)
            if batch is batches[-1]:
                with outage_before_commit(failing_table):
                    process_available()
            process_available()

    return run_batches


def orders(landed: str, *records: dict) -> dict:
    return make_log_row("orders", list(records), f"{landed}.json", landed)


def snapshot(day: str, stock: int, landed: str = "2024-07-01") -> dict:
    record = {"product_id": "P", "stock_quantity": stock, "reorder_level": 5}
    return make_log_row("products", [record], f"{day}.json", landed)


def test_older_delivery_does_not_overwrite_newer(spark, tmp_path, play):
    old_row = make_log_row("stores", "old", "a.json", "2024-05-01")
    new_row = make_log_row("stores", None, "a.json", "2024-06-01")
    old_only_row = make_log_row("stores", "second row", "a.json", "2024-05-01", row=2)
    warehouse = Warehouse(spark, f"{tmp_path}/inbox")
    stream_time = datetime(2030, 1, 1)
    table = warehouse.table("bronze_stores")
    batches = [{"stores": [new_row, new_row]}, {"stores": [old_row, old_only_row]}]
    start_query = partial(start_bronze_upsert, table=table, clock=lambda: stream_time)
    play(start_query, [STORES], batches, "bronze_stores")
    assert rows(
        table.read(), "row_num", "raw_data", "first_landed_at", "loaded_at"
    ) == [
        (1, None, datetime(2024, 5, 1), stream_time),
        (2, "second row", datetime(2024, 5, 1), stream_time),
    ]
    warehouse.build("bronze_stores")
    assert (
        rows(table.read(), "loaded_at", "batch_id")
        == [(LATEST_RUN.at, LATEST_RUN.id)] * 2
    )


def test_late_arriving_stale_record_does_not_update_customer(spark, tmp_path, play):
    def make_customer_log_rows(
        file_name: str, landed: str, *versions: tuple
    ) -> list[dict]:
        fields = ("customer_id", "first_name", "last_modified_date")
        return [
            make_log_row(
                "customers", [dict(zip(fields, v)) for v in versions], file_name, landed
            )
        ]

    first_batch = make_customer_log_rows(
        "z.json", "2024-05-03", ("A", "kept", "2024-05-02"), ("B", "z", None)
    )
    second_batch = make_customer_log_rows(
        "a.json", "2024-06-01", ("A", "old", "2024-05-01"), ("B", "b", None)
    )
    job = CurrentCustomers(spark, str(tmp_path))
    play(
        job.start,
        [CUSTOMERS],
        [{"customers": first_batch}, {"customers": second_batch}],
        "contacts",
    )
    assert rows(job.contacts.read(), "customer_id", "full_name") == [
        ("A", "Kept"),
        ("B", "B"),
    ]


@pytest.mark.parametrize("failing_table", ["totals", "ledger"])
def test_sales_corrections_and_returns_apply_exactly_once(
    spark, tmp_path, play, failing_table
):
    def make_order(order_id: str, hour: int, status: str = "Completed") -> dict:
        return {
            "order_id": order_id,
            "store_id": "S",
            "order_date": f"2024-05-01 {hour}:30:00",
            "order_status": status,
            "order_items": [{"quantity": 2, "unit_price": 5}],
        }

    initial = orders(
        "2024-05-05",
        make_order("MOVED", 10),
        make_order("RETURNED", 11),
        make_order("STAYS", 11),
    )
    corrections = orders(
        "2024-06-09", make_order("MOVED", 12), make_order("RETURNED", 11, "Returned")
    )
    stale = orders("2024-05-02", make_order("STAYS", 15))
    job = HourlyStoreSales(spark, str(tmp_path))
    first_update = orders("2024-05-20", make_order("MOVED", 17))
    batches = [
        {"orders": files}
        for files in ([initial], [first_update], [corrections, stale, initial])
    ]
    play(job.start, [ORDERS], batches, failing_table)
    assert rows(job.totals.read()) == [
        ("S", datetime(2024, 5, 1, 11), 1, 2, 10),
        ("S", datetime(2024, 5, 1, 12), 1, 2, 10),
    ]


def test_late_campaign_orders_are_routed_to_late_records_once(spark, tmp_path, play):
    def make_order(order_id: str, day: str = "2024-05-01") -> dict:
        return {
            "order_id": order_id,
            "customer_id": "X",
            "campaign_id": "C",
            "order_date": day,
        }

    campaign_rows = [("C", date(2024, 5, 1), date(2024, 5, 2))]
    campaigns = frame(
        spark, campaign_rows, "campaign_id string, start_date date, end_date date"
    )
    late = orders("2024-05-16", make_order("BOTH"), make_order("LATE"))
    on_time = orders(
        "2024-05-15",
        make_order("BOTH"),
        make_order("TIMELY"),
        make_order("OUTSIDE", "2024-05-03"),
    )
    job = CampaignDailyOrders(spark, str(tmp_path))
    batches = [{"orders": [late, late]}, {"orders": [on_time, late]}]
    play(lambda stream: job.start(stream, campaigns), [ORDERS], batches, "counts")
    assert rows(job.counts.read()) == [("C", date(2024, 5, 1), 2, 1, 1)]
    assert rows(job.late_records.read(), "order_id") == [("BOTH",), ("LATE",)]


def test_late_snapshots_update_and_retract_alerts(spark, tmp_path, play):
    stock_by_day = {"2024-03-01": 9, "2024-05-01": 2, "2024-06-01": 8, "2024-06-02": 1}
    first_batch = [snapshot(day, stock) for day, stock in stock_by_day.items()]
    second_batch = [
        snapshot("2024-04-01", 3),
        snapshot("2024-06-02", 5, landed="2024-07-02"),
    ]
    job = LowStockAlerts(spark, str(tmp_path))
    play(
        job.start,
        [PRODUCTS],
        [{"products": first_batch}, {"products": second_batch}],
        "alerts",
    )
    assert rows(job.alerts.read()) == [("P", date(2024, 4, 1), 3, 5, 9, None)]


def test_out_of_stock_join_is_independent_of_arrival_order(spark, tmp_path, play):
    def make_order(day: str) -> dict:
        return {
            "order_id": day,
            "order_date": day,
            "order_items": [{"product_id": "P"}] * 2,
        }

    early_orders = orders(
        "2024-06-02", make_order("2024-06-01"), make_order("2024-06-02")
    )
    batches = [
        {"orders": [early_orders], "products": [snapshot("2024-04-10", -1)]},
        {
            "orders": [orders("2024-08-01", make_order("2024-04-10")), early_orders],
            "products": [snapshot("2024-05-31", 0), snapshot("2024-06-02", 1)],
        },
    ]
    job = OutOfStockOrders(spark, str(tmp_path))
    play(job.start, [ORDERS, PRODUCTS], batches, "matches")
    assert rows(job.matches.read(), "order_id", "snapshot_date") == [
        ("2024-04-10", date(2024, 4, 10)),
        ("2024-06-01", date(2024, 5, 31)),
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("current_customers", "contacts"),
        ("hourly_store_sales", "totals"),
        ("campaign_daily_orders", "counts"),
        ("low_stock_alerts", "alerts"),
        ("out_of_stock_orders", "matches"),
    ],
)
def test_multiple_micro_batches_match_single_batch(spark, tmp_path, name, table):
    logs = generate_fuzzed_logs(seed=5)
    for offset in range(3):
        write_logs(
            tmp_path, **{feed: log_rows[offset::3] for feed, log_rows in logs.items()}
        )
    bulk_warehouse = Warehouse(spark, str(tmp_path))
    incremental_warehouse = Warehouse(spark, str(tmp_path))
    await_streams(start_stream(bulk_warehouse, name))
    [query] = start_stream(
        incremental_warehouse, name, interval="10 milliseconds", files_per_batch=1
    )
    query.processAllAvailable()
    query.stop()
    jobs = [
        LIVE_TABLES[name][0](spark, warehouse.path(LIVE, name))
        for warehouse in (bulk_warehouse, incremental_warehouse)
    ]
    bulk_table, incremental_table = (getattr(job, table) for job in jobs)
    assert incremental_table.last_commit().version == 3
    assert rows(incremental_table.read()) == rows(bulk_table.read()) != []


def activity(month: int, day: int, entities: int) -> dict[str, list[dict]]:
    """Generate one day of customer, order and stock logs. Only product IDs repeat across months."""
    event_date = f"{2022 + month // 12}-{month % 12 + 1:02}-{day:02}"
    order_fields = {
        "store_id": "S",
        "order_date": event_date,
        "order_status": "Completed",
    }
    records_by_feed = {
        "customers": [{"customer_id": f"{month}-{n}"} for n in range(entities)],
        "orders": [
            {"order_id": f"{month}-{n}", **order_fields} for n in range(entities)
        ],
        "products": [
            {"product_id": n, "stock_quantity": n % 2 * day, "reorder_level": 5}
            for n in range(entities)
        ],
    }
    return {
        feed: [make_log_row(feed, records, event_date, event_date)]
        for feed, records in records_by_feed.items()
    }


@pytest.mark.parametrize(
    "name", ["current_customers", "hourly_store_sales", "low_stock_alerts"]
)
def test_small_batch_cost_does_not_scale_with_history_size(spark, tmp_path, name):
    costs = []
    for num_months in (2, 20):
        folder = tmp_path / str(num_months)
        warehouse = Warehouse(spark, str(folder))
        for month in range(num_months):
            write_logs(folder, **activity(month, 1, entities=100))
        await_streams(start_stream(warehouse, name))
        write_logs(folder, **activity(num_months - 1, 9, entities=10))
        with measured_work(spark) as metrics:
            await_streams(start_stream(warehouse, name))
        costs.append((metrics["rows_read"], metrics["rows_written"]))
    assert costs[0] == costs[1] > (0, 0)
