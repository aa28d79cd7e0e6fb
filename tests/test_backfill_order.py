"""An initial backfill writes the fact and the restated month concurrently but commits in order."""

from __future__ import annotations

import threading

import pytest

from tests.support import make_log_row, rows, write_logs
from tillhouse.plans.loads import inventory_fact_backfill
from tillhouse.plans.warehouse import Warehouse
from tillhouse.storage.tables import Table


@pytest.fixture
def feeds(tmp_path) -> str:
    """Write landing logs with June and July snapshots, both corrected in August."""

    def make_snapshot(snapshot_date: str, landed_at: str, stock: int) -> dict:
        return make_log_row(
            "products",
            [{"product_id": "P", "stock_quantity": stock}],
            snapshot_date,
            landed_at,
        )

    snapshots = [
        make_snapshot("2024-06-28", "2024-06-29", 9),
        make_snapshot("2024-07-01", "2024-07-02", 7),
        make_snapshot("2024-06-28", "2024-08-02", 8),
        make_snapshot("2024-07-01", "2024-08-02", 5),
    ]
    order = {"order_id": "A", "store_id": "S", "order_items": [{"product_id": "P"}]}
    orders = [make_log_row("orders", [order], "a", "2024-06-01")]
    return write_logs(tmp_path / "log", products=snapshots, orders=orders)


def test_restated_month_is_written_during_build_and_committed_after(
    spark, feeds, tmp_path, monkeypatch
):
    month_written = threading.Event()
    write_files = Table._write_files
    replace = Table.replace

    def write_and_signal(table, data):
        written = write_files(table, data)
        month_written.set()
        return written

    def wait_then_replace(table, data):
        assert month_written.wait(120)
        assert not table.exists()
        replace(table, data)

    monkeypatch.setattr(Table, "_write_files", write_and_signal)
    monkeypatch.setattr(Table, "replace", wait_then_replace)
    inventory_fact_backfill(spark, feeds, str(tmp_path))
    fact = Warehouse(spark, feeds, str(tmp_path)).table("fact_inventory")
    assert fact.last_commit().version == 2
    stock_levels = rows(fact.read(), "date_key", "beginning_stock", "ending_stock")
    assert stock_levels == [(20240628, None, 9), (20240701, 8, 5)]


def test_failed_build_leaves_no_partial_fact_table(spark, feeds, tmp_path, monkeypatch):
    def fail_build(warehouse, name):
        raise OSError("simulated outage")

    monkeypatch.setattr(Warehouse, "build", fail_build)
    with pytest.raises(OSError, match="simulated outage"):
        inventory_fact_backfill(spark, feeds, str(tmp_path))
    assert not Warehouse(spark, feeds, str(tmp_path)).table("fact_inventory").exists()
