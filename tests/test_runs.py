"""Tests for idempotent reruns, failure recovery and incremental loads."""

from __future__ import annotations

import os
import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_table,
    make_log_row,
    measured_work,
    outage_before_commit,
    rows,
    run_sql,
    settings,
    write_logs,
)
from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.crosscheck import standalone_sql
from tillhouse.operators import repeats
from tillhouse.plans.loads import replay_runs, restate_inventory_month
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schedule import FIRST_RUN, LATEST_RUN, PREVIOUS_RUN, SCHEDULED_RUNS, Run
from tillhouse.silver import order_item_load
from tillhouse.silver.order_item_load import OrderItemLoad
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.landing import delivered_documents
from tillhouse.sources.receipts import LandingLog


def get_expected_after_run(run: Run, source_dir: str, query_name: str):
    """Return a query's expected rows, using the history tables as of the given scheduled run."""
    history_overrides = {
        "silver_products_history": f"FROM loaded WHERE loaded_at <= '{run.at}'",
        "sizes": "FROM warehouse_build WHERE layer <> 'snapshot' UNION ALL "
        "SELECT 'snapshot', 'snapshot_' || feed, count(*) "
        f"FROM versions WHERE opened_at <= '{run.at}' GROUP BY feed",
    }
    query = standalone_sql(
        query_name, history_overrides, run.landed_before and f"'{run.landed_before}'"
    )
    loaded_sql, versions_sql = map(
        standalone_sql, ("incrementally_loaded_history", "entity_versions")
    )
    history_ctes = f"loaded AS ({loaded_sql}), versions AS ({versions_sql})"
    return run_sql(source_dir, f"WITH {history_ctes} FROM ({query})")


def test_snapshot_tracks_updated_deleted_and_reinserted_entities(spark, tmp_path):
    def make_store_log_row(landed: str, **modified_dates: str | None) -> dict:
        records = [
            {"store_id": key, "last_modified_date": day}
            for key, day in modified_dates.items()
        ]
        return make_log_row("stores", records, "stores.json", landed)

    log_rows = [
        make_store_log_row(
            "2024-05-01", CHANGES="2024-01-01", RETURNS="2024-02-01", UNDATED=None
        ),
        make_store_log_row("2024-07-01", CHANGES="2024-06-15", UNDATED="2024-06-20"),
        make_store_log_row(
            "2024-09-01",
            CHANGES="2024-03-01",
            RETURNS="2024-02-01",
            UNDATED="2024-08-20",
        ),
    ]
    source = write_logs(tmp_path, stores=log_rows)
    repeated_runs = [run for run in SCHEDULED_RUNS for _ in range(2)]
    warehouse = replay_runs(spark, source, None, repeated_runs, ["snapshot_stores"])
    assert rows(
        warehouse.read("snapshot_stores"), "entity_id", "opened_at", "valid_to"
    ) == [
        ("CHANGES", FIRST_RUN.at, datetime(2024, 6, 15)),
        ("CHANGES", PREVIOUS_RUN.at, None),
        ("RETURNS", FIRST_RUN.at, PREVIOUS_RUN.at),
        ("RETURNS", LATEST_RUN.at, None),
        ("UNDATED", FIRST_RUN.at, None),
    ]
    with pytest.raises(ValueError, match="cannot follow"):
        replay_runs(
            spark, source, warehouse.target_dir, [FIRST_RUN], ["snapshot_stores"]
        )


def test_incremental_load_does_not_rewrite_existing_files(spark, tmp_path):
    landing_dates = {"2024-05-01.json": "2024-05-02", "2024-05-30.json": "2024-06-10"}
    log_rows = [make_log_row("stores", [], *file) for file in landing_dates.items()]
    source = write_logs(tmp_path, stores=log_rows)
    warehouse = replay_runs(spark, source, None, [FIRST_RUN], ["bronze_stores"])
    table = warehouse.table("bronze_stores")
    initial_files = set(table.read().inputFiles())
    incremental_run = replace(LATEST_RUN, only_new=True)
    replay_runs(
        spark, source, warehouse.target_dir, [incremental_run], ["bronze_stores"]
    )
    assert initial_files < set(table.read().inputFiles())
    assert rows(table.read(), "loaded_at") == [(FIRST_RUN.at,), (LATEST_RUN.at,)]


def test_late_arriving_snapshot_requires_full_refresh(spark, tmp_path):
    landing_dates = {
        "2024-05-10": "2024-05-11",
        "2024-05-03": "2024-07-01",
        "2024-07-05": "2024-07-06",
    }
    log_rows = [
        make_log_row("products", [{"product_id": "P"}], *file)
        for file in landing_dates.items()
    ]
    source = write_logs(tmp_path, products=log_rows)
    table_name = "silver_products_history"
    warehouse = replay_runs(
        spark, source, None, [FIRST_RUN, LATEST_RUN, LATEST_RUN], [table_name]
    )
    assert rows(warehouse.read(table_name), "source_file") == [
        ("2024-05-10",),
        ("2024-07-05",),
    ]
    full_refresh = replace(LATEST_RUN, full_refresh=True)
    replay_runs(spark, source, warehouse.target_dir, [full_refresh], [table_name])
    assert warehouse.read(table_name).count() == 3


@pytest.mark.parametrize("failing_table", ["changes", "items", "versions", "documents"])
def test_item_merge_logs_changes_exactly_once_after_failure(
    spark, tmp_path, failing_table
):
    def make_delivery(file_name: str, landed: str, *quantities: int) -> dict:
        record = {"order_id": "O", "order_items": [{"quantity": n} for n in quantities]}
        return make_log_row("orders", [record], file_name, landed)

    log_rows = [
        make_delivery("2024-04-01.json", "2024-04-02", 1),
        make_delivery("2024-05-01.json", "2024-05-02", 5, 6),
        make_delivery("2024-05-01.json", "2024-09-02"),
    ]
    source = write_logs(tmp_path, orders=log_rows)
    loader = OrderItemLoad(spark, str(tmp_path))
    landing_log = LandingLog(spark, source, ORDERS)
    loader.merge(landing_log, FIRST_RUN)
    with outage_before_commit(failing_table):
        loader.merge(landing_log, LATEST_RUN)
    for _ in range(2):
        loader.merge(landing_log, LATEST_RUN)
    assert rows(
        loader.changes.read(), "run_at", "item_number", "change_type", "quantity"
    ) == [
        (FIRST_RUN.at, 1, "insert", 5),
        (FIRST_RUN.at, 2, "insert", 6),
        (LATEST_RUN.at, 1, "update", 1),
        (LATEST_RUN.at, 2, "delete", 6),
    ]
    expected = run_sql(source, standalone_sql("silver_order_items"))
    assert_same_table(loader.items.read().drop(*AUDIT_COLUMNS), expected)


def test_resumed_item_merge_deletes_items_removed_by_later_delivery(spark, tmp_path):
    original = make_log_row(
        "orders", [{"order_id": "O", "order_items": [{}]}], "a.json", "2024-05-01"
    )
    source = write_logs(
        tmp_path, orders=[original, make_log_row("orders", [], "a.json", "2024-09-01")]
    )
    loader = OrderItemLoad(spark, str(tmp_path))
    with outage_before_commit("versions"):
        loader.merge(LandingLog(spark, source, ORDERS), FIRST_RUN)
    loader.merge(LandingLog(spark, source, ORDERS), LATEST_RUN)
    assert rows(loader.changes.read(), "change_type") == [("delete",), ("insert",)]
    assert loader.items.read().isEmpty()


def test_restating_month_with_no_rows_drops_only_its_partition(
    spark, hostile_feeds, empty_feeds
):
    warehouse = Warehouse(spark, hostile_feeds)
    warehouse.build("fact_inventory")
    folders = warehouse.table("fact_inventory").last_commit().folders
    restate_inventory_month(warehouse, Warehouse(spark, empty_feeds), date(2024, 7, 15))
    del folders["2024-07"]
    assert warehouse.table("fact_inventory").last_commit().folders == folders


def make_order_log_row(
    file_name: str, landed: str, *order_ids: str, row: int = 1
) -> dict:
    records = [
        {"order_id": order_id, "order_items": [{"quantity": 1}]}
        for order_id in order_ids
    ]
    return make_log_row("orders", records, file_name, landed, row)


def test_files_are_ingested_once_and_never_reread_regardless_of_landing_time(
    spark, tmp_path
):
    source = write_logs(
        tmp_path / "log", orders=[make_order_log_row("a", "2024-05-02", "first")]
    )
    loader = OrderItemLoad(spark, f"{tmp_path}/items")
    landing_log = LandingLog(spark, source, ORDERS)

    def ingest_new_files(day: int) -> Warehouse:
        run = Run(datetime(2024, 10, day), only_new=True)
        loader.merge(landing_log, run)
        return replay_runs(
            spark, source, f"{tmp_path}/warehouse", [run], ["bronze_orders"]
        )

    ingest_new_files(1)
    # Corrupt the ingested file in place so that reading it again would fail the run.
    [ingested_file] = Path(source, "orders_data.parquet").iterdir()
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(bytes(original_stat.st_size))
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    landing_dates = {
        "older": "2024-05-01",
        "same_time": "2024-05-02",
        "newer": "2024-05-03",
    }
    late_rows = [
        make_order_log_row(name, day, name) for name, day in landing_dates.items()
    ]
    write_logs(
        tmp_path / "log",
        orders=[*late_rows, make_order_log_row("a", "2024-04-01", "superseded")],
    )
    ingest_new_files(2)
    bronze = ingest_new_files(3).read("bronze_orders")

    load_times = [(name, datetime(2024, 10, 2)) for name in sorted(landing_dates)]
    assert rows(bronze, "source_file", "loaded_at") == [
        ("a", datetime(2024, 10, 2)),
        *load_times,
    ]
    changes = rows(loader.changes.read(), "order_id", "run_at")
    assert changes == [("first", datetime(2024, 10, 1)), *load_times]
    assert rows(loader.items.read(), "order_id") == [(name,) for name, _ in changes]


def test_small_item_merge_cost_does_not_scale_with_history_size(spark, tmp_path):
    costs = []
    for num_documents in (600, 6000):
        folder = tmp_path / str(num_documents)
        history = [
            make_order_log_row("old", "2024-05-01", f"A{n}", f"B{n}", row=n)
            for n in range(num_documents)
        ]
        landing_log = LandingLog(spark, write_logs(folder, orders=history), ORDERS)
        loader = OrderItemLoad(spark, str(folder))
        loader.merge(landing_log, Run(FIRST_RUN.at))
        retraction = make_order_log_row("old", "2024-09-01", row=2)
        batch = [make_order_log_row("new", "2024-09-01", "A1", "NEW"), retraction]
        write_logs(folder, orders=batch)
        with measured_work(spark) as metrics:
            loader.merge(landing_log, LATEST_RUN)
        assert Counter(rows(loader.changes.read(["2"]), "change_type")) == {
            ("insert",): 1,
            ("delete",): 2,
        }
        costs.append(metrics)
    assert costs[1]["rows_read"] <= 1.5 * costs[0]["rows_read"]
    assert costs[1]["rows_written"] == costs[0]["rows_written"] < 50


def test_documents_are_independent_of_input_split_count(spark, hostile_feeds):
    def read_documents() -> list[list[tuple]]:
        warehouse = Warehouse(spark, hostile_feeds)
        delivered = delivered_documents(warehouse.read(ORDERS.table))
        return [rows(warehouse.bronze(ORDERS)), rows(delivered)]

    single_split_result = read_documents()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        assert read_documents() == single_split_result


def test_bronze_shuffles_only_duplicate_documents_and_writes_few_files(
    spark, tmp_path, monkeypatch
):
    rng, text_bytes = random.Random(1), 4000
    log_rows = [
        make_log_row(
            "orders",
            rng.randbytes(text_bytes // 2).hex(),
            f"2024-0{n % 7 + 1}-01",
            day,
            n,
        )
        for day, count in (("2024-08-01", 1000), ("2024-09-01", 20))
        for n in range(count)
    ]
    source = write_logs(tmp_path, orders=log_rows + log_rows[:10])
    high_parallelism_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def load_bronze_twice():
        with settings(spark, high_parallelism_conf):
            warehouse = replay_runs(
                spark, source, None, [LATEST_RUN] * 2, ["bronze_orders"]
            )
        return warehouse.read("bronze_orders")

    with measured_work(spark) as metrics:
        partially_shuffled = load_bronze_twice()
    assert metrics["shuffled_bytes"] < 0.2 * len(log_rows) * text_bytes
    monkeypatch.setattr(repeats, "MOST_REPEATED_KEYS", 5)
    fully_shuffled = load_bronze_twice()
    assert (
        rows(partially_shuffled) == rows(fully_shuffled)
        and partially_shuffled.count() == 1000
    )
    assert (
        len(partially_shuffled.inputFiles()) <= 14
        and len(fully_shuffled.inputFiles()) == 7
    )


def test_new_orders_skewed_to_one_file_are_parsed_in_parallel(
    spark, tmp_path, monkeypatch
):
    for n in range(2 * spark.sparkContext.defaultParallelism):
        write_logs(
            tmp_path, orders=[make_order_log_row("later", "2024-09-01", f"L{n}", row=n)]
        )
    batch = [
        make_order_log_row("new", "2024-05-01", f"N{n}", row=n) for n in range(400)
    ]
    landing_log = LandingLog(spark, write_logs(tmp_path, orders=batch), ORDERS)
    rows_per_partition = Counter()
    original_item_versions = order_item_load.item_versions

    def spy_item_versions(documents):
        rows_per_partition.update(rows(documents.select(spark_partition_id())))
        return original_item_versions(documents)

    monkeypatch.setattr(order_item_load, "item_versions", spy_item_versions)
    high_parallelism_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with settings(spark, high_parallelism_conf):
        OrderItemLoad(spark, str(tmp_path)).merge(landing_log, FIRST_RUN)
    assert rows_per_partition.total() == 400 and max(rows_per_partition.values()) < 100
