"""Tests for customer PII erasure. The customers and the malformed document are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_log_row, executed_plans, frame, rows, write_logs
from tillhouse.plans.erasure import MODELS, erase_customers
from tillhouse.plans.warehouse import Warehouse
from tillhouse.streaming.catalog import await_streams, start_stream

ERASED_CUSTOMER_JSON = '{"address":{"city":"Secret"},"customer_id":" X ","email":"secret@a.example","n":1.50}'
STAYS = '{"customer_id":"x","first_name":"Open"}'


def document(*records: str) -> str:
    return f'{{"batch":1e3,"customers_data":[{",".join(records)}]}}'


def find_files_with_pii(directory: str) -> list[Path]:
    files = Path(directory).rglob("*.parquet")
    return [
        file
        for file in files
        if "secret" in str(pq.read_table(file).to_pylist()).lower()
    ]


def test_erased_pii_is_purged_and_not_restored_by_later_loads(spark, tmp_path):
    texts = [
        document("null", ERASED_CUSTOMER_JSON, STAYS),
        document(ERASED_CUSTOMER_JSON)[:-1],
        '{ "other": 1 }',
    ]
    log = [
        make_log_row("customers", text, "a", "2024-05-01", n)
        for n, text in enumerate(texts)
    ]
    warehouse = Warehouse(spark, write_logs(tmp_path, customers=log))
    warehouse.build(*MODELS)
    assert len(find_files_with_pii(warehouse.target_dir)) == 3
    for _ in range(2):
        erasure_requests = frame(spark, [("X",), (None,)], "customer_id string")
        assert erase_customers(warehouse, erasure_requests) == []
    assert rows(warehouse.read("bronze_customers"), "row_num", "raw_data") == [
        (0, document("null", '{"customer_id":" X ","n":1.50}', STAYS)),
        (1, None),
        (2, texts[2]),
    ]

    write_logs(
        tmp_path,
        customers=[
            make_log_row("customers", document(ERASED_CUSTOMER_JSON), "b", "2024-06-01")
        ],
    )
    second_run = Warehouse(spark, warehouse.source_dir, warehouse.target_dir)
    await_streams(start_stream(second_run, "bronze"))
    second_run.build(*MODELS)
    assert find_files_with_pii(second_run.target_dir) == []
    assert rows(second_run.read("silver_customers"), "customer_id", "first_name") == [
        (None, None),
        ("X", None),
        ("x", "Open"),
    ]


def test_files_from_earlier_runs_are_reported_but_not_deleted(spark, tmp_path):
    log = [make_log_row("customers", document(ERASED_CUSTOMER_JSON), "a", "2024-05-01")]
    source_dir = write_logs(tmp_path, customers=log)
    first_run = Warehouse(spark, source_dir)
    first_run.build(*MODELS)
    second_run = Warehouse(spark, source_dir, first_run.target_dir)
    paths_to_expire = erase_customers(
        second_run, frame(spark, [("X",)], "customer_id string")
    )
    pii_files = find_files_with_pii(second_run.target_dir)
    assert len(pii_files) == 3 and all(
        str(file).startswith(tuple(paths_to_expire)) for file in pii_files
    )


def test_load_after_erasure_redacts_documents_in_one_pass(spark, tmp_path):
    log = [
        make_log_row("customers", document(ERASED_CUSTOMER_JSON), "a", day)
        for day in ("2024-05-01", "2024-05-02")
    ]
    warehouse = Warehouse(spark, write_logs(tmp_path, customers=log))
    warehouse.erasures.replace(frame(spark, [("X",)], "customer_id string"))
    with executed_plans(spark) as plans:
        warehouse.build("bronze_customers")
    initial_plans = [plan.rpartition("== Initial Plan ==")[2] for plan in plans]
    nodes = [node for plan in initial_plans for node in plan.splitlines()]
    assert sum("transform_values" in node for node in nodes) == 1
    assert warehouse.read("bronze_customers").count() == 1
    assert find_files_with_pii(warehouse.target_dir) == []
