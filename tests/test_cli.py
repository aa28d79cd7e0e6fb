from __future__ import annotations

import json

import pytest

from tests.support import rows
from tillhouse.cli import main
from tillhouse.storage.tables import Table

ORDER = {
    "order_id": "O",
    "store_id": "S",
    "order_date": "2024-07-01T10:15:00",
    "order_status": "Completed",
    "order_items": [{"product_id": "P", "quantity": 2, "unit_price": 5}],
}
PRODUCT = {"product_id": "P", "stock_quantity": 8, "cost_price": 3}


def test_end_to_end_from_raw_files_to_reports(spark, tmp_path):
    for feed, record in {"orders": ORDER, "products": PRODUCT}.items():
        file = tmp_path / "raw" / feed / f"{feed}_2024-07-01.json"
        file.parent.mkdir(parents=True)
        file.write_text(json.dumps({f"{feed}_data": [record]}))
    source_args = ["--source", f"{tmp_path}/landing"]
    dir_args = [*source_args, "--target", f"{tmp_path}/warehouse"]

    main(["land", *source_args, "--raw", f"{tmp_path}/raw"])
    main(["stream", "bronze", *dir_args])
    main(["refresh", *dir_args, "--at", "2024-10-01", "--only-new"])
    main(["restate", "2024-07", *dir_args, "--at", "2024-10-02"])
    main(["stream", "hourly_store_sales", *dir_args])
    query = "SELECT product_id, inventory_value FROM rpt_inventory_valuation"
    main(["sql", query, *dir_args, "--output", f"{tmp_path}/value"])
    forecast_args = ["product_demand_forecast", "--set", "cut_off", "2024-07-08"]
    main(
        [
            "job",
            *forecast_args,
            "--set",
            "weeks",
            "1",
            *dir_args,
            "--output",
            f"{tmp_path}/demand",
        ]
    )

    assert rows(spark.read.parquet(f"{tmp_path}/value")) == [("P", 24)]
    assert rows(spark.read.parquet(f"{tmp_path}/demand"), "forecast_units") == [(2,)]
    hourly_sales = Table(spark, f"{tmp_path}/warehouse/live/hourly_store_sales/totals")
    assert rows(hourly_sales.read(), "revenue") == [(10,)]

    # Five feeds have no data, so the freshness stage fails while the silver tests pass.
    main(["gate", *dir_args, "--at", "2024-10-03", "--fail-on", "silver_tests"])
    with pytest.raises(SystemExit) as exc_info:
        main(["refresh", *dir_args, "--at", "2024-10-03", "--fail-on", "freshness"])
    verdicts = Table(spark, f"{tmp_path}/warehouse/audit/gate_verdicts").read()
    assert exc_info.value.code == 1
    assert rows(verdicts.filter("stage = 'freshness'"), "failed", "exit_status") == [
        (5, 1)
    ]
