"""Tests for the inventory key's components and where they are computed in the query plan."""

from __future__ import annotations

import hashlib
import re

from tests.support import make_log_row, executed_plan, rows, write_logs
from tillhouse.functions.keys import NULL_KEY_PART
from tillhouse.plans.warehouse import Warehouse


def test_key_date_is_formatted_before_store_fan_out(spark, tmp_path):
    product = {"product_id": "P"}
    file_names = ["2024-05-01", "undated"]
    snapshots = [
        make_log_row("products", [product], name, "2024-06-01") for name in file_names
    ]
    orders = [
        {"order_id": store, "store_id": store, "order_items": [product]}
        for store in "ST"
    ]
    order_log = [make_log_row("orders", orders, "a", "2024-06-01")]
    warehouse = Warehouse(
        spark, write_logs(tmp_path, products=snapshots, orders=order_log)
    )
    keys = warehouse.read("silver_inventory").select("inventory_key")
    hash_inputs = [
        f"P-{store}-{day}" for store in "ST" for day in ("2024-05-01", NULL_KEY_PART)
    ]
    assert rows(keys) == sorted(
        (hashlib.md5(text.encode()).hexdigest(),) for text in hash_inputs
    )
    assert not re.search(r"cast\(inventory_date#\d+ as string\)", executed_plan(keys))
