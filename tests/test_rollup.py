"""Test that the sales rollup counts distinct orders per group without hash-aggregating order IDs."""

from __future__ import annotations

import re

from tests.support import make_log_row, executed_plans, rows, write_logs
from tillhouse.analytics.sales import sales_rollup


def test_counts_distinct_orders_without_hash_aggregate_on_order_id(spark, tmp_path):
    def make_order(order_id: str | None, product_ids: str) -> dict:
        items = [
            {"product_id": product_id, "quantity": 1} for product_id in product_ids
        ]
        return {"order_id": order_id, "order_status": "Completed", "order_items": items}

    orders = [make_order("one", "aab"), make_order("two", "a"), make_order(None, "c")]
    products = [
        {"product_id": product_id, "category": product_id} for product_id in "abc"
    ]
    source = write_logs(
        tmp_path,
        orders=[make_log_row("orders", orders, "all.json", "2024-09-01")],
        products=[make_log_row("products", products, "all.json", "2024-09-01")],
    )
    with executed_plans(spark) as plans:
        result = rows(
            sales_rollup(spark, source),
            "total_level",
            "category",
            "units",
            "order_count",
        )
    assert [row for row in result if row[0] in (5, 7)] == [
        (5, "A", 3, 2),
        (5, "B", 1, 1),
        (5, "C", 1, 0),
        (7, None, 5, 2),
    ]
    assert not any(
        re.search(r"\bHashAggregate\(keys=\[[^]]*order_id", plan) for plan in plans
    )
