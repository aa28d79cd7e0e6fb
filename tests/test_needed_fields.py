"""Tests that the inventory fact prunes unused fields and sales without changing its results.

The corrupted documents are synthetic.
"""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, map_keys

from tests.support import make_log_row, frame, rows, write_logs
from tests.test_regular_documents import VALUES
from tillhouse.gold.inventory import inventory_fact
from tillhouse.plans.loads import inventory_fact_backfill, restate_inventory_month
from tillhouse.plans.warehouse import Warehouse
from tillhouse.silver import inventory
from tillhouse.sources import records
from tillhouse.sources.feeds import ID, MONEY, INTEGER, Feed

FIELDS = {
    "order_id": ID,
    "tax_amount": MONEY,
    "items[].product_id": ID,
    "items[].quantity": INTEGER,
}


def test_backfill_does_not_parse_unused_fields(spark, hostile_feeds, monkeypatch):
    parsed_fields = set()
    original_text_records = records._text_records

    def spy_text_records(feed, paths):
        parsed_fields.update(f"{feed.name}.{path}" for path in paths)
        return original_text_records(feed, paths)

    monkeypatch.setattr(records, "_text_records", spy_text_records)
    assert not inventory_fact_backfill(spark, hostile_feeds).isEmpty()
    assert {"products.cost_price", "orders.order_items[].quantity"} <= parsed_fields
    assert (
        not {"products.technical_specs", "orders.order_items[].unit_price"}
        & parsed_fields
    )


def test_fact_and_restated_month_match_unpruned_build(spark, hostile_feeds):
    stored = Warehouse(spark, hostile_feeds)
    corrected = Warehouse(spark, hostile_feeds)
    unpruned_inputs = corrected.read_all(corrected.models["fact_inventory"].inputs)
    expected = rows(inventory_fact(*unpruned_inputs.values()))
    stored.build("fact_inventory")
    assert rows(stored.read("fact_inventory")) == expected
    assert "2024-07" in stored.table("fact_inventory").partitions()
    restate_inventory_month(stored, corrected, date(2024, 7, 15))
    assert rows(stored.read("fact_inventory")) == expected


@pytest.fixture
def summer_feeds(tmp_path) -> str:
    def make_snapshot(day: str, stock: int) -> dict:
        product = {"product_id": "P", "name": "pump", "stock_quantity": stock}
        return make_log_row("products", [product], day, day)

    def make_order(day: str, store: str) -> dict:
        header = {"order_id": day, "order_date": day, "order_status": "Completed"}
        return {
            **header,
            "store_id": store,
            "order_items": [{"product_id": "P", "quantity": 2}],
        }

    days = ["2024-06-28", "2024-07-01", "2024-07-31", "2024-08-01"]
    orders = make_log_row(
        "orders", list(map(make_order, days, "SSST")), "a", "2024-08-02"
    )
    return write_logs(
        tmp_path, products=list(map(make_snapshot, days, (9, 7, 5, 3))), orders=[orders]
    )


def test_dimension_built_with_fact_retains_all_fields(spark, summer_feeds):
    warehouse = Warehouse(spark, summer_feeds)
    warehouse.build("dim_products", "fact_inventory")
    assert rows(warehouse.read("dim_products"), "product_name") == [("Pump",)]


def test_restatement_aggregates_only_target_month_sales(
    spark, summer_feeds, monkeypatch
):
    sale_dates = []
    original_sales_by_store = inventory._sales_by_store

    def spy_sales_by_store(*inputs):
        sales = original_sales_by_store(*inputs)
        sale_dates.extend(rows(sales.select(explode(map_keys("sold_by_day")))))
        return sales

    monkeypatch.setattr(inventory, "_sales_by_store", spy_sales_by_store)
    stored = Warehouse(spark, summer_feeds)
    restate_inventory_month(stored, Warehouse(spark, summer_feeds), date(2024, 7, 15))
    measures = ["date_key", "beginning_stock", "snapshot_gap_days", "sold_quantity"]
    assert rows(stored.read("fact_inventory"), *measures) == [
        (20240701, 9, 3, 0),
        (20240701, 9, 3, 2),
        (20240731, 7, 30, 0),
        (20240731, 7, 30, 2),
    ]
    assert sale_dates == [(date(2024, 7, 1),), (date(2024, 7, 31),)]


def test_scalar_fast_path_bypasses_variant_and_regular_parsers(spark, monkeypatch):
    monkeypatch.setattr(records, "_parsed", lambda text: lit(None).cast("variant"))
    monkeypatch.setattr(
        records, "parse_regular", lambda text, key, kind: lit(None).cast(kind)
    )
    items = (
        '[{"quantity": -0, "note": {"a": 1.0}}, {"quantity": "2.0"}, {"quantity": 3}]'
    )
    text = f'{{"orders_data": [{{"order_id": 17, "tax_amount" : 1.50, "items": {items}}}, null]}}'
    documents = frame(spark, [(text,)], "raw_data string")
    parsed = records.read_records(documents, Feed("orders", "order_id", FIELDS))
    fields = parsed.select(
        "record.order_id", "record.tax_amount", "record.items.quantity"
    )
    assert rows(fields) == [(None, None, None), ("17", "1.50", ["-0", "2.0", "3"])]


@pytest.mark.parametrize("damaged", [False, True])
def test_scalar_fast_path_matches_variant_parser(spark, damaged):
    rng = random.Random(5)
    values = [
        *VALUES,
        "1e400",
        "-1e400",
        "1e-400",
        "-0.0",
        '"0"',
        '"1.50"',
        '"Infinity"',
        "01",
    ]
    values += [
        "14.494999999999999999",
        "9" * 1100,
        '"\\"quantity\\": 1.0,"',
        '{"quantity": "1"}',
    ]
    templates = [
        '{"orders_data": [{"order_id": %s, "items": [{"quantity": %s}]}]}',
        '{"orders_data":[{"tax_amount":%s,"items":[null,{"product_id":%s}]},null]}',
        '{"orders_data" : [{"tax_amount"\n:\t%s , "items": [{"quantit\\u0079": %s}]}]}',
        '{"other": %s, "orders_data": [{"tax_amount": 1.0, "tax_amount": %s}]}',
        '{"orders_data": [{"a\\"tax_amount": %s, "items": [{"Quantity": %s}]}]}',
        '{"orders_data": [{"items": [%s]}, {"items": %s, "order_id": "A"}]}',
        '{"orders_data": [%s, {"tax_amount": %s}]}',
        '{"orders_data": [{"tax_amount": %s}], "orders_data": %s}',
        '[{"orders_data": [{"tax_amount": %s}]}, %s]',
        '{"orders_data": [{"tax_amount": %s}]}, %s',
        '{"orders_data": [{"tax_amount": %s}]}], "other": [%s',
        '{"orders_data": [{"tax_amount": %s}]}]} %s',
    ]

    def make_document() -> str:
        text = rng.choice(templates) % tuple(rng.choices(values, k=2))
        offset = rng.randrange(len(text))
        noise = rng.choice([*"\"\\,:[]{}'0.e- \t\f\0\ufeff", ""])
        return (
            text[:offset] + noise + text[offset + rng.randrange(2) :]
            if damaged
            else text
        )

    documents = frame(
        spark, [(None,), *((make_document(),) for _ in range(8000))], "raw_data string"
    )
    feed = Feed("orders", "order_id", FIELDS)
    paths = tuple(FIELDS)
    actual = records._text_records(feed, paths)
    expected = records._variant_records(feed, paths)
    assert rows(documents.filter(~actual.eqNullSafe(expected))) == []
