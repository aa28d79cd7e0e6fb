"""Tests that each feed is parsed once, in parallel, and reused by the models that read it."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import make_log_row, write_logs
from tillhouse.plans import loads, models
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources import records


@pytest.fixture
def parses(monkeypatch) -> Counter:
    """Count how many times each feed's documents are parsed into records."""
    counts = Counter()
    original_text_records = records._text_records

    def spy_text_records(feed, paths):
        counts[feed.name] += 1
        return original_text_records(feed, paths)

    monkeypatch.setattr(records, "_text_records", spy_text_records)
    return counts


def test_build_parses_orders_and_products_once(spark, hostile_feeds, parses):
    silver_tables = [
        "silver_orders",
        "silver_order_items",
        "silver_products",
        "silver_products_history",
    ]
    Warehouse(spark, hostile_feeds).build(
        "bronze_orders", "bronze_products", *silver_tables
    )
    assert parses == {"orders": 1, "products": 1}


def test_large_bronze_file_is_split_into_multiple_row_groups(spark, tmp_path):
    # Use random synthetic documents so that the data doesn't compress.
    rng = random.Random(1)
    payloads = (rng.randbytes(2000).hex() for _ in range(3000))
    log_rows = [
        make_log_row("orders", payload, "a", "2024-05-01", n)
        for n, payload in enumerate(payloads)
    ]
    source = write_logs(tmp_path / "log", orders=log_rows)
    Warehouse(spark, source, f"{tmp_path}/warehouse").build("bronze_orders")
    footers = [
        pq.read_metadata(path)
        for path in (tmp_path / "warehouse").rglob("part-*.parquet")
    ]
    row_group_sizes = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == 3000 and max(row_group_sizes) < 1500


def test_gold_tables_reuse_parsed_feeds_for_unmaterialized_inputs(
    spark, hostile_feeds, parses
):
    assert models.quality_tests_gold(spark, hostile_feeds).count() == 40
    assert (parses["orders"], parses["products"]) == (1, 1)


def test_silver_checks_reuse_parsed_feeds_for_unmaterialized_models(
    spark, hostile_feeds, parses
):
    assert models.quality_tests_silver(spark, hostile_feeds).count() == 26
    assert set(parses.values()) == {1}


def test_backfill_parses_once_to_build_and_once_to_restate(
    spark, hostile_feeds, parses
):
    assert not loads.inventory_fact_backfill(spark, hostile_feeds).isEmpty()
    assert (parses["orders"], parses["products"]) == (2, 2)
