"""Tests for data quality checks: shuffle volume and correctness under hash collisions."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, md5

from tests.support import frame, measured_work, rows
from tillhouse.quality.checks import unique_key_checks, foreign_key_checks, run_checks


def test_keys_of_valid_table_are_not_shuffled(spark):
    num_rows, row_id = 200_000, col("id")
    key, shop = (md5(value.cast("string")) for value in (row_id, row_id % 50))
    fact = spark.range(num_rows).select(key.alias("key"), shop.alias("shop"))
    tables = {"fact": fact, "shops": spark.range(50).select(shop.alias("shop"))}
    checks = [
        *unique_key_checks("fact", "key"),
        *foreign_key_checks("fact", shop="shops"),
    ]
    with measured_work(spark) as metrics:
        assert rows(run_checks(tables, checks), "status") == [("pass",)] * 4
    assert metrics["shuffled_bytes"] < 20 * num_rows


def test_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda value: length(value).cast("bigint"))
    tables = {
        "fact": frame(
            spark, [(key,) for key in ["a", "b", "cc", "cc", "dd"]], "key string"
        )
    }
    results = run_checks(tables, unique_key_checks("fact", "key"))
    assert rows(results, "rule", "failures") == [("not_null", 0), ("unique", 1)]
