"""Tests for reports: hand-calculated edge cases and report views staying up to date."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lit, ntile

from tests.support import frame, rows
from tillhouse.plans.catalog import GOLD
from tillhouse.plans.publishing import warehouse_catalog_publish
from tillhouse.plans.warehouse import Warehouse
from tillhouse.storage.registry import register_table


@pytest.fixture(scope="module")
def report(spark, empty_feeds):
    """Return a function that runs a report on gold rows given as dictionaries.

    Omitted columns are null and omitted tables are empty.
    """
    warehouse = Warehouse(spark, empty_feeds)
    gold = warehouse.read_all(
        name for name, model in warehouse.models.items() if model.layer == GOLD
    )

    def make_table(name: str, records: list[dict]):
        data = [
            [record.get(column) for column in gold[name].columns] for record in records
        ]
        return frame(spark, data, ", ".join(map(" ".join, gold[name].dtypes)))

    def run_report(name: str, fact: list[dict], **dimensions: list[dict]):
        model = warehouse.models[name]
        inputs = {
            table: fact if "fact" in table else dimensions.get(table, [])
            for table in model.inputs
        }
        return model.derive(*(make_table(*entry) for entry in inputs.items())).toArrow()

    return run_report


def records(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


CAMPAIGNS = records(
    "campaign_key campaign_id campaign_type",
    ("a", "A", "Mail"),
    ("b", "B", "Mail"),
    ("c", "C", ""),
)
CAMPAIGN_DAYS = records(
    "campaign_key date_key total_sales_influenced total_campaign_cost roi new_customers_acquired",
    ("a", 20240501, 30, 10, 200.0, 2),
    ("a", 20240503, 0, 10, -100.0, 1),
    ("b", 20240501, 20, 20, 0.0, 0),
    ("c", 20240501, 5, 0, None, 0),
    ("unknown", 20240501, 1, 2, -50.0, 0),
)


def test_engagement_aggregates_across_campaign_days(report):
    result = report("rpt_customer_engagement", CAMPAIGN_DAYS, dim_campaigns=CAMPAIGNS)
    assert rows(result)[0] == ("a", "A", "Mail", 20240501, 20240503, 3, None, 15.0, 30)


def test_sales_impact_keeps_campaign_missing_from_dimension(report):
    result = report("rpt_sales_impact", CAMPAIGN_DAYS, dim_campaigns=CAMPAIGNS)
    assert rows(result)[3:] == [
        ("c", "C", "", 20240501, None, 5, 0, None),
        ("unknown", None, None, 20240501, None, 1, 2, -50.0),
    ]


def test_roi_is_null_for_zero_cost_and_separates_null_and_empty_types(report):
    assert rows(
        report("rpt_roi_by_campaign_type", CAMPAIGN_DAYS, dim_campaigns=CAMPAIGNS)
    ) == [
        (None, 1, 1, 2, -50.0, -50.0),
        ("", 1, 5, 0, None, None),
        ("Mail", 2, 50, 40, pytest.approx(100 / 3), 25.0),
    ]


def test_valuation_ignores_dimension_rows_with_null_id(report):
    fact = records("product_key store_key inventory_value", ("p", "none", 7))
    products = records("product_key product_id", ("p", "P"))
    stores = records(
        "store_key store_id store_name", ("none", None, "One"), ("none", None, "Two")
    )
    result = report(
        "rpt_inventory_valuation", fact, dim_products=products, dim_stores=stores
    )
    assert rows(result, "product_id", "store_name", "inventory_value") == [
        ("P", None, 7)
    ]


def test_turnover_categories_change_at_zero_and_one(report):
    expected = [
        (None, "No Turnover Data"),
        (-0.5, "Low Turnover"),
        (0.0, "No Movement"),
        (0.999, "Low Turnover"),
        (1.0, "High Turnover"),
    ]
    result = report("rpt_stock_turnover", records("stock_turnover_ratio", *expected))
    assert rows(result, "stock_turnover_ratio", "turnover_category") == expected


def test_null_means_count_toward_quartile_sizes(report):
    """Nine products give quartiles of 3, 2, 2 and 2. The first four tie at nine decimal places."""
    means = [0.1000000004, 0.1, 0.1, 0.0999999996, 0.5, 0.6, 0.7, 0.8, None]
    fact = records(
        "product_key stock_turnover_ratio", *zip("abcdefghi", means), ("h", None)
    )
    result = rows(
        report("rpt_slow_fast_movers", fact), "product_key", "product_movement_category"
    )
    expected = (
        ["Slow-Moving"] * 3 + ["Medium-Moving"] * 4 + ["Fast-Moving", "No Movement"]
    )
    assert [category for _, category in result] == expected


@pytest.mark.parametrize("count", [1, 3, 6, 2999])
def test_quartiles_match_global_ntile_with_many_ties(spark, report, count):
    rng = random.Random(count)
    means = [
        rng.choice([0.0, rng.random(), rng.uniform(-9, 1e9)]) for _ in range(count)
    ]
    data = [
        (hashlib.md5(b"%d" % n).hexdigest(), mean)
        for n, mean in enumerate([-1.5, *means[1:]])
    ]
    labels = lit(["Slow-Moving", "Medium-Moving", "Medium-Moving", "Fast-Moving"])
    quartile = ntile(4).over(Window.orderBy("mean", "key"))
    expected = frame(spark, data, "key string, mean double").select(
        "key", labels[quartile - 1]
    )
    result = report(
        "rpt_slow_fast_movers", records("product_key stock_turnover_ratio", *data)
    )
    assert rows(result, "product_key", "product_movement_category") == rows(expected)


def test_supplier_contribution_totals_empty_category_but_not_null_category(report):
    products = records(
        "product_key product_id category",
        *zip("pqrs", "PQRS", ["", "", None, "Returns"]),
    )
    purchases = zip("pqrs", "abcd", [1, 3, 5, -2])
    fact = records("product_key supplier_key purchased_quantity", *purchases)
    result = report("rpt_supplier_contribution", fact, dim_products=products)
    assert [row[3:] for row in rows(result)] == [
        ("", 1, 4, 25.0),
        ("", 3, 4, 75.0),
        (None, 5, None, None),
        ("Returns", -2, -2, None),
    ]


@pytest.mark.parametrize(
    ("quantities", "risks"),
    [
        ([500, 300, 150, 50], ["Very High", "High", "Medium", "Low"]),
        ([499, 299, 149, 53], ["High", "Medium", "Low", "Low"]),
        ([5, -5, 0, None], ["Low"] * 4),
    ],
)
def test_risk_band_lower_bounds_are_inclusive(report, quantities, risks):
    fact = records(
        "supplier_key purchased_quantity", *zip([None, "b", "c", "d"], quantities)
    )
    assert [
        row[-1] for row in rows(report("rpt_supplier_concentration_risk", fact))
    ] == risks


def test_snapshot_after_gap_is_marked_delayed(report):
    fact = records(
        "snapshot_gap_flag snapshot_gap_days", (True, 2), (True, 7), (False, None)
    )
    measures = [
        "inventory_snapshot_count",
        "average_snapshot_gap_days",
        "delayed_percentage",
    ]
    assert rows(report("rpt_supply_timeliness", fact), "supply_status", *measures) == [
        ("Delayed", 2, 4.5, 100),
        ("On Time", 1, None, 0),
    ]
