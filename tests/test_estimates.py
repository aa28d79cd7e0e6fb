"""Compare sketches with exact results, itemsets with brute force, and lift with known effects."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit, pmod, when, xxhash64

from tests.support import make_log_row, frame, rows, write_logs
from tillhouse.analytics import sketches
from tillhouse.analytics.baskets import mine_frequent_itemsets
from tillhouse.analytics.customers import read_customer_orders
from tillhouse.analytics.holdout import AUDIENCE_SCHEMA, holdout_lift
from tillhouse.analytics.lift import campaign_incremental_lift, estimate_lift
from tillhouse.plans.warehouse import Warehouse


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, empty_feeds
):
    counts = {
        "exactly": 500,
        "best": 9000,
        "rare": 249,
        **{f"p{n}": 1 for n in range(40_251)},
    }
    items = [("S", product) for product in Counter(counts).elements()] + [
        ("S", None),
        (None, "x"),
    ]
    random.Random(1).shuffle(items)
    warehouse = Warehouse(spark, empty_feeds)
    items_df = frame(spark, items, "store_id string, product_id string")
    warehouse.table("silver_order_items").replace(items_df)
    result = rows(
        sketches.approx_frequent_products(spark, empty_feeds, warehouse.target_dir)
    )
    assert [(product, n) for _, product, _, n in result] == [
        ("best", 50_000),
        ("exactly", 50_000),
    ]
    assert all(
        abs(estimate - counts[product]) <= 250 for _, product, estimate, _ in result
    )


@pytest.mark.parametrize("long_basket", [3, 7, 100])
def test_frequent_itemsets_match_brute_force_regardless_of_basket_pruning(
    spark, long_basket
):
    rng = random.Random(5)
    products = [f"p{n:02}" for n in range(18)]
    baskets = [
        sorted(rng.sample(products, size)) for size in [1, 2, 3, 4, 5] * 20 + [12] * 7
    ]
    items = [
        (str(n), product) for n, basket in enumerate(baskets) for product in basket * 2
    ]
    items += [(None, "p00"), (None, "p01"), ("0", None)]
    counts = Counter(
        s for basket in baskets for n in (1, 2, 3) for s in combinations(basket, n)
    )
    support = {itemset: count / len(baskets) for itemset, count in counts.items()}
    expected = {
        itemset: (
            count,
            pytest.approx(support[itemset] / math.prod(support[p,] for p in itemset)),
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= 5
    }
    items_df = frame(spark, items, "order_id string, product_id string")
    itemsets_df = mine_frequent_itemsets(
        items_df, least_baskets=5, long_basket=long_basket
    )
    assert {
        tuple(filter(None, row[:3])): row[3:] for row in rows(itemsets_df)
    } == expected


def test_lift_compares_buyers_with_matched_controls(spark):
    before = date(2024, 5, 1)
    during = date(2024, 5, 8)
    regulars = [f"regular{n}" for n in range(6)]
    purchases = [
        *((customer, None, before, 100) for customer in regulars),
        # Half of the regular customers in the control group spend 100 again, so its mean is 50.
        ("regular0", None, during, 100),
        ("regular1", "EXPIRED", during, 100),
        ("regular4", "WORKS", during, 180),
        ("regular5", "RELABELS", during, 100),
        # One of the four dormant customers in the control group spends 40.
        ("dormant0", None, during, 40),
        ("dormant4", "WAKES", during, 40),
        ("peerless", "ALONE", during, 70),
    ]
    orders = frame(
        spark,
        [(*purchase, Decimal(amount)) for *purchase, amount in purchases],
        "customer_id string, campaign_id string, order_date date, total_amount decimal(38,2)",
    )
    windows = [
        (name, during, during) for name in ("WORKS", "RELABELS", "WAKES", "ALONE")
    ]
    windows.append(("EXPIRED", before, before))
    campaigns = frame(
        spark, windows, "campaign_id string, start_date date, end_date date"
    )
    tiers = [(name, "GOLD") for name in regulars + [f"dormant{n}" for n in range(5)]]
    customers = frame(spark, tiers, "customer_id string, loyalty_tier string")
    measures = ["matched_sales", "incremental_sales_ceiling", "incremental_sales"]
    assert rows(
        estimate_lift(orders, campaigns, customers), "campaign_id", *measures
    ) == [
        ("ALONE", 0, None, None),
        ("RELABELS", 100, 50, 0),
        ("WAKES", 40, 30, 0),
        ("WORKS", 180, 130, 80),
    ]


def test_lift_distinguishes_real_effect_from_placebo(spark):
    rng, day = random.Random(4), date(2024, 5, 8)
    effects = {None: 0, "PLACEBO": 0, "REAL": 30}
    tags = rng.choices(list(effects), k=3000)
    orders = frame(
        spark,
        [
            (str(n), tag, day, rng.randrange(200) + effects[tag])
            for n, tag in enumerate(tags)
        ],
        "customer_id string, campaign_id string, order_date date, total_amount int",
    )
    windows = [(name, day, day) for name in effects]
    campaigns = frame(
        spark, windows, "campaign_id string, start_date date, end_date date"
    )
    customers = frame(spark, [], "customer_id string, loyalty_tier string")
    lift = estimate_lift(orders, campaigns, customers)
    estimates = rows(
        lift, "campaign_id", "buyers", "incremental_sales", "standard_error"
    )
    assert len(estimates) == 2
    for campaign_id, buyers, estimate, std_error in estimates:
        assert (
            abs(estimate - effects[campaign_id] * buyers) < 3 * std_error < 15 * buyers
        )


def assert_lift_is_unbiased(spark, orders, assignment_key, effect: int) -> None:
    """Assert that lift estimates are within three standard errors of the true effects.

    Assigns a third of the orders to a placebo campaign and a third to one that adds ``effect``.
    """
    tag = array(lit(None), lit("PLACEBO"), lit("REAL"))[
        pmod(xxhash64(assignment_key), lit(3))
    ]
    amount = col("total_amount") + when(tag == "REAL", effect).otherwise(0)
    tagged_orders = orders.withColumns({"campaign_id": tag, "total_amount": amount})
    unbounded_windows = [(name, date.min, date.max) for name in ("PLACEBO", "REAL")]
    campaigns = frame(
        spark, unbounded_windows, "campaign_id string, start_date date, end_date date"
    )
    customers = frame(spark, [], "customer_id string, loyalty_tier string")
    lift = estimate_lift(tagged_orders, campaigns, customers)
    placebo, treatment = rows(
        lift, "campaign_id", "incremental_sales", "standard_error"
    )
    true_lift = effect * tagged_orders.filter("campaign_id = 'REAL'").count()
    assert abs(placebo[1]) < 3 * placebo[2]
    assert abs(treatment[1] - true_lift) < 3 * treatment[2] < true_lift


@pytest.mark.parametrize("draw", ["order_id", "customer_id"])
def test_lift_is_unbiased_for_heterogeneous_repeat_customers(spark, draw):
    rng, purchases = random.Random(5), []
    for customer in range(900):
        base_amount = rng.randrange(50, 250)
        for _ in range(rng.randrange(1, 60)):
            day = date(2024, 5, 1) + timedelta(rng.randrange(70))
            purchases.append(
                (len(purchases), str(customer), day, base_amount + rng.randrange(40))
            )
    schema = "order_id int, customer_id string, order_date date, total_amount int"
    assert_lift_is_unbiased(spark, frame(spark, purchases, schema), draw, effect=40)


def test_lift_is_unbiased_on_generated_orders(spark, data_dir):
    warehouse = Warehouse(spark, f"{data_dir}/sf0.1")
    warehouse.build("silver_orders")
    assert_lift_is_unbiased(
        spark, read_customer_orders(warehouse), "order_id", effect=60
    )


def test_holdout_lift_is_stratified_by_segment(spark):
    day = date(2024, 5, 8)
    # Customer ID -> (segment, holdout flag, spend during the campaign window).
    members = {
        "a": ("frequent", False, 130),
        "b": ("frequent", False, 110),
        "c": ("frequent", True, 100),
        "d": ("rare", False, 8),
        "e": ("rare", True, 10),
        "f": ("rare", True, 0),
        "g": ("nobody held out", False, 999),
        "in both groups": ("rare", False, 999),
    }
    entries = [
        ("C ", name, segment, is_holdout)
        for name, (segment, is_holdout, _) in members.items()
    ]
    entries += [
        entries[0],
        ("C", "in both groups", "rare", True),
        ("C", "h", "rare", None),
    ]
    audience = frame(
        spark, [(n, *entry) for n, entry in enumerate(entries)], AUDIENCE_SCHEMA
    )
    purchases = [(name, day, spend) for name, (_, _, spend) in members.items() if spend]
    purchases.append(("f", date(2024, 5, 9), 500))
    orders = frame(
        spark, purchases, "customer_id string, order_date date, total_amount int"
    )
    windows = [("C", day, day)]
    campaigns = frame(
        spark, windows, "campaign_id string, start_date date, end_date date"
    )
    lift = holdout_lift(orders, campaigns, audience)
    assert rows(lift, "campaign_id", "holdout_recipients", "holdout_lift") == [
        ("C", 3, 2 * 20 + 3)
    ]


def test_quantiles_preserve_precision_of_large_amounts(spark, tmp_path):
    item = {"quantity": 1001, "unit_price": "1234567890123456.79"}
    log = [
        make_log_row(
            "orders", [{"order_id": "O", "order_items": [item]}], "a", "2024-05-01"
        )
    ]
    quantiles = sketches.approx_order_value_quantiles(
        spark, write_logs(tmp_path, orders=log)
    )
    assert (
        rows(quantiles, "p50", "p99") == [(1001 * Decimal(item["unit_price"]),) * 2] * 2
    )
