"""Tests for ML models: accuracy on held-out months and valid output for edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import executed_plans, frame, rows
from tillhouse.analytics.customers import read_customer_orders
from tillhouse.analytics.sales import read_sold_items
from tillhouse.ml import delivery, demand, recommendations, repurchase, segments
from tillhouse.ml.training import load_model
from tillhouse.plans.warehouse import Warehouse

SEPTEMBER = date(2024, 9, 1)


@pytest.fixture(scope="module")
def large(spark, data_dir) -> Warehouse:
    warehouse = Warehouse(spark, f"{data_dir}/sf0.1")
    warehouse.build("silver_orders", "silver_order_items")
    return warehouse


def run(job, warehouse: Warehouse) -> pd.DataFrame:
    return job(warehouse.spark, warehouse.source_dir, warehouse.target_dir).toPandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_delivery_delay_model_meets_auc_threshold(large):
    labeled = run(delivery.delivery_delay_model, large).dropna()
    assert compute_roc_auc(labeled.delayed, labeled.delay_probability) >= 0.70


def test_repurchase_model_meets_auc_threshold(large):
    scored = run(repurchase.customer_repurchase_model, large)
    assert compute_roc_auc(scored.repurchased, scored.repurchase_probability) >= 0.75
    orders = rows(read_customer_orders(large).select("customer_id", "order_date"))
    prior_order_counts = Counter(
        customer for customer, day in orders if day < SEPTEMBER
    )
    assert dict(zip(scored.customer_id, scored.prior_orders)) == prior_order_counts
    holdout_buyers = {
        customer for customer, day in orders if day.replace(day=1) == SEPTEMBER
    }
    assert set(scored.customer_id[scored.repurchased]) == holdout_buyers & set(
        prior_order_counts
    )


def test_future_orders_do_not_leak_into_repurchase_scores(spark, hostile_feeds):
    full = Warehouse(spark, hostile_feeds)
    truncated = Warehouse(spark, hostile_feeds)
    full.build("silver_orders")
    prior_orders = full.read("silver_orders").where(col("order_date") < SEPTEMBER)
    truncated.table("silver_orders").replace(prior_orders)
    with_future, without_future = (
        run(repurchase.customer_repurchase_model, warehouse).sort_values("customer_id")
        for warehouse in (full, truncated)
    )
    score_col = "repurchase_probability"
    assert np.allclose(with_future[score_col], without_future[score_col], atol=1e-3)


def test_forecast_beats_last_week_baseline(large):
    forecast = run(demand.product_demand_forecast, large)
    last_week = (
        read_sold_items(large)
        .where(
            "order_date BETWEEN '2024-08-19' AND '2024-08-25' AND store_id IS NOT NULL"
        )
        .groupBy("product_id")
        .sum("quantity")
    )
    baseline = forecast.product_id.map(dict(rows(last_week))).fillna(0)
    error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert error <= 0.95 * (baseline - forecast.actual_units).abs().sum()


def test_forecast_handles_steady_returned_and_new_products(spark):
    monday = date(2024, 8, 26)
    sales = [("steady", monday - timedelta(days), 3) for days in (1, 8, 15)]
    sales += [
        ("steady", monday + timedelta(7), 99),
        ("returned", monday - timedelta(1), -5),
    ]
    sales += [("new", monday, 1)]
    daily_sales = frame(
        spark, sales, "product_id string, order_date date, sold_quantity bigint"
    )
    assert rows(demand.forecast_demand(daily_sales, monday, weeks=2)) == [
        ("returned", monday, 0, 0.0),
        ("returned", monday + timedelta(7), 0, 0.0),
        ("steady", monday, 0, pytest.approx(3)),
        ("steady", monday + timedelta(7), 99, pytest.approx(3)),
    ]


def test_segments_explain_most_of_the_variance(large):
    customers = run(segments.customer_behaviour_segments, large)
    log_rfm = np.log1p(
        customers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    scaled = (log_rfm - log_rfm.mean()) / log_rfm.std()
    residuals = scaled - scaled.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.35 * (scaled**2).to_numpy().sum()
    assert len(load_model(large, segments.MODEL_NAME).stages[-1].clusterCenters()) == 5


def test_recommendations_beat_best_seller_baseline(large):
    purchase_history = defaultdict(set)
    holdout_purchases = set()
    purchases = (
        read_sold_items(large)
        .select("customer_id", "product_id", "order_date")
        .dropna()
    )
    for customer, product, day in rows(purchases):
        if day < SEPTEMBER:
            purchase_history[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in purchase_history.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        (customer, product)
        for customer, products in purchase_history.items()
        for product in islice((p for p in ranking if p not in products), 5)
    }
    result = run(recommendations.product_recommendations, large).sort_values(
        "offer_rank"
    )
    recommended = set(zip(result.customer_id, result.product_id))
    assert len(recommended) == len(result) == 5 * len(purchase_history)
    assert not any(
        product in purchase_history[customer] for customer, product in recommended
    )
    assert not (result.groupby("customer_id").score.diff() > 0).any()
    assert len(recommended & holdout_purchases) >= 1.2 * len(
        best_sellers & holdout_purchases
    )


def test_heavy_buyers_are_recommended_all_remaining_products(spark):
    history = {"everything": range(2001), "almost": range(1999), "little": range(1)}
    purchases = [
        (customer, f"p{n}") for customer, products in history.items() for n in products
    ]
    purchases_df = frame(spark, purchases, "customer_id string, product_id string")
    recommended = recommendations.recommend(purchases_df)
    assert rows(recommended, "customer_id", "offer_rank") == [
        *(("almost", rank) for rank in (1, 2)),
        *(("little", rank) for rank in range(1, 6)),
    ]


def test_recommendations_broadcast_only_range_offsets(spark):
    purchases = [(f"c{n % 40}", f"p{n % 70}") for n in range(200)]
    purchases_df = frame(spark, purchases, "customer_id string, product_id string")
    with executed_plans(spark) as plans:
        assert len(rows(recommendations.recommend(purchases_df))) == 5 * 40
    joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert joins and all(
        "_range" in line and "LeftOuter, BuildRight" in line for line in joins
    )
