"""Predict which orders will arrive after their estimated delivery date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, dayname, when

from tillhouse.ml.training import (
    NUM_HASH_FEATURES,
    log_scale,
    fit_classifier,
    load_model,
    save_model,
    with_probability,
)
from tillhouse.operators.frames import materialize
from tillhouse.plans.warehouse import Warehouse

MODEL_NAME = "delivery_delay"


def delivery_delay_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cut_off: date = date(2024, 8, 1),
    feature_slots: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Train on delivered orders placed before ``cut_off``, and score all orders from that date on.

    Store and the other categorical features are hashed into ``feature_slots`` buckets.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    features = _order_time_features()
    status = col("delivery_status")
    is_delayed = when(status.isin("On Time", "Delayed"), status == "Delayed")
    orders = materialize(
        warehouse.read("silver_orders")
        .dropna(subset=["order_id", "order_date", "estimated_delivery_date"])
        .withColumns(features)
        .select("order_id", "order_date", is_delayed.alias("delayed"), *features)
    )
    is_before_cut_off = col("order_date") < cut_off
    train_df = orders.filter(is_before_cut_off).dropna(subset=["delayed"])
    classifier = fit_classifier(train_df, list(features), "delayed", feature_slots)
    save_model(warehouse, MODEL_NAME, classifier)
    model = load_model(warehouse, MODEL_NAME)
    predictions = with_probability(
        model, orders.filter(~is_before_cut_off), "delay_probability"
    )
    return predictions.select("order_id", "delayed", "delay_probability")


def _order_time_features() -> dict[str, Column]:
    """Return the features known at order time. String features are treated as categorical."""
    return {
        "store": col("store_id"),
        "weekday": dayname("order_date"),
        "promised_days": datediff("estimated_delivery_date", "order_date").cast(
            "string"
        ),
        "lines": log_scale("total_items"),
        "units": log_scale("total_quantity"),
        "shipping": log_scale("shipping_cost"),
    }
