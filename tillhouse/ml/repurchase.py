"""Predict which customers will buy again in the coming month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from tillhouse.analytics.customers import read_customer_orders
from tillhouse.ml.training import (
    log_scale,
    fit_classifier,
    load_model,
    save_model,
    with_probability,
)
from tillhouse.operators.frames import materialize
from tillhouse.plans.warehouse import Warehouse

MODEL_NAME = "customer_repurchase"


def customer_repurchase_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cut_off: date = date(2024, 9, 1),
) -> DataFrame:
    """Predict each existing customer's probability of ordering in the month from ``cut_off``.

    The model is trained on the previous month, whose labels are known by ``cut_off``.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    orders = materialize(
        read_customer_orders(warehouse).select("customer_id", "order_date")
    )
    as_of = lit(cut_off)
    train_as_of = add_months(lit(cut_off), -1)
    train_df = _build_labelled_examples(orders, train_as_of, until=as_of)
    classifier = fit_classifier(
        train_df, list(_order_history_features(as_of)), "repurchased"
    )
    save_model(warehouse, MODEL_NAME, classifier)
    customers = _build_labelled_examples(orders, as_of, until=add_months(as_of, 1))
    model = load_model(warehouse, MODEL_NAME)
    predictions = with_probability(model, customers, "repurchase_probability")
    return predictions.select(
        "customer_id", "prior_orders", "repurchased", "repurchase_probability"
    )


def _build_labelled_examples(
    orders: DataFrame, as_of: Column, until: Column
) -> DataFrame:
    """Build customer features at ``as_of``, labelled by whether they reordered before ``until``."""
    order_date = col("order_date")
    return (
        orders.filter(order_date < until)
        .groupBy("customer_id")
        .agg(
            count_if(order_date < as_of).alias("prior_orders"),
            bool_or(order_date >= as_of).alias("repurchased"),
            *(
                log_scale(expr).alias(name)
                for name, expr in _order_history_features(as_of).items()
            ),
        )
        .filter(col("prior_orders") > 0)
    )


def _order_history_features(as_of: Column) -> dict[str, Column]:
    """Return feature expressions that aggregate a customer's orders before ``as_of``."""
    age_days = when(col("order_date") < as_of, datediff(as_of, "order_date"))
    return {
        "days_since_last": F.min(age_days),
        "days_since_first": F.max(age_days),
        "orders_ever": count(age_days),
        **{
            f"orders_in_{days}_days": count_if(age_days <= days)
            for days in (14, 30, 90)
        },
    }
