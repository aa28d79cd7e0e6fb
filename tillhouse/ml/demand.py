"""Forecast weekly demand per product with exponential smoothing.

The smoothed level is a weighted sum of past weeks, so a single aggregation fits all products and
weeks without sales need no rows. The decay factor is selected by backtesting.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    try_sum,
    when,
)

from tillhouse.functions.arithmetic import zero_if_null
from tillhouse.operators.frames import materialize
from tillhouse.plans.warehouse import Warehouse
from tillhouse.silver.order_items import daily_sales

# Candidate decay factors: a week's weight relative to the following week.
_DECAYS = (0.3, 0.5, 0.7, 0.8, 0.9, 0.95)


def product_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cut_off: date = date(2024, 8, 26),
    weeks: int = 4,
) -> DataFrame:
    """Return forecast and actual units per product for ``weeks`` weeks from ``cut_off``."""
    sales = daily_sales(
        Warehouse(spark, source_dir, target_dir).read("silver_order_items")
    )
    return forecast_demand(sales, cut_off, weeks)


def forecast_demand(sales: DataFrame, cut_off: date, weeks: int) -> DataFrame:
    """Forecast weekly demand for every product with a daily sales row before ``cut_off``."""
    week = col("week")
    demand = materialize(
        sales.withColumn("week", floor(datediff("order_date", lit(cut_off)) / 7))
        .groupBy("product_id", "week")
        .agg(try_sum("sold_quantity").alias("units"))
    )
    decay = _select_best_decay(demand.filter(week < 0), weeks)
    return (
        demand.groupBy("product_id")
        .agg(
            _smoothed_level(0, decay).alias("forecast_units"),
            _actuals(0, weeks).alias("actuals"),
        )
        .dropna(subset=["forecast_units"])
        .select("*", posexplode("actuals").alias("week", "actual_units"))
        .select(
            "product_id",
            date_add(lit(cut_off), week * 7).alias("week_start"),
            "actual_units",
            "forecast_units",
        )
    )


def _select_best_decay(history: DataFrame, weeks: int) -> float:
    """Return the decay with the lowest absolute error in a backtest on the last ``weeks`` weeks."""
    levels = array(*(_smoothed_level(-weeks, decay) for decay in _DECAYS))
    backtest_df = (
        history.groupBy("product_id")
        .agg(levels.alias("levels"), _actuals(-weeks, weeks).alias("actuals"))
        .withColumn("actual", explode("actuals"))
    )
    abs_errors = [
        F.abs(col("levels")[index] - col("actual")) for index in range(len(_DECAYS))
    ]
    total_errors = backtest_df.agg(
        *(zero_if_null(F.sum(error)) for error in abs_errors)
    ).first()
    return min(zip(total_errors, _DECAYS))[1]


def _smoothed_level(origin: int, decay: float) -> Column:
    """Return the exponentially weighted mean demand from the first sale up to week ``origin``.

    The result is null for a product with no sales rows before that week.
    """
    age = when(col("week") < origin, origin - col("week"))
    weighted_sum = F.sum(col("units") * F.pow(lit(decay), age - 1))
    total_weight = (1 - F.pow(lit(decay), F.max(age))) / (1 - decay)
    return greatest(weighted_sum, lit(0.0)) / total_weight


def _actuals(origin: int, weeks: int) -> Column:
    weekly_units = [when(col("week") == origin + n, col("units")) for n in range(weeks)]
    return array(*(zero_if_null(F.sum(units)) for units in weekly_units))
