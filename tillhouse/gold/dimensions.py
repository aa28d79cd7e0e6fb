"""Dimension tables. Surrogate keys depend only on the ID, so rows with a null ID share one key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayname,
    dayofweek,
    get,
    lit,
    month,
    quarter,
    trim,
    weekofyear,
    year,
)

from tillhouse.functions.keys import date_key, surrogate_key
from tillhouse.functions.text import concat_non_empty
from tillhouse.operators.joins import lookup
from tillhouse.schedule import Calendar

# Northern Hemisphere seasons of three months each, starting in December.
_SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension with one row per day. Weeks are ISO weeks, and Sunday is day 0."""
    days = spark.range(0, (calendar.last_day - calendar.first_day).days + 1, 1, 1)
    day = date_add(lit(calendar.first_day), col("id").cast("int"))
    return days.select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        weekofyear(day).alias("week"),
        (dayofweek(day) - 1).alias("day_of_week"),
        dayname(day).alias("day_name"),
        day.isin(*calendar.holidays).alias("holiday_flag"),
        get(lit(_SEASONS), (month(day) % 12 / 3).cast("int")).alias("season"),
    )


def product_dimension(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Build the product dimension, enriched with the current supplier name where available."""
    supplier_names = suppliers.select("supplier_id", "supplier_name")
    return lookup(products, supplier_names, ["supplier_id"]).select(
        *_key_and_id("product"),
        "product_name",
        "category",
        "subcategory",
        "brand",
        "color",
        "size",
        "unit_price",
        "cost_price",
        "supplier_id",
        "supplier_name",
    )


def store_dimension(stores: DataFrame) -> DataFrame:
    return stores.select(
        *_key_and_id("store"),
        "store_name",
        col("standardized_address").alias("address"),
        "region",
        "store_type",
        "opening_date",
        col("store_size_category").alias("size_category"),
    )


def supplier_dimension(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        *_key_and_id("supplier"),
        "supplier_name",
        concat_non_empty(" | ", trim("contact_name"), "email", "phone").alias(
            "contact_information"
        ),
        "payment_terms",
        "supplier_type",
    )


def campaign_dimension(campaigns: DataFrame) -> DataFrame:
    """Build the campaign dimension with dates and budget. ``roi`` is as reported by the source."""
    return campaigns.select(
        *_key_and_id("campaign"),
        "campaign_name",
        "campaign_type",
        col("target_audience_segmentation").alias("target_audience_segment"),
        "budget",
        col("campaign_duration_days").alias("duration"),
        col("roi_calculation").alias("roi"),
        "start_date",
        "end_date",
    )


def members(dimension: DataFrame, entity: str, *attributes: str) -> DataFrame:
    """Select the key, ID and attributes of rows with a non-null ID. Both key and ID are unique."""
    entity_id = f"{entity}_id"
    return dimension.select(f"{entity}_key", entity_id, *attributes).dropna(
        subset=[entity_id]
    )


def _key_and_id(entity: str) -> list[Column]:
    entity_id = col(f"{entity}_id")
    return [surrogate_key(entity_id).alias(f"{entity}_key"), entity_id]
