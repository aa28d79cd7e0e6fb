"""The cleaned store table. Source addresses may be nested or flat."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, trim, when, year

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.arithmetic import zero_if_null, percentage, ratio
from tillhouse.functions.parsing import read_postal_code
from tillhouse.functions.text import (
    LABEL_PUNCTUATION,
    NAME_PUNCTUATION,
    concat_non_empty,
    pascal_case,
    title_case,
    upper_case,
)
from tillhouse.silver.entities import get_latest_records, with_invalid_flag
from tillhouse.sources.feeds import STORES, raw
from tillhouse.sources.landing import DOCUMENT_KEY

# Inclusive size range of a medium store, in square feet.
MEDIUM_SIZE = (5_000, 10_000)
# Stores below this percentage of their sales target are flagged as underperforming.
EXPECTED_ACHIEVEMENT = 90


def store_postal_text() -> Column:
    """Return a store record's raw postal code from the first non-null candidate field."""
    fields = ("address.zip_code", "address.postal_code", "zip_code", "postal_code")
    return coalesce(*map(raw, fields))


def clean_stores(bronze: DataFrame, as_of: date) -> DataFrame:
    """Return the latest record per store, with its size category and performance ratios."""
    street = title_case(_address_part("street"), "'#.,/-")
    city = title_case(_address_part("city"), NAME_PUNCTUATION)
    state = upper_case(_address_part("state"))
    raw_postal_code = trim(store_postal_text())
    country = upper_case(_address_part("country"))
    stores = get_latest_records(bronze, STORES).select(
        *STORES.values("store_id"),
        *DOCUMENT_KEY,
        pascal_case(coalesce(raw("store_name"), raw("name"))).alias("store_name"),
        street.alias("street"),
        city.alias("city"),
        state.alias("state"),
        country.alias("country"),
        *with_invalid_flag("postal_code", read_postal_code(raw_postal_code)),
        concat_non_empty(", ", street, city, state, raw_postal_code, country).alias(
            "standardized_address"
        ),
        title_case(raw("region"), LABEL_PUNCTUATION).alias("region"),
        title_case(raw("store_type"), LABEL_PUNCTUATION).alias("store_type"),
        zero_if_null(STORES.value("size_sq_ft")).alias("size_sq_ft"),
        *STORES.values("opening_date"),
        zero_if_null(STORES.value("sales_target")).alias("sales_target"),
        zero_if_null(STORES.value("current_sales")).alias("current_sales"),
        zero_if_null(STORES.value("employee_count")).alias("employee_count"),
        *STORES.values("last_modified_date"),
        *AUDIT_COLUMNS,
    )
    size = col("size_sq_ft")
    opening_date = col("opening_date")
    sales = col("current_sales")
    target = col("sales_target")
    return stores.withColumns(
        {
            "store_size_category": when(size < MEDIUM_SIZE[0], "Small")
            .when(size <= MEDIUM_SIZE[1], "Medium")
            .otherwise("Large"),
            "store_age_years": when(
                opening_date <= as_of, as_of.year - year(opening_date)
            ),
            "sales_target_achievement_percentage": percentage(sales, target),
            "revenue_per_sq_ft": ratio(sales, size),
            "employee_efficiency": ratio(sales, col("employee_count")),
            "performance_issue_flag": (target > 0)
            & (sales * 100 < target * EXPECTED_ACHIEVEMENT),
        }
    )


def _address_part(name: str) -> Column:
    return coalesce(raw(f"address.{name}"), raw(name))
