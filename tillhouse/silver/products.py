"""The current product table and the product history built from dated snapshot files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.arithmetic import zero_if_null, percentage
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.parsing import read_weight
from tillhouse.functions.text import (
    LABEL_PUNCTUATION,
    concat_non_empty,
    remove_special_chars,
    pascal_case,
    title_case,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.silver.entities import get_latest_records
from tillhouse.sources.feeds import PRODUCTS, raw
from tillhouse.sources.landing import DOCUMENT_KEY
from tillhouse.sources.records import FILE_ORDER, read_records

_HIERARCHY = ("category", "subcategory", "product_line")

# Punctuation preserved when cleaning brand names and the two free-text fields.
BRAND_MARKS = "'&.-"
_FREE_TEXT_MARKS = {
    "short_description": "'.,;:/()&%-",
    "technical_specs": "'.,;:/()&%_=-",
}


def clean_products(bronze: DataFrame) -> DataFrame:
    """Return the latest record per product. Null stock and reorder levels default to 0."""
    products = get_latest_records(bronze, PRODUCTS).select(
        *PRODUCTS.values("product_id"),
        *DOCUMENT_KEY,
        *_description_columns(),
        title_case(raw("brand"), BRAND_MARKS).alias("brand"),
        title_case(raw("color"), LABEL_PUNCTUATION).alias("color"),
        trim(remove_special_chars(raw("size"), "'.-")).alias("size"),
        *PRODUCTS.values("supplier_id", "unit_price", "cost_price"),
        zero_if_null(PRODUCTS.value("stock_quantity")).alias("stock_quantity"),
        zero_if_null(PRODUCTS.value("reorder_level")).alias("reorder_level"),
        *PRODUCTS.values("last_modified_date"),
        *AUDIT_COLUMNS,
    )
    description = concat_non_empty(" - ", "product_name", *_FREE_TEXT_MARKS)
    return products.withColumns(
        {"product_full_description": description, **_derived_columns()}
    )


def clean_product_history(bronze: DataFrame) -> DataFrame:
    """Return one row per product and snapshot date, taking the date from the file name.

    Duplicates are resolved by keeping the last record in file order. Missing stock quantities
    remain null so they are not mistaken for zero stock.
    """
    snapshots = latest_per_key(
        read_records(
            bronze.withColumnRenamed("file_date", "source_snapshot_date"), PRODUCTS
        ),
        [PRODUCTS.value("product_id"), "source_snapshot_date"],
        FILE_ORDER,
    )
    key = surrogate_key(raw("product_id"), col("source_snapshot_date"))
    raw_text_columns = [trim(raw(field)) for field in ("name", *_FREE_TEXT_MARKS)]
    product_name, *text_and_hierarchy_columns = _description_columns()
    derived = _derived_columns()
    return snapshots.select(
        key.alias("product_history_key"),
        *PRODUCTS.values("product_id"),
        "source_snapshot_date",
        "source_file",
        product_name,
        concat_non_empty(" - ", *raw_text_columns).alias("full_description"),
        *text_and_hierarchy_columns,
        derived["product_hierarchy"].alias("product_hierarchy"),
        *(title_case(raw(field)).alias(field) for field in ("brand", "color", "size")),
        *PRODUCTS.values("unit_price", "cost_price"),
        derived["profit_margin_percentage"].alias("profit_margin_percentage"),
        *PRODUCTS.values("stock_quantity", "reorder_level"),
        derived["low_stock_flag"].alias("low_stock_flag"),
        *PRODUCTS.values("supplier_id"),
        trim(raw("dimensions")).alias("dimensions"),
        read_weight(raw("weight")).alias("weight_kg"),
        trim(raw("warranty_period")).alias("warranty_period"),
        *PRODUCTS.values("is_featured", "launch_date", "last_modified_date"),
        *AUDIT_COLUMNS,
    )


def _description_columns() -> list[Column]:
    """Return the cleaned product name, free-text and hierarchy columns."""
    return [
        pascal_case(raw("name")).alias("product_name"),
        *(
            trim(remove_special_chars(raw(field), punctuation)).alias(field)
            for field, punctuation in _FREE_TEXT_MARKS.items()
        ),
        *(pascal_case(raw(level)).alias(level) for level in _HIERARCHY),
    ]


def _derived_columns() -> dict[str, Column]:
    """Return the derived columns shared by the product and product history tables."""
    price = col("unit_price")
    return {
        "product_hierarchy": concat_non_empty(" > ", *_HIERARCHY),
        "profit_margin_percentage": percentage(price - col("cost_price"), price),
        "low_stock_flag": col("stock_quantity") < col("reorder_level"),
    }
