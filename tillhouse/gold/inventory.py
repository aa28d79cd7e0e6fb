"""Build the inventory fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, substring

from tillhouse.gold.dimensions import members
from tillhouse.sources.feeds import ORDERS, PRODUCTS
from tillhouse.storage.tables import UNDATED

# Fields of the two large feeds that populate the fact table or determine which records it uses.
FACT_FIELDS = {
    ORDERS: (
        "order_id",
        "store_id",
        "order_date",
        "order_status",
        "order_items[].product_id",
        "order_items[].quantity",
    ),
    PRODUCTS: (
        "product_id",
        "supplier_id",
        "cost_price",
        "stock_quantity",
        "last_modified_date",
    ),
}

_MEASURES = [
    "beginning_stock",
    "purchased_quantity",
    "sold_quantity",
    "ending_stock",
    "inventory_value",
    "stock_turnover_ratio",
    "supplier_contribution_percentage",
    "snapshot_gap_flag",
    "snapshot_gap_days",
]


def fact_month() -> Column:
    """Return a fact row's partition value: its date key as ``YYYY-MM``, or ``UNDATED`` if null."""
    date_str = col("date_key").cast("string")
    month = concat(substring(date_str, 1, 4), lit("-"), substring(date_str, 5, 2))
    return coalesce(month, lit(UNDATED))


def inventory_fact(
    inventory: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    suppliers: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Join the inventory measures to four dimensions. Unmatched dimension keys are null.

    Spark broadcasts any dimension whose stored size is small enough. Products is the only one that
    may exceed the threshold, and is joined first because inventory is already computed by product.
    """
    date_keys = dates.select("date_key", col("full_date").alias("inventory_date"))
    return (
        inventory.join(members(products, "product"), "product_id", "left")
        .join(members(stores, "store"), "store_id", "left")
        .join(members(suppliers, "supplier"), "supplier_id", "left")
        .join(date_keys, "inventory_date", "left")
        .select(
            "inventory_key",
            "product_key",
            "date_key",
            "store_key",
            "supplier_key",
            *_MEASURES,
        )
    )
