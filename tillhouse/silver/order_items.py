"""The order-item table and the completed sales derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, posexplode, try_sum

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.arithmetic import extended_amount, zero_if_null
from tillhouse.functions.keys import surrogate_key
from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.feeds import ITEM_FIELDS, ORDERS, raw
from tillhouse.sources.landing import DOCUMENT_KEY
from tillhouse.sources.records import FILE_ORDER, read_records

# Order statuses that count as a completed sale.
SOLD_STATUSES = ("completed", "delivered")

_GRAIN = ["order_id", "item_number"]


def is_sold(status: Column | str = "order_status") -> Column:
    return lower(status).isin(*SOLD_STATUSES)


def item_value(item: Column, field: str) -> Column:
    """Parse a raw item field as its declared type. Missing or invalid numbers default to 0."""
    value = ITEM_FIELDS[field].read(item[field])
    return value if field == "product_id" else zero_if_null(value)


def item_revenue() -> Column:
    """Return a cleaned item's gross revenue, before discounts."""
    return extended_amount("quantity", "unit_price")


def item_versions(bronze: DataFrame) -> DataFrame:
    """Explode order records into typed item rows, keeping all versions of resent orders."""
    header_columns = [
        "order_id",
        "order_date",
        "order_status",
        "customer_id",
        "store_id",
    ]
    orders = read_records(bronze, ORDERS, [*header_columns, "order_items"]).select(
        *FILE_ORDER,
        *AUDIT_COLUMNS,
        *ORDERS.values("order_id", "order_status", "customer_id", "store_id"),
        ORDERS.value("order_date").cast("date").alias("order_date"),
        "record",
    )
    items = orders.select("*", posexplode(raw("order_items")).alias("index", "item"))
    return items.select(
        *header_columns,
        (col("index") + 1).alias("item_number"),
        *(item_value(col("item"), field).alias(field) for field in ITEM_FIELDS),
        *FILE_ORDER,
        *AUDIT_COLUMNS,
    )


def deduplicate_items(versions: DataFrame) -> DataFrame:
    """Keep the latest version per order and item number, by order date and then file order."""
    latest = latest_per_key(versions, _GRAIN, ["order_date", *FILE_ORDER])
    return latest.select(
        surrogate_key(*map(col, _GRAIN)).alias("order_item_key"),
        *_GRAIN,
        *DOCUMENT_KEY,
        "order_date",
        "order_status",
        "customer_id",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        "cost_price",
        col("discount_amount").alias("discount_percentage"),
        (col("discount_amount") / 100).cast("decimal(18,8)").alias("discount_rate"),
        *AUDIT_COLUMNS,
    )


def clean_order_items(bronze: DataFrame) -> DataFrame:
    """Return one typed row per order and item number. Null order IDs are treated as one order.

    This table interprets an item's discount as a percentage, whereas the order table interprets
    the same field as a fraction.
    """
    return deduplicate_items(item_versions(bronze))


def daily_sales(items: DataFrame) -> DataFrame:
    """Aggregate the quantity sold per product, store and day."""
    grain = ["product_id", "store_id", "order_date"]
    return (
        items.filter(is_sold())
        .dropna(subset=grain)
        .groupBy(*grain)
        .agg(try_sum("quantity").alias("sold_quantity"))
    )
