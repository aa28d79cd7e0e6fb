"""The order table: the latest header of each order with its item totals, profit and timing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    datediff,
    lit,
    max_by,
    month,
    quarter,
    struct,
    transform,
    try_add,
    try_sum,
    weekofyear,
    when,
    year,
    zip_with,
)

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.arithmetic import (
    apply_discount,
    extended_amount,
    net_amount,
    zero_if_null,
    percentage,
    sum_decimals,
)
from tillhouse.functions.keys import prepend_key_hash
from tillhouse.silver.entities import entity_key
from tillhouse.silver.order_items import item_value
from tillhouse.sources.feeds import ITEM_FIELDS, ORDERS, raw
from tillhouse.sources.landing import DOCUMENT_KEY
from tillhouse.sources.records import FILE_ORDER, read_records


def with_item_totals(records: DataFrame) -> DataFrame:
    """Add item totals to each order record, defaulting to 0 when it has no items.

    Items are aggregated within the row to avoid an explode and shuffle. Each field is parsed into
    a separate array, so a job that selects one total parses only the fields it needs.
    """

    def parse_item_field(field: str) -> Column:
        items = coalesce(raw("order_items"), array())
        return transform(items, lambda item: item_value(item, field))

    field_arrays = {field: parse_item_field(field) for field in ITEM_FIELDS}
    return (
        records.withColumns(field_arrays)
        .withColumns(_item_totals())
        .drop(*field_arrays)
    )


def record_precedence() -> Column:
    """Return the sort key for selecting an order's latest record: order time, then file order."""
    return struct(ORDERS.value("order_date"), *FILE_ORDER)


def clean_orders(
    bronze: DataFrame, as_of: date, latest_items_only: bool = False
) -> DataFrame:
    """Return one row per order, flagging undelivered orders that were due before ``as_of``.

    Totals include items from every record of an order, so an order sent twice is double-counted.
    With ``latest_items_only``, they include only the latest record's items. Records with a null
    order ID have totals of 0.
    """
    raw_records = read_records(bronze, ORDERS)
    with_totals = with_item_totals(raw_records)
    total_columns = [
        name for name in with_totals.columns if name not in raw_records.columns
    ]
    records = with_totals.withColumns(
        {
            "order_id": ORDERS.value("order_id"),
            "precedence": record_precedence(),
            "record": col("record").dropFields("order_id", "order_items"),
        }
    )
    order_id = col("order_id")

    def aggregate_total(name: str) -> Column:
        total = max_by(name, "precedence") if latest_items_only else try_sum(name)
        return when(order_id.isNull(), 0).otherwise(total).alias(name)

    latest = records.groupBy(*prepend_key_hash(*entity_key(order_id))).agg(
        max_by(struct("record", *DOCUMENT_KEY, *AUDIT_COLUMNS), "precedence").alias(
            "latest"
        ),
        *map(aggregate_total, total_columns),
    )
    orders = latest.select("order_id", "latest.*", *total_columns).select(
        "order_id",
        *DOCUMENT_KEY,
        *ORDERS.values("customer_id", "store_id", "employee_id", "campaign_id"),
        ORDERS.value("order_date").alias("order_datetime"),
        ORDERS.value("order_date").cast("date").alias("order_date"),
        *ORDERS.values("shipping_date", "delivery_date", "estimated_delivery_date"),
        zero_if_null(ORDERS.value("discount_amount")).alias("order_discount_amount"),
        zero_if_null(ORDERS.value("shipping_cost")).alias("shipping_cost"),
        zero_if_null(ORDERS.value("tax_amount")).alias("tax_amount"),
        *total_columns,
        col("total_cost").alias("line_cost"),
        *AUDIT_COLUMNS,
    )
    margin = percentage(col("profit_amount"), col("line_revenue"))
    return orders.withColumn("profit_amount", _profit()).withColumns(
        {"profit_margin_percentage": margin, **_timing_columns(as_of)}
    )


def _item_totals() -> dict[str, Column]:
    amounts = zip_with("quantity", "unit_price", extended_amount)
    return {
        "total_items": array_size(array_compact("product_id")).cast("bigint"),
        "total_quantity": aggregate("quantity", lit(0).cast("bigint"), try_add),
        "total_amount": sum_decimals(amounts, 2),
        "total_cost": sum_decimals(
            zip_with("quantity", "cost_price", extended_amount), 2
        ),
        "total_discount": sum_decimals(col("discount_amount"), 6),
        "line_revenue": sum_decimals(
            zip_with(amounts, "discount_amount", _net_amount), 8
        ),
    }


def _net_amount(amount: Column, rate: Column) -> Column:
    """Return an item's discounted amount, using a cheaper, narrower decimal unless it overflows."""
    fast_path = amount.try_cast("decimal(18,2)") * (1 - rate)
    return coalesce(fast_path, net_amount(amount, rate, lit(0)))


def _profit() -> Column:
    revenue = col("line_revenue")
    rate = col("order_discount_amount")
    costs = try_add("line_cost", col("shipping_cost") + col("tax_amount"))
    fast_path = (apply_discount(revenue, rate) - costs.try_cast("decimal(24,2)")).cast(
        "decimal(38,8)"
    )
    return coalesce(fast_path, net_amount(revenue, rate, costs))


def _timing_columns(as_of: date) -> dict[str, Column]:
    hour = F.hour("order_datetime")
    delivery_date = col("delivery_date")
    estimated_date = col("estimated_delivery_date")
    return {
        "order_hour": hour,
        "order_time_of_day": when(hour.between(5, 11), "Morning")
        .when(hour.between(12, 16), "Afternoon")
        .when(hour.between(17, 21), "Evening")
        .otherwise("Night"),
        "order_week": weekofyear("order_date"),
        "order_month": month("order_date"),
        "order_quarter": quarter("order_date"),
        "order_year": year("order_date"),
        "processing_days": datediff("shipping_date", "order_date"),
        "shipping_days": datediff(delivery_date, "shipping_date"),
        "delivery_status": when(delivery_date <= estimated_date, "On Time")
        .when(delivery_date > estimated_date, "Delayed")
        .when(delivery_date.isNull() & (estimated_date < as_of), "Potentially Delayed")
        .otherwise("In Transit"),
    }
