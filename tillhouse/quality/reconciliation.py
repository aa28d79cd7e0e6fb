"""Reconciliation of order totals and referential integrity checks across silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct, upper

from tillhouse.functions.arithmetic import is_true, zero_if_null, sum_money
from tillhouse.operators.frames import materialize, union_labelled
from tillhouse.operators.joins import lookup
from tillhouse.plans.warehouse import Warehouse
from tillhouse.silver.order_items import item_revenue
from tillhouse.silver.orders import record_precedence, with_item_totals
from tillhouse.sources.feeds import MASTER_FEEDS, ORDERS
from tillhouse.sources.records import read_records

# The foreign key columns of each silver table, mapped to the feeds they reference.
FOREIGN_KEYS = {
    "silver_orders": {
        "customer_id": "customers",
        "store_id": "stores",
        "employee_id": "employees",
        "campaign_id": "campaigns",
    },
    "silver_order_items": {"product_id": "products"},
    "silver_products": {"supplier_id": "suppliers"},
    "silver_employees": {"store_id": "stores"},
}


def order_totals_reconciliation(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return orders that were sent more than once and have mismatched totals.

    The order table sums all records of an order. That total is compared with the total of the
    latest record and with the item table, which keeps the latest version of each item.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    fields = ["order_id", "order_date", "order_items"]
    record_totals_df = (
        with_item_totals(read_records(warehouse.bronze(ORDERS), ORDERS, fields))
        .groupBy(*ORDERS.values("order_id"))
        .agg(
            count("*").alias("record_count"),
            sum_money("total_amount").alias("order_table_amount"),
            max_by("total_amount", record_precedence()).alias("latest_record_amount"),
        )
        .filter(col("order_id").isNotNull() & (col("record_count") > 1))
    )
    item_totals_df = (
        warehouse.read("silver_order_items")
        .groupBy("order_id")
        .agg(sum_money(item_revenue()).alias("item_table_amount"))
    )
    order_total = col("order_table_amount")
    latest_total = col("latest_record_amount")
    item_total = zero_if_null("item_table_amount")
    return (
        record_totals_df.join(item_totals_df, "order_id", "left")
        .filter((order_total != latest_total) | (order_total != item_total))
        .withColumns(
            {
                "item_table_amount": item_total,
                "overstated_amount": order_total - latest_total,
            }
        )
    )


def orphan_references(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return orphaned foreign keys in silver tables, flagging case-only mismatches."""
    parents = {f"silver_{feed.name}": feed for feed in MASTER_FEEDS}
    tables = Warehouse(spark, source_dir, target_dir).read_all(
        [*parents, *FOREIGN_KEYS]
    )
    ids_by_feed = {
        feed.name: tables[model].select(col(feed.id_field).alias("id"))
        for model, feed in parents.items()
    }
    parent_ids_df = materialize(union_labelled("feed", ids_by_feed))
    reference_dfs = {
        model: _unpivot_foreign_keys(tables[model], foreign_keys)
        for model, foreign_keys in FOREIGN_KEYS.items()
    }
    orphans_df = (
        union_labelled("model", reference_dfs)
        .groupBy("model", "column_name", "feed", "id")
        .agg(count("*").alias("row_count"))
        .join(parent_ids_df, ["feed", "id"], "left_anti")
        .withColumn("folded", upper("id"))
    )
    upper_ids_df = parent_ids_df.select(
        "feed", upper("id").alias("folded"), lit(True).alias("found")
    )
    return lookup(orphans_df, upper_ids_df.distinct(), ["feed", "folded"]).select(
        "model",
        "column_name",
        col("id").alias("missing_id"),
        "row_count",
        is_true(col("found")).alias("case_mismatch"),
    )


def _unpivot_foreign_keys(df: DataFrame, foreign_keys: dict[str, str]) -> DataFrame:
    entries = [
        struct(lit(name).alias("name"), lit(feed).alias("feed"), col(name).alias("id"))
        for name, feed in foreign_keys.items()
    ]
    return df.select(
        inline(array(*entries)).alias("column_name", "feed", "id")
    ).dropna()
