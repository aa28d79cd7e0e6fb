"""Jobs that build a single model and return its rows.

Each job takes the landing log directory and an optional warehouse directory. Inputs that already
exist in the warehouse are read from it, and the rest are derived from the feeds. Jobs use the
default latest run; to use another, call :func:`build_model` with a warehouse for that run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.plans.catalog import AUDIT, GOLD, REPORT
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schedule import LATEST_RUN


def build_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Build a model and any missing gold dependencies, and return it without audit columns."""
    warehouse.build(*_missing_gold_inputs(warehouse, name), name)
    layer = warehouse.models[name].layer
    if layer == REPORT:
        return warehouse.spark.table(name)
    if layer == AUDIT:
        return warehouse.table(name).read([warehouse.run.id]).drop("run_id", "run_at")
    return warehouse.table(name).read().drop(*AUDIT_COLUMNS)


def _missing_gold_inputs(warehouse: Warehouse, name: str) -> set[str]:
    missing = set()
    for input_name in warehouse.models[name].inputs:
        model = warehouse.models.get(input_name)
        if model and model.layer == GOLD and not warehouse.table(input_name).exists():
            missing |= {input_name, *_missing_gold_inputs(warehouse, input_name)}
    return missing


def silver_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned customers: latest version, validated contacts, age segment."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_customers")


def silver_employees(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned employees: latest version, validated contacts, job and salary."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_employees")


def silver_stores(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned stores, with size class and performance ratios."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_stores")


def silver_suppliers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned suppliers, with addresses parsed into components."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_suppliers")


def silver_products(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the current products, with hierarchy, margin and low-stock flag."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_products")


def silver_campaigns(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned campaigns, with date ranges and financial metrics."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_campaigns")


def silver_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the orders, with item totals, profit, timing and delivery status."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_orders")


def silver_order_items(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the order items, one typed row per order and item number."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_order_items")


def silver_products_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the product history from all snapshot files."""
    warehouse = Warehouse(
        spark, source_dir, target_dir, replace(LATEST_RUN, full_refresh=True)
    )
    return build_model(warehouse, "silver_products_history")


def silver_inventory(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the inventory per product, store and snapshot date."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_inventory")


def dim_products(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension."""
    return build_model(Warehouse(spark, source_dir, target_dir), "dim_products")


def dim_stores(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the store dimension."""
    return build_model(Warehouse(spark, source_dir, target_dir), "dim_stores")


def dim_suppliers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the supplier dimension."""
    return build_model(Warehouse(spark, source_dir, target_dir), "dim_suppliers")


def dim_campaigns(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the campaign dimension."""
    return build_model(Warehouse(spark, source_dir, target_dir), "dim_campaigns")


def fact_inventory(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the inventory fact: stock measures per product, store and day."""
    return build_model(Warehouse(spark, source_dir, target_dir), "fact_inventory")


def fact_marketing_performance(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the marketing fact: sales, new customers and ROI per campaign and day."""
    return build_model(
        Warehouse(spark, source_dir, target_dir), "fact_marketing_performance"
    )


def rpt_customer_engagement(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each campaign's period, new customers, repeat rate and sales."""
    return build_model(
        Warehouse(spark, source_dir, target_dir), "rpt_customer_engagement"
    )


def rpt_sales_impact(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish sales, cost and ROI per campaign and day."""
    return build_model(Warehouse(spark, source_dir, target_dir), "rpt_sales_impact")


def rpt_roi_by_campaign_type(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish sales, cost and ROI by campaign type."""
    return build_model(
        Warehouse(spark, source_dir, target_dir), "rpt_roi_by_campaign_type"
    )


def rpt_inventory_valuation(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish ending stock and its value per product, store, supplier and day."""
    return build_model(
        Warehouse(spark, source_dir, target_dir), "rpt_inventory_valuation"
    )


def rpt_stock_turnover(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the stock turnover ratio and classification per product, store and day."""
    return build_model(Warehouse(spark, source_dir, target_dir), "rpt_stock_turnover")


def rpt_slow_fast_movers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish products classified as slow, medium or fast movers."""
    return build_model(Warehouse(spark, source_dir, target_dir), "rpt_slow_fast_movers")


def rpt_supplier_contribution(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each supplier's share of purchases by category."""
    return build_model(
        Warehouse(spark, source_dir, target_dir), "rpt_supplier_contribution"
    )


def rpt_supplier_concentration_risk(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each supplier's share of all purchases and its risk band."""
    return build_model(
        Warehouse(spark, source_dir, target_dir), "rpt_supplier_concentration_risk"
    )


def rpt_supply_timeliness(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish on-time versus delayed snapshots per supplier, store and day."""
    return build_model(
        Warehouse(spark, source_dir, target_dir), "rpt_supply_timeliness"
    )


def quality_tests_silver(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run the declared not-null and uniqueness tests on the silver tables and store the results."""
    return build_model(Warehouse(spark, source_dir, target_dir), "silver_tests")


def quality_tests_gold(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run the declared key and foreign-key tests on dimensions and facts and store the results."""
    return build_model(Warehouse(spark, source_dir, target_dir), "gold_tests")
