"""Definitions of all warehouse models, in dependency order."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.bronze.documents import bronze_documents, file_date
from tillhouse.functions.dates import time_literal
from tillhouse.gold import dimensions
from tillhouse.gold.inventory import FACT_FIELDS, fact_month, inventory_fact
from tillhouse.gold.marketing import marketing_fact
from tillhouse.quality.checks import (
    GOLD_CHECKS,
    SILVER_CHECKS,
    Check,
    get_checked_models,
    run_checks,
)
from tillhouse.quality.freshness import check_freshness
from tillhouse.reports import inventory, marketing, suppliers
from tillhouse.schedule import Calendar, Run
from tillhouse.silver.campaigns import clean_campaigns
from tillhouse.silver.customers import clean_customers
from tillhouse.silver.employees import clean_employees
from tillhouse.silver.inventory import derive_inventory
from tillhouse.silver.order_items import clean_order_items
from tillhouse.silver.orders import clean_orders
from tillhouse.silver.product_history_load import load_product_history
from tillhouse.silver.products import clean_product_history, clean_products
from tillhouse.silver.stores import clean_stores
from tillhouse.silver.suppliers import clean_suppliers
from tillhouse.snapshots.histories import (
    merge_history,
    opening_versions,
    version_status,
)
from tillhouse.sources.feeds import FEEDS, MASTER_FEEDS, ORDERS, PRODUCTS, Feed
from tillhouse.storage.tables import Table

BRONZE = "bronze"
SNAPSHOT = "snapshot"
SILVER = "silver"
GOLD = "gold"
REPORT = "report"
AUDIT = "audit"

# Default catalog schema that each layer is published to.
SCHEMAS = {
    BRONZE: "bronze",
    SNAPSHOT: "snapshots",
    SILVER: "silver",
    GOLD: "gold",
    REPORT: "gold",
}


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table, or of a view in the report layer.

    ``derive`` computes the model's rows from ``inputs``, which name models or landing tables.
    Tables are fully overwritten unless ``load`` is set, in which case it receives the target table
    and the inputs and merges incrementally. ``partition_by`` returns the partition expression, and
    ``gather`` controls whether rows are repartitioned by it before writing. ``query`` is a view's SQL.

    ``shares`` is a feed whose parsed records the model accepts in place of its single input.
    ``rests_on`` optionally maps a feed to all the fields the model depends on, so that inputs
    derived only for this model can skip reading the other fields.
    """

    layer: str
    name: str
    derive: Callable[..., DataFrame]
    inputs: Sequence[str] = ()
    load: Callable[..., None] | None = None
    partition_by: Callable[[], Column] | None = None
    gather: bool = True
    query: str | None = None
    shares: Feed | None = None
    rests_on: Mapping[Feed, Sequence[str]] = field(default_factory=dict)


def retail_models(
    spark: SparkSession,
    run: Run,
    calendar: Calendar,
    load_feed: Callable[[Feed, Table], None],
) -> dict[str, Model]:
    """Return the models for ``run``, keyed by name. ``load_feed`` loads a bronze table."""
    tables = [
        *_raw_models(run, load_feed),
        *_silver_models(run),
        *_gold_models(spark, calendar),
    ]
    return {
        model.name: model
        for model in [*tables, *_report_models(spark), *_audit_models(run)]
    }


def run_partition() -> Column:
    """Return the audit log partition column. Each run has one partition, overwritten on rerun."""
    return col("run_id")


def with_run_metadata(df: DataFrame, run: Run) -> DataFrame:
    return df.select(
        lit(run.id).alias("run_id"), time_literal(run.at).alias("run_at"), "*"
    )


def _raw_models(run: Run, load_feed: Callable[[Feed, Table], None]) -> Iterator[Model]:
    def load(feed: Feed, table: Table, _landing_df: DataFrame) -> None:
        load_feed(feed, table)

    for feed in FEEDS:
        yield Model(
            BRONZE,
            f"bronze_{feed.name}",
            partial(bronze_documents, run=run),
            [feed.table],
            load=partial(load, feed),
            partition_by=file_date,
            gather=False,
        )
    for feed in MASTER_FEEDS:
        yield Model(
            SNAPSHOT,
            f"snapshot_{feed.name}",
            partial(opening_versions, feed=feed, run=run),
            [f"bronze_{feed.name}"],
            load=partial(merge_history, feed=feed, run=run),
            partition_by=version_status,
            gather=False,
        )


def _silver_models(run: Run) -> list[Model]:
    silver = partial(Model, SILVER)
    return [
        silver(
            "silver_customers",
            partial(clean_customers, as_of=run.day),
            ["bronze_customers"],
        ),
        silver("silver_employees", clean_employees, ["bronze_employees"]),
        silver(
            "silver_stores", partial(clean_stores, as_of=run.day), ["bronze_stores"]
        ),
        silver("silver_suppliers", clean_suppliers, ["bronze_suppliers"]),
        silver("silver_products", clean_products, ["bronze_products"], shares=PRODUCTS),
        silver("silver_campaigns", clean_campaigns, ["bronze_campaigns"]),
        silver(
            "silver_orders",
            partial(clean_orders, as_of=run.day),
            ["bronze_orders"],
            shares=ORDERS,
        ),
        silver(
            "silver_order_items", clean_order_items, ["bronze_orders"], shares=ORDERS
        ),
        silver(
            "silver_products_history",
            clean_product_history,
            ["bronze_products"],
            load=partial(load_product_history, full_refresh=run.full_refresh),
            partition_by=partial(col, "source_snapshot_date"),
            shares=PRODUCTS,
        ),
        silver(
            "silver_inventory",
            derive_inventory,
            ["silver_products_history", "silver_order_items"],
        ),
    ]


def _gold_models(spark: SparkSession, calendar: Calendar) -> list[Model]:
    gold = partial(Model, GOLD)
    return [
        gold("dim_date", partial(dimensions.date_dimension, spark, calendar)),
        gold(
            "dim_products",
            dimensions.product_dimension,
            ["silver_products", "silver_suppliers"],
        ),
        gold("dim_stores", dimensions.store_dimension, ["silver_stores"]),
        gold("dim_suppliers", dimensions.supplier_dimension, ["silver_suppliers"]),
        gold("dim_campaigns", dimensions.campaign_dimension, ["silver_campaigns"]),
        gold(
            "fact_inventory",
            inventory_fact,
            [
                "silver_inventory",
                "dim_products",
                "dim_stores",
                "dim_suppliers",
                "dim_date",
            ],
            partition_by=fact_month,
            gather=False,
            rests_on=FACT_FIELDS,
        ),
        gold(
            "fact_marketing_performance",
            marketing_fact,
            ["dim_campaigns", "silver_orders", "dim_date"],
        ),
    ]


def _report_models(spark: SparkSession) -> list[Model]:
    def make_report(name: str, query: str) -> Model:
        inputs = list(dict.fromkeys(re.findall(r"\{(\w+)\}", query)))

        def derive(*input_dfs: DataFrame) -> DataFrame:
            return spark.sql(query, **dict(zip(inputs, input_dfs)))

        return Model(REPORT, name, derive, inputs, query=query)

    return [
        make_report("rpt_customer_engagement", marketing.CUSTOMER_ENGAGEMENT),
        make_report("rpt_sales_impact", marketing.SALES_IMPACT),
        make_report("rpt_roi_by_campaign_type", marketing.ROI_BY_CAMPAIGN_TYPE),
        make_report("rpt_inventory_valuation", inventory.INVENTORY_VALUATION),
        make_report("rpt_stock_turnover", inventory.STOCK_TURNOVER),
        make_report("rpt_slow_fast_movers", inventory.SLOW_AND_FAST_MOVERS),
        make_report("rpt_supplier_contribution", suppliers.SUPPLIER_CONTRIBUTION),
        make_report(
            "rpt_supplier_concentration_risk", suppliers.SUPPLIER_CONCENTRATION_RISK
        ),
        make_report("rpt_supply_timeliness", suppliers.SUPPLY_TIMELINESS),
    ]


def _audit_models(run: Run) -> list[Model]:
    def check_feed_freshness(*landing_dfs: DataFrame) -> DataFrame:
        return check_freshness(
            {feed.name: df for feed, df in zip(FEEDS, landing_dfs)}, [run.at]
        )

    def run_tests(checks: Sequence[Check], *model_dfs: DataFrame) -> DataFrame:
        return run_checks(dict(zip(get_checked_models(checks), model_dfs)), checks)

    return [
        _audit_log_model(
            "freshness", check_feed_freshness, [feed.table for feed in FEEDS], run
        ),
        _audit_log_model(
            "silver_tests",
            partial(run_tests, SILVER_CHECKS),
            get_checked_models(SILVER_CHECKS),
            run,
        ),
        _audit_log_model(
            "gold_tests",
            partial(run_tests, GOLD_CHECKS),
            get_checked_models(GOLD_CHECKS),
            run,
        ),
    ]


def _audit_log_model(
    name: str, audit_fn: Callable[..., DataFrame], inputs: Sequence[str], run: Run
) -> Model:
    """Define an audit table that stores the results of ``audit_fn`` for every run."""

    def derive(*input_dfs: DataFrame) -> DataFrame:
        return with_run_metadata(audit_fn(*input_dfs), run)

    def load(table: Table, *input_dfs: DataFrame) -> None:
        table.replace_partitions(derive(*input_dfs), [run.id])

    return Model(AUDIT, name, derive, inputs, load, run_partition, gather=False)
