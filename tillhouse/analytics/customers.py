"""Customer identity and purchase behavior analytics. Orders of any status are included."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lit,
    months_between,
    struct,
    when,
)

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, percentage, sum_money
from tillhouse.functions.dates import start_of_month
from tillhouse.functions.text import upper_case
from tillhouse.gold.marketing import PURCHASE_COLUMNS, add_purchase_flags
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import tile, with_position
from tillhouse.plans.loads import replay_runs
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schedule import LATEST_RUN, SCHEDULED_RUNS, Run
from tillhouse.sources.records import payload_text, with_document


def read_customer_orders(warehouse: Warehouse) -> DataFrame:
    """Read orders with a non-null order ID, customer ID and order date."""
    return warehouse.read("silver_orders").dropna(
        subset=["order_id", "customer_id", "order_date"]
    )


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute days since the last order, order count and total spend for each customer."""
    return orders.groupBy("customer_id").agg(
        datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
        count("*").alias("order_count"),
        sum_money("total_amount").alias("spend"),
    )


def order_purchase_flags(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Flag each order as a customer's first purchase or a repeat purchase."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    return add_purchase_flags(warehouse.reusable("silver_orders", *PURCHASE_COLUMNS))


def customer_rfm_quartiles(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = LATEST_RUN.day,
) -> DataFrame:
    """Assign each buyer recency, frequency and monetary quartile scores from 1 (worst) to 4."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    rfm = compute_rfm_metrics(read_customer_orders(warehouse), as_of)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("spend"),
    }
    # Unpivot the three metrics into groups so a single distributed sort ranks them all.
    unpivoted = rfm.unpivot(
        rfm.columns,
        [metric.cast(MONEY_TOTAL_TYPE).alias(name) for name, metric in metrics.items()],
        "score",
        "merit",
    )
    scores = (
        with_position(unpivoted, ["merit", "customer_id"], ["score"])
        .groupBy(*rfm.columns)
        .agg(
            *(
                F.max(when(col("score") == name, tile(4))).alias(name)
                for name in metrics
            )
        )
    )
    customer_attributes = warehouse.read("silver_customers").select(
        "customer_id", "customer_segment", "loyalty_tier"
    )
    return customer_attributes.join(scores, "customer_id", "right")


def customer_cohort_retention(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by month of first purchase."""
    month = col("month")
    cohort = col("cohort_month")
    cohort_activity = (
        read_customer_orders(Warehouse(spark, source_dir, target_dir))
        .groupBy("customer_id", start_of_month("order_date").alias("month"))
        .agg(sum_money("total_amount").alias("sales"))
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            cohort, months_between(month, cohort).cast("int").alias("months_since")
        )
        .agg(
            count("*").alias("active_customers"),
            sum_money("sales").alias("sales_amount"),
        )
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        cohort,
        "months_since",
        "cohort_size",
        "active_customers",
        percentage(col("active_customers"), col("cohort_size")).alias(
            "retention_percentage"
        ),
        "sales_amount",
    )


def orders_customer_as_of(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[Run] = SCHEDULED_RUNS,
) -> DataFrame:
    """Enrich each order with its customer's loyalty tier and state as of the order time.

    If the warehouse has no customer history yet, it is first built by replaying ``runs``.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    if not warehouse.table("snapshot_customers").exists():
        replay_runs(
            spark, source_dir, warehouse.target_dir, runs, ["snapshot_customers"]
        )
    version = struct(
        "opened_at",
        "valid_from",
        "valid_to",
        upper_case(payload_text("loyalty_tier", "document")).alias("loyalty_tier"),
        upper_case(payload_text("address.state", "document")).alias("state"),
    )
    # Each run adds at most one version per customer, so the number of runs bounds the list size.
    versions = (
        with_document(warehouse.read("snapshot_customers"), "payload")
        .groupBy(col("entity_id").alias("customer_id"))
        .agg(collect_list(version).alias("versions"))
    )
    placed_at = col("order_datetime")
    valid_versions = F.filter(
        "versions",
        lambda v: (v.valid_from <= placed_at)
        & (v.valid_to.isNull() | (v.valid_to > placed_at)),
    )
    columns = ["order_id", "customer_id", "order_datetime"]
    orders = (
        warehouse.read("silver_orders").select(*columns).dropna(subset=["order_id"])
    )
    return (
        lookup(orders, versions, ["customer_id"])
        .withColumn("then", array_max(valid_versions))
        .select(*columns, "then.valid_from", "then.loyalty_tier", "then.state")
    )


def customer_identity_clusters(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    max_customers: int = 20,
) -> DataFrame:
    """Cluster customer IDs that are transitively linked by a shared email or phone number.

    Contacts shared by more than ``max_customers`` customers are ignored as placeholder values.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)
    customers = warehouse.reusable(
        "silver_customers", "customer_id", "email", "phone"
    ).dropna(subset=["customer_id"])
    contacts = customers.unpivot(
        "customer_id", ["email", "phone"], "kind", "contact"
    ).dropna()
    # Link each customer to the contact's lowest customer ID to avoid generating all pairwise edges.
    shared = (
        contacts.groupBy("kind", "contact")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .filter(col("holders").between(2, max_customers))
    )
    edges = lookup(contacts, shared, ["kind", "contact"], "inner").select(
        "customer_id", "first_holder"
    )
    clusters = connected_components(edges).toDF("customer_id", "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return customers.join(
        lookup(clusters, sizes, ["cluster_id"]), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
