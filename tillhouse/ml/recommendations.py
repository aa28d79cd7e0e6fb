"""Recommend products to each customer.

The purchase matrix is factorised with ALS, using one dimension per product regardless of catalogue
size. Customers are clustered by their latent factors and recommended their cluster's most popular
products that they have not yet bought. Scoring every customer-product pair, or self-joining a heavy
buyer's purchases, would be quadratic. This approach is linear and still exact for its scores: for a
customer who bought n products, the top five are within the first n + 5 of the cluster's ranking.

Every table here grows with the number of customers or products, and is many times larger in memory
than on disk. All joins therefore use a shuffle instead of a broadcast through the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
)

from tillhouse.analytics.sales import read_sold_items
from tillhouse.functions.arithmetic import zero_if_null
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_position
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import shuffle_parallelism

_POSITIONS_PER_BLOCK = 1000


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cut_off: date = date(2024, 9, 1),
) -> DataFrame:
    """Recommend five unpurchased products to each customer who bought before ``cut_off``."""
    items = read_sold_items(Warehouse(spark, source_dir, target_dir))
    return recommend(items.filter(col("order_date") < cut_off))


def recommend(
    purchases: DataFrame, top_k: int = 5, num_clusters: int = 32, num_factors: int = 16
) -> DataFrame:
    """Rank each customer's ``top_k`` recommendations from ``customer_id``, ``product_id`` rows.

    The score is the product's buyer count in the customer's cluster, plus a fraction that grows
    with its overall buyer count. Best sellers are thus the fallback if a cluster has few products.
    """
    interactions = materialize(
        purchases.select("customer_id", "product_id").dropna().distinct()
    )
    customers = _cluster_customers(interactions, num_clusters, num_factors)
    clustered_interactions = lookup(
        interactions, customers.hint("merge"), ["customer_id"]
    )
    ranking = _rank_products(clustered_interactions, num_clusters).hint("merge")
    rank_window = Window.partitionBy("customer_id").orderBy("position")
    return (
        lookup(
            _candidate_positions(customers, top_k),
            ranking,
            ["taste", "position"],
            "inner",
        )
        .join(interactions.hint("merge"), ["customer_id", "product_id"], "left_anti")
        .withColumn("offer_rank", row_number().over(rank_window))
        .filter(col("offer_rank") <= top_k)
        .select("customer_id", "offer_rank", "product_id", "score")
    )


def _cluster_customers(
    interactions: DataFrame, num_clusters: int, num_factors: int
) -> DataFrame:
    def build_index(key: str, index_col: str) -> DataFrame:
        counts = with_position(interactions.groupBy(key).count(), [key])
        return materialize(
            counts.select(key, "count", col("position").cast("int").alias(index_col))
        )

    customers = build_index("customer_id", "id").withColumnRenamed(
        "count", "products_owned"
    )
    if customers.isEmpty():
        return customers.withColumn("taste", lit(0))
    products = build_index("product_id", "item")
    with_customer_index = lookup(interactions, customers.hint("merge"), ["customer_id"])
    indexed = lookup(with_customer_index, products.hint("merge"), ["product_id"])
    ratings = materialize(indexed.select("id", "item"))
    als = ALS(
        rank=num_factors, maxIter=5, implicitPrefs=True, alpha=10, userCol="id", seed=1
    )
    als.setNumBlocks(shuffle_parallelism(interactions.sparkSession))
    user_factors = als.fit(ratings.withColumn("rating", lit(1))).userFactors
    vectors = user_factors.select("id", array_to_vector("features").alias("factors"))
    normalizer = Normalizer(inputCol="factors", outputCol="features")
    unit_vectors = materialize(normalizer.transform(vectors))
    # The block solver fails when there are fewer customers than clusters.
    kmeans = KMeans(
        k=num_clusters, maxIter=10, seed=1, predictionCol="taste", solver="row"
    )
    kmeans_model = kmeans.fit(unit_vectors)
    clustered = customers.join(kmeans_model.transform(unit_vectors).hint("merge"), "id")
    return materialize(clustered.select("customer_id", "products_owned", "taste"))


def _candidate_positions(customers: DataFrame, top_k: int) -> DataFrame:
    """Return candidate ranks per customer, splitting heavy buyers across tasks to avoid skew."""
    block_start = col("first")
    max_position = col("products_owned") + top_k
    block_starts = sequence(lit(1), max_position, lit(_POSITIONS_PER_BLOCK))
    block = sequence(
        block_start, least(block_start + _POSITIONS_PER_BLOCK - 1, max_position)
    )
    return (
        customers.withColumn("first", explode(block_starts))
        .repartition(
            shuffle_parallelism(customers.sparkSession), "customer_id", "first"
        )
        .select("customer_id", "taste", explode(block).alias("position"))
    )


def _rank_products(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Score and rank every product within each customer cluster (``taste``)."""
    all_buyers = col("all_buyers")
    score = zero_if_null(try_element_at("by_taste", "taste")) + all_buyers / (
        all_buyers + 1
    )
    scored = (
        interactions.groupBy("product_id", "taste")
        .agg(count("*").alias("buyers"))
        .groupBy("product_id")
        .agg(
            map_from_entries(collect_list(struct("taste", "buyers"))).alias("by_taste"),
            F.sum("buyers").alias("all_buyers"),
        )
        .withColumn("taste", explode(lit(list(range(num_clusters)))))
        .select("taste", "product_id", score.alias("score"))
    )
    return with_position(scored, [desc("score"), "product_id"], ["taste"])
