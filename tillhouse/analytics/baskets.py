"""Market basket analysis: find products that are frequently bought together.

Itemsets are mined level by level, as in Apriori (Agrawal and Srikant, 1994): only frequent
products are paired, and a triple is counted only if all three of its pairs are frequent. FP-growth
is unsuitable because it cannot stop at triples, and twenty similar bulk orders have exponentially
many frequent subsets. Products are encoded as integers, and candidate triples are filtered by
joining against the frequent pairs.

A long basket would still generate a very large number of pairs, nearly all infrequent. A product
is therefore pruned from long baskets unless it meets the minimum support in those baskets alone.
Any frequent itemset containing a pruned product also occurs in a short basket, so it still becomes
a candidate. The few baskets the product was pruned from are then checked for that candidate, which
keeps the counts exact for baskets of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    product,
    sort_array,
)

from tillhouse.analytics.sales import read_sold_items
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup, materialize_for_join
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import shuffle_parallelism


def frequent_product_sets(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    least_baskets: int = 20,
) -> DataFrame:
    """Return product pairs and triples that are frequently sold together, with their lift."""
    items = read_sold_items(Warehouse(spark, source_dir, target_dir))
    return mine_frequent_itemsets(items, least_baskets)


def mine_frequent_itemsets(
    items: DataFrame, least_baskets: int, long_basket: int = 64
) -> DataFrame:
    """Return the frequent itemsets of two or three ``product_id`` values.

    ``least_baskets`` is the minimum support, counted in distinct ``order_id`` values.
    ``long_basket`` is the size above which a basket is pruned. It affects only performance.
    """
    # An order has no more items than its longest record, so basket size is bounded by one document.
    baskets = materialize(
        items.dropna(subset=["order_id", "product_id"])
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("products"))
    )
    basket_items = baskets.select(
        "order_id",
        (array_size("products") > long_basket).alias("is_long"),
        explode("products").alias("product_id"),
    )
    frequent_products = materialize(
        basket_items.groupBy("product_id")
        .agg(count("*").alias("support"), count_if("is_long").alias("long_support"))
        .filter(col("support") >= least_baskets)
        .withColumn("code", monotonically_increasing_id())
    )
    frequent_items = lookup(basket_items, frequent_products, ["product_id"], "inner")
    is_infrequent_in_long_baskets = col("long_support").between(1, least_baskets - 1)
    is_pruned = col("is_long") & is_infrequent_in_long_baskets
    has_pruned_items, has_remaining_long_baskets = frequent_products.agg(
        bool_or(is_infrequent_in_long_baskets),
        bool_or(col("long_support") >= least_baskets),
    ).first()

    def get_frequent_itemsets(occurrences: DataFrame, *item_cols: str) -> DataFrame:
        totals = occurrences.groupBy(*item_cols).agg(
            F.sum("basket_count").alias("basket_count")
        )
        counts = totals.select(array(*item_cols).alias("members"), "basket_count")
        if has_pruned_items:
            long_basket_items = frequent_items.filter("is_long").withColumn(
                "taken_out", is_pruned
            )
            counts = _add_long_basket_counts(
                materialize(counts), long_basket_items, least_baskets
            )
        return counts.filter(col("basket_count") >= least_baskets)

    def generate_pairs(
        item_lists: DataFrame, first_col: str, second_col: str
    ) -> DataFrame:
        exploded = _explode_next_item(item_lists, first_col)
        if has_remaining_long_baskets:
            exploded = _repartition_long_baskets(exploded, long_basket)
        return exploded.withColumn(second_col, explode("rest")).drop("rest")

    def filter_frequent_pairs(occurrences: DataFrame, *join_keys: str) -> DataFrame:
        pair_keys = frequent_pairs.select(
            *(col("members")[i].alias(name) for i, name in enumerate(join_keys))
        )
        return occurrences.join(pair_keys, list(join_keys), "left_semi")

    candidate_pairs = generate_pairs(
        materialize(_deduplicate_baskets(frequent_items.filter(~is_pruned))), "a", "b"
    )
    frequent_pairs = materialize_for_join(
        get_frequent_itemsets(candidate_pairs, "a", "b")
    )
    # For each product in a basket, collect the later products that form a frequent pair with it.
    # Each list is bounded by the basket size.
    extensions = (
        filter_frequent_pairs(candidate_pairs, "a", "b")
        .groupBy("basket", "basket_count", "a")
        .agg(sort_array(collect_list("b")).alias("rest"))
    )
    candidate_triples = filter_frequent_pairs(
        generate_pairs(extensions, "b", "c"), "b", "c"
    )
    frequent_triples = get_frequent_itemsets(candidate_triples, "a", "b", "c")
    return _with_lift(
        frequent_pairs.unionByName(frequent_triples), frequent_products, baskets
    )


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Return each distinct multi-item basket with its count and its sorted codes in ``rest``."""
    return (
        basket_items.groupBy("order_id")
        .agg(sort_array(collect_list("code")).alias("rest"))
        .filter(array_size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("basket_count"))
        .withColumn("basket", monotonically_increasing_id())
    )


def _repartition_long_baskets(item_lists: DataFrame, long_basket: int) -> DataFrame:
    """Repartition rows with a long ``rest`` array to avoid skew on one basket or product."""
    is_long = array_size("rest") > long_basket
    partition_cols = item_lists.drop("rest").columns
    repartitioned = item_lists.filter(is_long).repartition(
        shuffle_parallelism(item_lists.sparkSession), *partition_cols
    )
    return item_lists.filter(~is_long).unionByName(repartitioned)


def _explode_next_item(item_lists: DataFrame, item_col: str) -> DataFrame:
    """Explode ``rest`` into ``item_col``, keeping only the subsequent items in ``rest``."""
    exploded = item_lists.select("*", posexplode("rest").alias("index", item_col))
    suffix = F.slice("rest", col("index") + 2, array_size("rest"))
    return exploded.withColumn("rest", suffix).drop("index")


def _count_itemsets(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("members").agg(
        F.sum("basket_count").alias("basket_count")
    )


def _add_long_basket_counts(
    counts: DataFrame, long_basket_items: DataFrame, least_baskets: int
) -> DataFrame:
    """Add support from long baskets that contain an itemset but had one of its items pruned."""
    pruned_orders = (
        long_basket_items.filter("taken_out")
        .groupBy("code")
        .agg(collect_list("order_id").alias("orders"))
    )
    candidates = (
        lookup(_explode_members(counts), pruned_orders, ["code"], "inner")
        .groupBy("members", "basket_count")
        .agg(array_distinct(flatten(collect_list("orders"))).alias("orders"))
        .filter(col("basket_count") + array_size("orders") >= least_baskets)
        .select("members", explode("orders").alias("order_id"))
    )
    matches = (
        lookup(
            _explode_members(candidates),
            long_basket_items,
            ["order_id", "code"],
            "left_semi",
        )
        .groupBy("members", "order_id")
        .count()
        .filter(col("count") == array_size("members"))
        .select("members", lit(1).alias("basket_count"))
    )
    return _count_itemsets(counts.unionByName(matches))


def _with_lift(
    itemsets: DataFrame, products: DataFrame, baskets: DataFrame
) -> DataFrame:
    total_baskets = baskets.agg(count("*")).scalar()
    ids = col("ids")
    lift = (
        col("basket_count")
        * F.pow(total_baskets, array_size(ids) - 1)
        / col("supports")
    )
    return (
        lookup(_explode_members(itemsets), products, ["code"])
        .groupBy("members", "basket_count")
        .agg(
            product("support").alias("supports"),
            sort_array(collect_list("product_id")).alias("ids"),
        )
        .select(
            *(get(ids, index).alias(f"product_{index + 1}") for index in range(3)),
            "basket_count",
            lift.alias("lift"),
        )
    )


def _explode_members(itemsets: DataFrame) -> DataFrame:
    return itemsets.withColumn("code", explode("members"))
