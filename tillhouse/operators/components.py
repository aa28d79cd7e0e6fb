"""Connected components of a graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes converges in about
log n iterations. Each step is an aggregation and a lookup join, so a node's neighbours never have
to be collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the minimum node ID in its ``component``.

    ``pairs_df`` is an edge list with two node ID columns. Direction and duplicates are ignored.
    """
    normalized_df = pairs_df.dropna().select(
        greatest(*pairs_df.columns).alias("high"), least(*pairs_df.columns).alias("low")
    )
    edges_df = materialize(normalized_df.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    roots_df = edges_df.select("low").distinct().select("low", "low")
    return edges_df.toDF("node", "component").union(roots_df)


def _min_smaller_neighbour(edges_df: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a neighbour with a smaller ID."""
    return edges_df.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = lookup(edges_df, _min_smaller_neighbour(edges_df, "low"), ["low"])
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    low, min_neighbour = col("low"), col("least")
    new_high = when(low == min_neighbour, col("high")).otherwise(low)
    joined_df = lookup(edges_df, _min_smaller_neighbour(edges_df, "high"), ["high"])
    return joined_df.select(
        new_high.alias("high"), min_neighbour.alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges_df.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(count("*").alias("degree"), bool_or(col("end") == "high").alias("is_leaf"))
        .filter(col("is_leaf") & (col("degree") > 1))
        .isEmpty()
    )
