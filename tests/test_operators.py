"""Tests for generic operators: correctness against brute-force results and handling of key skew."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, ntile, row_number, when, xxhash64

from tests.support import executed_plan, frame, only_distributed_steps, rows, settings
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup, lookup_as_of, materialize_for_join
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ranking import tile, with_position, with_rank

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Lower the thresholds so that a small table behaves like one too large to broadcast.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def scores(spark):
    """Return scores with many ties, in groups of 1 to 7 rows plus a large null group."""
    rng = random.Random(1)
    groups = [None] * 150 + [f"g{size}" for size in range(1, 8) for _ in range(size)]
    data = [
        (group, rng.choice([0, 0, 0, 1, 5, -2]), n) for n, group in enumerate(groups)
    ]
    return frame(spark, data, "team string, score bigint, id int")


@pytest.fixture
def hot_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(0, 90_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_with_position_matches_window_functions(spark, scores, groups):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    expected = scores.select(
        "id",
        row_number().over(window).alias("position"),
        F.sum("score").over(window).alias("running_total"),
        F.sum("score").over(Window.partitionBy(*groups)).alias("group_total"),
        ntile(4).over(window).alias("tile"),
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered = with_position(scores, order_by, groups, accumulate="score")
    assert rows(numbered.withColumn("tile", tile(4)), *expected.columns) == rows(
        expected
    )


def test_plan_check_detects_single_partition_stage_before_write(spark, scores):
    with only_distributed_steps(spark):
        with_position(scores, ["id"]).collect()
    with pytest.raises(AssertionError), only_distributed_steps(spark):
        materialize(
            scores.withColumn("n", row_number().over(Window.orderBy("id")))
        ).collect()


def test_ties_share_rank_across_range_partitions(spark, scores):
    rank = F.rank().over(Window.partitionBy("team").orderBy(desc("score")))
    with settings(spark, NO_COALESCE_CONF):
        ranked = with_rank(scores, "score", "id", ["team"])
    assert rows(ranked, "id", "rank") == rows(scores.select("id", rank))


def test_latest_per_key_orders_nulls_last(spark):
    data = [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, 1, 3), (None, 2, 4)]
    versions = frame(spark, data, "key string, modified int, position int")
    latest = latest_per_key(versions, ["key"], ["modified", "position"])
    assert rows(latest) == [(None, 2, 4), ("a", 1, 2)]


def test_latest_per_key_deduplicates_skewed_key_before_shuffle(hot_key):
    plan = executed_plan(latest_per_key(hot_key, ["key"], ["value"]))
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_uses_skew_join(spark, hot_key, match_nulls):
    min_values = hot_key.groupBy("key").agg(F.min("value").alias("least"))
    joined = lookup(hot_key, min_values, ["key"], match_nulls=match_nulls)
    with settings(spark, CLUSTER_LIKE_CONF):
        assert "skew=true" in executed_plan(
            joined.agg(count_if(joined.value > joined.least))
        )


def test_lookup_uses_skew_join_before_group_by_in_external_session(spark, hot_key):
    with settings(
        spark,
        {**CLUSTER_LIKE_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        joined = lookup(
            hot_key, hot_key.groupBy("key").agg(F.min("value").alias("least")), ["key"]
        )
        assert "skew=true" in executed_plan(joined.groupBy("key").max("value", "least"))


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (1000, "skew=true")]
)
def test_materialize_for_join_broadcasts_only_within_size_limit(
    spark, hot_key, limit, join
):
    min_values = materialize_for_join(
        hot_key.groupBy("key").agg(F.min("value").alias("least")), limit
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert join in executed_plan(
            hot_key.join(min_values, "key").groupBy().max("value", "least")
        )


def test_lookup_matches_null_keys_only_when_enabled(spark):
    keys = frame(spark, [(None,), ("a",)], "key string")
    lookup_df = frame(spark, [(None, 1), ("a", 2)], "key string, value int")
    assert rows(lookup(keys, lookup_df, ["key"])) == [(None, None), ("a", 2)]
    assert rows(lookup(keys, lookup_df, ["key"], match_nulls=True)) == [
        (None, 1),
        ("a", 2),
    ]


def test_lookup_as_of_matches_latest_version_on_or_before_event_date(spark):
    may = [None, *(date(2024, 5, day) for day in range(1, 10))]
    versions = frame(
        spark,
        [("a", may[2], 20), ("a", may[5], 50), ("a", None, 0), (None, may[1], 0)],
        "key string, since date, price int",
    )
    event_rows = [(n, "a", may[n]) for n in (1, 2, 4, 9)] + [
        (10, "a", None),
        (11, None, may[9]),
    ]
    events = frame(spark, event_rows, "n int, key string, day date")
    result = rows(lookup_as_of(events, versions, "key", "day", "since"), "n", "price")
    assert [price for _, price in result] == [None, 20, 20, 50, None, None]


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 164), 64)
    edges = [*zip(chain, chain[1:]), *((250, leaf) for leaf in range(200, 240))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7), (None, 8)]
    expected = [(n, 1) for n in (1, 2, 3)] + [(n, 100) for n in range(100, 164)]
    expected += [(n, 200) for n in (*range(200, 240), 250)]
    assert rows(connected_components(frame(spark, edges, "a int, b int"))) == expected
