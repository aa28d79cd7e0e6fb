from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.support import frame, rows, settings
from tillhouse.llm.queries import document_shards
from tillhouse.llm.sharding import Shard, ShardTree, assign_shards

NUM_KEYS = 24_000
TREE = ShardTree.regular(2, 3, 4)


def get_shard_assignments(spark, *trees: ShardTree) -> list[tuple]:
    shard_cols = [
        tree.shard_of(col("id")).alias(f"tree_{i}") for i, tree in enumerate(trees)
    ]
    return rows(spark.range(NUM_KEYS).select(*shard_cols))


def assert_share(count: int, share: float) -> None:
    assert abs(count - NUM_KEYS * share) < 4.5 * math.sqrt(NUM_KEYS * share)


def reweight_shard(tree: ShardTree, number: int, weight: float) -> ShardTree:
    shards = [
        replace(shard, weight=weight) if shard.number == number else shard
        for shard in tree.shards
    ]
    return replace(tree, shards=tuple(shards))


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_specs = [
        ("east", "a", 1),
        ("east", "a", 3),
        ("east", "b", 0.5),
        ("west", "a", 5.5),
    ]
    tree = ShardTree(tuple(Shard(10 * i, *spec) for i, spec in enumerate(shard_specs)))
    counts = Counter(shard for (shard,) in get_shard_assignments(spark, tree))
    for shard in tree.shards:
        assert_share(counts[shard.number], shard.weight / 10)


def test_adding_shard_reassigns_only_its_share_of_keys(spark):
    assignments = get_shard_assignments(spark, TREE, TREE.grown(), TREE.grown().grown())
    for step, new_shard in enumerate([24, 25]):
        destinations = [
            row[step + 1] for row in assignments if row[step] != row[step + 1]
        ]
        assert set(destinations) == {new_shard}
        assert_share(len(destinations), 1 / (new_shard + 1))


def test_rows_move_only_to_subtree_with_increased_weight(spark):
    moves = {
        move
        for move in get_shard_assignments(spark, TREE, reweight_shard(TREE, 5, 3))
        if len(set(move)) > 1
    }
    assert all(after < 12 for _, after in moves)
    assert all(4 <= after < 8 for before, after in moves if before < 12)
    assert all(after == 5 for before, after in moves if 4 <= before < 8)


def test_pinned_rack_weight_limits_rebalancing_to_that_rack(spark):
    pinned = replace(TREE, rack_weights={("region-0", "rack-1"): 4})
    drained = replace(
        pinned, shards=tuple(shard for shard in TREE.shards if shard.number != 5)
    )
    moves = {
        move
        for move in get_shard_assignments(spark, pinned, drained)
        if len(set(move)) > 1
    }
    assert moves == {(5, 4), (5, 6), (5, 7)}


def test_slots_are_contiguous_for_null_and_hot_keys_regardless_of_partitioning(spark):
    sites = [
        None if n % 10 == 0 else "hot" if n % 3 == 0 else f"site{n % 90}"
        for n in range(900)
    ]
    pages = frame(spark, list(enumerate(sites)), "page long, site string")
    results = []
    for num_partitions in ("1", "37"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            sharded_df = assign_shards(
                pages.repartition(int(num_partitions)), TREE, "site", ["page"]
            )
            results.append(rows(sharded_df, "shard", "slot", "site", "page"))
    assert results[0] == results[1]
    slots_by_shard = defaultdict(list)
    for shard, slot, _, _ in results[0]:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert len({(site, shard) for shard, _, site, _ in results[0]}) == len(set(sites))


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "r", "a", 0),), (Shard(0, "r", "a"),) * 2]
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_each_generated_document_is_assigned_exactly_once(
    spark, tables, generated_texts
):
    result = document_shards(spark, tables).toArrow()
    encoded = {doc_id: text.encode() for doc_id, text in generated_texts.items()}
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded.items()
    )
    assert rows(result, "doc_id", "size", "text_crc32") == expected
    assert len(set(rows(result, "shard", "slot"))) == len(expected)
    assert all(
        grown_shard in (shard, 24)
        for shard, grown_shard in rows(result, "shard", "grown_shard")
    )
