from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import frame, rows
from tillhouse.llm.hamming import (
    allocate_thresholds,
    find_near_duplicate_edges,
    plan_search,
)
from tillhouse.llm.queries import read_table, simhash_groups
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest()
        for i in shingle_starts
    ]
    hash_array = np.array(hashes, np.uint64)
    bit_counts = [
        np.count_nonzero(hash_array & np.uint64(1 << bit)) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_near_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    unsigned = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    return [
        (i, int(j))
        for i, fp in enumerate(unsigned)
        for j in np.flatnonzero(np.bitwise_count(unsigned[:i] ^ fp) <= max_distance)
    ]


def compute_component_ids(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def make_fingerprint_df(spark, fingerprints: list[int]):
    return frame(spark, [(fp,) for fp in fingerprints], "fingerprint long")


def signed(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "a b c d",
        prose(1, 70_000),
        "same " * 70_000,
    ]
    actual = column(
        documents(spark, texts).withColumn("bits", fingerprint("text")), "bits"
    )
    assert actual == [signed(plain_fingerprint(text)) for text in texts]


@pytest.mark.parametrize(
    ("distance", "partitions", "block_size"),
    [(3, None, 128), (3, 2, 8), (5, 4, 16), (1, 1, 128)],
)
def test_connected_components_match_brute_force(
    spark, distance, partitions, block_size
):
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(150):
        fp = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(fp)
            bits_to_flip = rng.sample(
                range(64), rng.choice([distance, distance, distance + 1])
            )
            fp ^= sum(1 << bit for bit in bits_to_flip)
    fingerprints |= {0xABCDEF << 40 | rng.getrandbits(20) for _ in range(600)}
    ordered = sorted(map(signed, fingerprints))
    node_ids = {fp: i for i, fp in enumerate(ordered)}
    edges = rows(
        find_near_duplicate_edges(
            make_fingerprint_df(spark, ordered), distance, partitions, block_size
        )
    )
    actual = compute_component_ids(
        len(ordered), [(node_ids[src], node_ids[dst]) for src, dst in edges]
    )
    assert actual == compute_component_ids(
        len(ordered), brute_force_near_pairs(ordered, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = list(range(2**11))
    assert (
        find_near_duplicate_edges(make_fingerprint_df(spark, fingerprints)).count()
        < len(brute_force_near_pairs(fingerprints, 3)) / 10
    )


def test_correlated_bits_share_a_partition_that_search_skips(spark):
    rng = random.Random(1)
    correlated_bits = list(range(0, 64, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [rng.getrandbits(64) & ~mask | n % 2 * mask for n in range(4000)]
    fingerprints = list(map(signed, fingerprints))
    plan = plan_search(
        make_fingerprint_df(spark, fingerprints), max_distance=3, partitions=3
    )
    assert sorted(plan.groups[0]) == correlated_bits
    assert sorted(bit for group in plan.groups for bit in group) == list(range(64))
    thresholds = allocate_thresholds(plan.costs(np.array(fingerprints)))
    assert set(map(tuple, thresholds.T.tolist())) == {(-1, 1, 1)}


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((3, 5, 200)).cumsum(axis=1)
    candidates = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            candidates, key=lambda units: costs[range(3), units, i].sum()
        )


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text, null_id_text = (prose(seed, 3000) for seed in (1, 2, 3))
    data = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text.upper()),
        (8, text),
    ]
    data += [(5, other_text), (None, null_id_text), (20, None), (21, " ")]
    docs = frame(spark, data, "doc_id long, text string")
    assert rows(drop_near_duplicates(docs)) == [
        (None, null_id_text),
        (3, f"{text} more"),
        (5, other_text),
        (20, None),
    ]
    assert rows(near_duplicate_groups(docs), "doc_id", "component_id") == [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
        (5, 3),
        (5, 5),
        (8, 3),
        (20, 20),
        (21, 20),
    ]


def test_generated_documents_match_brute_force(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    ids, texts = zip(*rows(read_table(spark, tables, "documents"), "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    roots = compute_component_ids(len(ids), brute_force_near_pairs(fingerprints, 3))
    assert len(set(roots)) < len(set(fingerprints))
    expected = [
        (doc_id, f"{fp:016x}", ids[root])
        for doc_id, fp, root in zip(ids, fingerprints, roots)
    ]
    assert rows(simhash_groups(spark, tables)) == expected
