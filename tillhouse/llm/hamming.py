"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold >= -1, such that the thresholds sum to
max_distance - m + 1. Any two fingerprints within max_distance then differ by no more than the
threshold in at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
This holds for any such allocation, so each fingerprint can use its own lowest-cost thresholds:

1. Group correlated bits into the same partition, concentrating skew where it can be avoided.
2. Estimate the candidate count for each threshold from histograms of all fingerprints.
3. Allocate each fingerprint's thresholds with dynamic programming.
4. Probe every bucket within those thresholds and verify candidates on all 64 bits.

The estimates affect only performance and never cause false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
)

from tillhouse.functions.arrays import indices
from tillhouse.operators.joins import lookup, materialize_for_join
from tillhouse.session import shuffle_parallelism

BITS = 64

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 20
# Maximum bits per histogram slice when estimating a partition's candidate count.
_SLICE_BITS = 11
_PROBES_PER_BATCH = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    partitions: int | None = None,
    block_size: int = 128,
) -> DataFrame:
    """Return (``fingerprint``, ``root``) edges that preserve near-duplicate connected components.

    ``fingerprints`` must have a distinct, non-null ``fingerprint`` column. It is scanned several
    times and should be materialized. Buckets are salted into blocks of about ``block_size``
    entries, and their probes are replicated to every block. Each task reduces its verified pairs to
    a spanning forest, which avoids shuffling every pair of a dense cluster.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}.")
    plan = plan_search(fingerprints, max_distance, partitions)
    fingerprint = col("fingerprint")
    num_blocks = coalesce("blocks", lit(1))
    buckets = array(
        *(fingerprint.bitwiseAND(_build_bitmask(group)) for group in plan.groups)
    )
    entries = fingerprints.select(explode(buckets).alias("bucket"), fingerprint)
    skewed_buckets = materialize_for_join(
        entries.groupBy("bucket")
        .agg(ceil(F.count("*") / block_size).cast("int").alias("blocks"))
        .filter(num_blocks > 1)
    )
    index = (
        entries.join(skewed_buckets, "bucket", "left")
        .groupBy("bucket", pmod(F.hash(fingerprint), num_blocks).alias("block"))
        .agg(collect_list(fingerprint).alias("members"))
    )
    probes = (
        fingerprints.repartition(
            shuffle_parallelism(fingerprints.sparkSession), fingerprint
        )
        .mapInArrow(plan.probes, "bucket long, fingerprint long")
        .join(skewed_buckets, "bucket", "left")
        .select("bucket", explode(indices(num_blocks)).alias("block"), fingerprint)
    )
    # Each pair is found from both sides, so emit it only for the larger fingerprint.
    neighbours = F.filter(
        "members",
        lambda x: (x < fingerprint)
        & (bit_count(fingerprint.bitwiseXOR(x)) <= max_distance),
    )
    return (
        lookup(probes, index, ["bucket", "block"], "inner")
        .select(fingerprint, neighbours.alias("neighbours"))
        .filter(F.size("neighbours") > 0)
        .mapInArrow(_build_spanning_forests, "fingerprint long, root long")
    )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions (``groups``) and the statistics used to estimate their candidate counts.

    ``nearby[partition][slice][value, d]`` is the fraction of all ``count`` fingerprints whose slice
    is at Hamming distance exactly d from that value.
    """

    max_distance: int
    count: int
    groups: Sequence[Sequence[int]]
    nearby: Sequence[Sequence[np.ndarray]]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus verification cost, indexed by [partition, threshold + 1, fingerprint]."""
        bits = bit_matrix(fingerprints)
        radii = range(self.max_distance + 1)
        costs = np.zeros((len(self.groups), len(radii) + 1, len(fingerprints)))
        for cost, group, tables in zip(costs, self.groups, self.nearby):
            pmf = [np.full(len(fingerprints), float(radius == 0)) for radius in radii]
            for bit_slice, table in zip(_split_bit_group(group), tables):
                slice_pmf = table[_bits_to_ints(bits, bit_slice)].T
                pmf = [
                    sum(pmf[r - d] * slice_pmf[d] for d in range(r + 1)) for r in radii
                ]
            num_probes = np.array(
                [[float(math.comb(len(group), radius))] for radius in radii]
            )
            cost[1:] = np.cumsum(
                _PROBE_COST * num_probes + self.count * np.array(pmf), axis=0
            )
        return costs

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a probe for every bucket within each fingerprint's thresholds."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            allocation = allocate_thresholds(self.costs(fingerprints))
            for group, thresholds in zip(self.groups, allocation):
                for radius in range(thresholds.max(initial=-1) + 1):
                    yield from _probe_buckets_at_radius(
                        fingerprints[thresholds >= radius], group, radius
                    )


def plan_search(
    fingerprints: DataFrame, max_distance: int, partitions: int | None = None
) -> SearchPlan:
    """Build a search plan in two full scans, collecting only fixed-size aggregates."""

    def compute_gram_matrix(bits: np.ndarray) -> np.ndarray:
        signs = 2.0 * bits - 1
        return (signs.T @ signs).ravel()

    gram_matrix = _sum_bit_statistics(
        fingerprints, compute_gram_matrix, BITS * BITS
    ).reshape(BITS, BITS)
    count = int(gram_matrix[0, 0])
    groups = group_bits(
        gram_matrix / max(count, 1),
        partitions or _choose_partition_count(count, max_distance),
    )
    slices = [bit_slice for group in groups for bit_slice in _split_bit_group(group)]

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        counts = [
            np.bincount(_bits_to_ints(bits, bit_slice), minlength=1 << _SLICE_BITS)
            for bit_slice in slices
        ]
        return np.concatenate(counts)

    histograms = _sum_bit_statistics(
        fingerprints, compute_histograms, len(slices) << _SLICE_BITS
    )
    frequencies = iter(histograms.reshape(len(slices), -1) / max(count, 1))
    distance_tables = [
        [
            _compute_mass_by_distance(next(frequencies), max_distance)
            for _ in _split_bit_group(group)
        ]
        for group in groups
    ]
    return SearchPlan(max_distance, count, groups, distance_tables)


def group_bits(correlation: np.ndarray, partitions: int) -> list[list[int]]:
    """Greedily partition correlated bits into groups of near-equal size.

    Each group starts with the most correlated unassigned bit, then repeatedly adds the bit most
    correlated with its members.
    """
    weights = correlation**2 * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for slots in np.array_split(unassigned, partitions):
        group: list[int] = []
        for _ in slots:
            scores = weights[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds by partition and fingerprint, given ``SearchPlan.costs``.

    A threshold t uses t + 1 units of budget, and the partitions must use max_distance + 1 in total.
    """
    budget = costs.shape[1] - 1
    fingerprint_indices = np.arange(costs.shape[2])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(fingerprint_indices), budget)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, fingerprint_indices])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _choose_partition_count(count: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but keep buckets small in a large corpus.
    """

    def estimate_cost(partitions: int) -> float:
        width = BITS // partitions
        budgets = map(len, np.array_split(range(max_distance + 1), partitions))
        num_probes = sum(
            math.comb(width, radius) for budget in budgets for radius in range(budget)
        )
        return num_probes * (_PROBE_COST + count / 2**width)

    return min(range(1, max(max_distance, 2) + 1), key=estimate_cost)


def _sum_bit_statistics(
    fingerprints: DataFrame,
    compute_stats: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum a vector of bit-level statistics over all fingerprints."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += compute_stats(bit_matrix(batch["fingerprint"].to_numpy()))
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "amount": total[cells]})

    partial_sums = fingerprints.mapInArrow(
        compute_partial_sums, "cell long, amount double"
    )
    total = np.zeros(size)
    for cell, amount in partial_sums.groupBy("cell").sum("amount").collect():
        total[cell] = amount
    return total


def _split_bit_group(group: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(group, math.ceil(len(group) / _SLICE_BITS))


def _bits_to_ints(bits: np.ndarray, bit_slice: np.ndarray) -> np.ndarray:
    return bits[:, bit_slice] @ (1 << np.arange(len(bit_slice)))


def _compute_mass_by_distance(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the histogram mass at each Hamming distance from each value, one bit at a time."""
    table = np.zeros((len(frequencies), max_distance + 1))
    table[:, 0] = frequencies
    for bit in range(_SLICE_BITS):
        table[:, 1:] += table[np.arange(len(frequencies)) ^ (1 << bit), :-1]
    return table


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _probe_buckets_at_radius(
    fingerprints: np.ndarray, group: Sequence[int], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's buckets that differ from each fingerprint in exactly ``radius`` bits."""
    masks = np.array(
        [_build_bitmask(bits) for bits in combinations(group, radius)], np.int64
    )
    for chunk in np.array_split(
        fingerprints, len(fingerprints) * len(masks) // _PROBES_PER_BATCH + 1
    ):
        buckets = (chunk & _build_bitmask(group))[:, None] ^ masks
        yield pa.record_batch(
            {"bucket": buckets.ravel(), "fingerprint": chunk.repeat(len(masks))}
        )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each non-root fingerprint to the minimum of its connected component within the batch."""
    for batch in batches:
        neighbours = batch["neighbours"]
        sources = (
            batch["fingerprint"]
            .to_numpy()
            .repeat(neighbours.value_lengths().to_numpy())
        )
        endpoints = np.concatenate([sources, neighbours.flatten().to_numpy()])
        nodes, edges = np.unique(endpoints, return_inverse=True)
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"fingerprint": nodes[has_parent], "root": nodes[roots][has_parent]}
        )
