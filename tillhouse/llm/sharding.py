"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential variate from a hash of the row's key and its own
name, divided by its weight. The child with the smallest draw is selected (the straw buckets of
Weil et al., "CRUSH", 2006), so selection probability is proportional to weight. Draws are
independent of siblings, so rows move only into or out of subtrees whose weight changed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.columns import unique_column_name
from tillhouse.session import shuffle_parallelism

_RUNS_PER_TASK = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree.

    Capacity added to a region by a later ``expansion`` is hashed as a separate subtree. Rows that
    move to that subtree therefore go only to the new shards, not to the region's existing ones.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0

    @property
    def path(self) -> tuple[tuple[str, int], str, int]:
        return (self.region, self.expansion), self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of regions, racks and shards. A node's weight is the sum of its child weights.

    ``rack_weights`` pins the weight of a (region, rack) in the initial topology (expansion 0), so
    that changing its shards moves rows only within that rack.
    """

    shards: tuple[Shard, ...]
    rack_weights: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.shards or len({shard.number for shard in self.shards}) < len(
            self.shards
        ):
            raise ValueError("A tree needs shards, each with a number of its own.")
        if (
            min([shard.weight for shard in self.shards] + [*self.rack_weights.values()])
            <= 0
        ):
            raise ValueError("Weights must be positive. Leave a shard out to drain it.")

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0."""
        locations = [
            (f"region-{region}", f"rack-{rack}")
            for region in range(regions)
            for rack in range(racks_per_region)
            for _ in range(shards_per_rack)
        ]
        return cls(
            tuple(Shard(number, *location) for number, location in enumerate(locations))
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a copy with one shard added to the rack with the fewest shards.

        Only the rows assigned to the new shard move.
        """
        rack_sizes = Counter((shard.region, shard.rack) for shard in self.shards)
        number = max(shard.number for shard in self.shards) + 1
        expansion = max(shard.expansion for shard in self.shards) + 1
        new_shard = Shard(
            number, *min(rack_sizes, key=rack_sizes.get), weight, expansion
        )
        return replace(self, shards=(*self.shards, new_shard))

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are hashed as strings, and null is a valid key."""
        key_hash = xxhash64(key.cast("string"))
        node, parents = lit(0), [()]
        for level in self._levels():
            children = {parent: [] for parent in parents}
            for index, (path, weight) in enumerate(level.items()):
                children[path[:-1]].append(
                    struct(
                        lit(index).alias("node"),
                        xxhash64(lit(repr(path))).alias("name"),
                        lit(float(weight)).alias("weight"),
                    )
                )
            candidates = array(*(array(*siblings) for siblings in children.values()))[
                node
            ]
            node = array_min(
                transform(candidates, lambda child: _weighted_draw(key_hash, child))
            )["node"]
            parents = list(level)
        return lit([shard.number for shard in self.shards])[node]

    def _levels(self) -> list[Mapping[tuple, float]]:
        """Return the region, rack and shard weights, each keyed by path from the root."""
        regions, racks = Counter(), Counter()
        for shard in self.shards:
            racks[shard.path[:2]] += shard.weight
        for path in racks:
            (region, expansion), rack = path
            if expansion == 0:
                racks[path] = self.rack_weights.get((region, rack), racks[path])
            regions[path[:1]] += racks[path]
        return [regions, racks, {shard.path: shard.weight for shard in self.shards}]


def assign_shards(
    rows: DataFrame, tree: ShardTree, key: str = "doc_id", row_id: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, giving a reproducible pseudorandom order. Rows with
    equal keys, including null, get the same shard and different slots. For a skewed key, such as a
    site, pass columns that identify each row as ``row_id`` to spread the rows across tasks.
    Empty input gives empty output, and existing ``shard`` and ``slot`` columns are overwritten.

    To avoid numbering a whole shard in one task, its rows are bucketed by hash prefix, and each
    bucket is offset by the row count of the preceding buckets. The number of buckets does not
    affect the slots.
    """
    bucket_col = unique_column_name(rows, "run")
    offset_col = unique_column_name(rows, "first_slot")
    buckets_per_shard = (
        _RUNS_PER_TASK * shuffle_parallelism(rows.sparkSession) / len(tree.shards)
    )
    prefix_bits = max(1, math.ceil(math.log2(buckets_per_shard)))
    sort_hash = xxhash64(lit("slot"), key, *row_id)
    bucketed_rows = rows.withColumn(
        bucket_col,
        struct(
            tree.shard_of(col(key)).alias("shard"),
            shiftright(sort_hash, 64 - prefix_bits).alias("prefix"),
        ),
    )
    preceding_buckets = (
        Window.partitionBy(col(bucket_col)["shard"])
        .orderBy(col(bucket_col)["prefix"])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: one row per bucket, bounded by shard and task counts, not data volume.
    offsets = (
        bucketed_rows.groupBy(bucket_col)
        .count()
        .select(
            bucket_col,
            coalesce(F.sum("count").over(preceding_buckets), lit(0)).alias(offset_col),
        )
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy(bucket_col).orderBy(sort_hash, key, *row_id)
        )
        - 1
    )
    return (
        bucketed_rows.join(broadcast(offsets), bucket_col, "left")
        .withColumns(
            {
                "shard": col(bucket_col)["shard"],
                "slot": col(offset_col) + index_in_bucket,
            }
        )
        .drop(bucket_col, offset_col)
    )


def _weighted_draw(key_hash: Column, child: Column) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(key_hash, child["name"]), 12) + 0.5
    ) / 2.0**52
    return struct(
        (-log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node")
    )
