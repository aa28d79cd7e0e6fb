"""A keyed merge-on-read table, for updates that are small relative to the table.

Changes are appended as deltas and merged at read time, so write cost scales with the size of the
change. Files are sorted and indexed by key, which enables data skipping on lookups. Deltas are
compacted periodically, and merged into the base layer once they grow large enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest_per_key
from tillhouse.session import shuffle_parallelism
from tillhouse.storage.merge import find_fragmented_partitions
from tillhouse.storage.tables import Commit, Table

_SETTLED, _RECENT = "settled", "recent"
_VERSION, _PRESENT = "_version", "_present"

# Use point lookups for up to this many keys, and range filters above that.
_MAX_POINTS = 250
_MAX_RANGES = 64
# Parquet checks an IN list against each page only if the list has at most this many values.
_POINTS_PER_LIST = 10


class KeyedTable:
    """A table with one row per combination of ``keys``, compared with null-safe equality."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.path = path
        self._keys = list(keys)
        self._settled, self._recent = (
            Table(spark, path, layer, index_by=keys) for layer in (_SETTLED, _RECENT)
        )

    def last_commit(self) -> Commit:
        return self._recent.last_commit()

    def read(self) -> DataFrame:
        """Return the current rows. The base layer is not shuffled while the deltas are small."""
        commit = self.last_commit()
        df = self._settled.read([_SETTLED], commit)
        if _RECENT in commit.folders:
            deltas = self._recent.read([_RECENT], commit)
            unchanged = lookup(
                df, deltas.select(*self._keys), self._keys, "left_anti", True
            )
            df = unchanged.unionByName(self._latest(deltas).filter(_PRESENT))
        return df.drop(_VERSION, _PRESENT)

    def find(self, lookup_keys: DataFrame, schema: StructType) -> DataFrame:
        """Return the current rows matching ``lookup_keys``, whose columns must be a key prefix.

        ``lookup_keys`` is evaluated several times. If the table doesn't exist yet, returns an empty
        DataFrame with ``schema``.
        """
        if not self._recent.exists():
            return self._recent.read_or_empty(schema)
        predicates = [
            _build_pushdown_filter(lookup_keys, name) for name in lookup_keys.columns
        ]
        candidates = self._recent.read().filter(reduce(and_, predicates))
        matched = lookup(
            candidates,
            lookup_keys.distinct(),
            lookup_keys.columns,
            "left_semi",
            match_nulls=True,
        )
        return self._latest(matched).filter(_PRESENT).drop(_VERSION, _PRESENT)

    def put(
        self, upserts: DataFrame, deletes: DataFrame | None = None, **metadata: object
    ) -> None:
        """Delete the keys in ``deletes`` and write ``upserts`` (one row per key) in one commit."""
        if find_fragmented_partitions(self._recent):
            self._compact()
        version = self.last_commit().version + 1

        def with_change_columns(df: DataFrame, is_present: bool) -> DataFrame:
            return df.withColumns({_PRESENT: lit(is_present), _VERSION: lit(version)})

        changes = with_change_columns(upserts, True)
        if deletes is not None and version > 1:
            changes = changes.unionByName(with_change_columns(deletes, False))
        (self._recent if version > 1 else self._settled).append(changes, **metadata)

    def _compact(self) -> None:
        """Compact the deltas, rewriting the base layer only once they reach half its row count."""
        deltas = self._recent.read([_RECENT])
        if 2 * deltas.count() < self._settled.read([_SETTLED]).count():
            self._recent.replace_partitions(
                self._in_order(self._latest(deltas)), [_RECENT]
            )
        else:
            current = self._latest(self._settled.read()).filter(_PRESENT)
            self._settled.replace(self._in_order(current))

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, [_VERSION, _PRESENT])

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self._keys)


def _build_pushdown_filter(lookup_keys: DataFrame, column_name: str) -> Column:
    """Build a bounded-size Parquet pushdown predicate that covers every lookup value."""
    key = col(column_name)
    values = lookup_keys.select(column_name).distinct()
    points = [value for (value,) in values.limit(_MAX_POINTS + 1).collect()]
    if len(points) <= _MAX_POINTS:
        non_null_values = [value for value in points if value is not None]
        offsets = range(0, len(non_null_values), _POINTS_PER_LIST)
        in_filters = [
            key.isin(non_null_values[offset : offset + _POINTS_PER_LIST])
            for offset in offsets
        ]
        return reduce(or_, in_filters, key.isNull() if None in points else lit(False))
    partitioned = values.repartitionByRange(
        min(_MAX_RANGES, shuffle_parallelism(lookup_keys.sparkSession)), key
    )
    bounds = (
        partitioned.groupBy(spark_partition_id()).agg(F.min(key), F.max(key)).collect()
    )
    return reduce(
        or_, [key.between(low, high) for _, low, high in bounds], key.isNull()
    )
