"""Deduplicate wide rows with few duplicate keys, without shuffling the unique rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# Maximum number of duplicate key hashes to broadcast. Above this, all rows are merged.
MOST_REPEATED_KEYS = 4_000_000


def merge_duplicates(
    df: DataFrame, keys: Sequence[str], merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of ``merge_fn(df)``, bypassing the merge for unique keys if possible.

    ``merge_fn`` must leave rows with a unique key unchanged. Duplicates are detected from the key
    columns alone. ``df`` is read multiple times.
    """
    key_hash = xxhash64(*keys)
    key_counts_df = df.groupBy(key_hash.alias("_repeated")).count()
    duplicate_keys_df = key_counts_df.filter(col("count") > 1).drop("count")
    num_duplicate_keys = duplicate_keys_df.count()
    if num_duplicate_keys == 0:
        return df
    if num_duplicate_keys > MOST_REPEATED_KEYS:
        return merge_fn(df)
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_keys_df), key_hash == col("_repeated"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(merge_fn(duplicates_df))


def merge_duplicates_for_parsing(
    df: DataFrame, keys: Sequence[str], merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the same rows as :func:`merge_duplicates`, partitioned for expensive per-row work.

    If the scan has fewer partitions than there are cores, all rows are merged, because that
    shuffle also increases parallelism.
    """
    is_underpartitioned = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return merge_fn(df) if is_underpartitioned else merge_duplicates(df, keys, merge_fn)
