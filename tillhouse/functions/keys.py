"""Dimension keys, fact keys and grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayofmonth,
    lit,
    md5,
    month,
    xxhash64,
    year,
)

# Sentinel for nulls in a surrogate key. Changing it would invalidate keys that are already stored.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Return the MD5 hex digest of the columns joined by ``-``; deterministic and never null."""
    key_parts = [coalesce(col.cast("string"), lit(NULL_KEY_PART)) for col in cols]
    return md5(concat_ws("-", *key_parts))


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a ``YYYYMMDD`` integer."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def prepend_key_hash(*keys: Column | str) -> list[Column | str]:
    """Prepend a hash to the grouping keys to speed up sorting without changing the groups.

    Spark sorts on an eight-byte prefix of the first key and reads full rows only to break ties.
    IDs and file names share common prefixes, whereas their hashes differ in the leading bytes.
    """
    return [xxhash64(*keys).alias("_key_hash"), *keys]
