"""Group near-duplicate documents by SimHash (Charikar, 2002).

Each text is hashed to a 64-bit fingerprint in a single pass. Fingerprints are deduplicated before
the similarity search in ``hamming``, and the groups are the connected components of its edges.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct

from tillhouse.llm.columns import row_key, text_or_empty, unique_column_name
from tillhouse.llm.hamming import BITS, bit_matrix, find_near_duplicate_edges
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import materialize_for_join

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a long: the strict bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_or_empty(text_column).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id reachable through fingerprints within Hamming distance
    ``max_distance``. It is null only if every id in the group is null. Null and blank texts are
    matched like any others, and duplicate rows are preserved. Texts are not truncated, other
    columns are ignored, and empty input gives empty output.
    """
    members = _assign_duplicate_groups(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return members.select(
        col("row.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one unchanged copy of the row with the smallest id in each group."""
    members = _assign_duplicate_groups(
        docs, id_column, text_column, shingle_words, max_distance
    )
    key = row_key(id_column, text_column)
    key_col = unique_column_name(docs, "row")
    duplicate_keys = materialize(
        members.filter("has_company")
        .groupBy("row", (col("row") == col("keeper")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )

    def filter_docs(keys_df: DataFrame, how: str) -> DataFrame:
        join_keys = materialize_for_join(keys_df.select(col("row").alias(key_col)))
        return docs.join(join_keys, key == col(key_col), how)

    unique_df = filter_docs(duplicate_keys, "left_anti")
    canonical_keys = duplicate_keys.filter("stays")
    if canonical_keys.isEmpty():
        return unique_df
    deduped_df = (
        filter_docs(canonical_keys, "left_semi")
        .withColumn(key_col, key)
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_df.union(deduped_df)


def _assign_duplicate_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each ``row`` key with its ``fingerprint`` and its group's canonical row, ``keeper``.

    ``has_company`` is true if the group has more than one row.
    """
    hashed = materialize(
        docs.select(
            row_key(id_column, text_column).alias("row"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    edges = find_near_duplicate_edges(
        materialize(hashed.select("fingerprint").distinct()), max_distance
    )
    components = materialize_for_join(
        connected_components(edges).toDF("fingerprint", "group")
    )
    labelled = hashed.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    nulls_last_key = struct(col("row.id").isNull().alias("is_nameless"), "row")
    canonical_rows = (
        labelled.groupBy("group")
        .agg(F.min(nulls_last_key)["row"].alias("keeper"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return labelled.join(materialize_for_join(canonical_rows), "group", "left").select(
        "row",
        "fingerprint",
        coalesce("keeper", "row").alias("keeper"),
        col("size").isNotNull().alias("has_company"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bit_counts += bit_matrix(hashes[start : start + _SHINGLES_PER_STEP]).sum(
            0, np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view(np.int64)[0]
    )
