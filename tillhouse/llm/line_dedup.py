"""Remove boilerplate lines that appear on many different sites.

Raw line frequency is a poor signal because one large site can repeat its own lines many times, so
distinct sites are counted instead. A HyperLogLog sketch per line hash is built map-side and merged
in the aggregation, so even the most frequent line shuffles only one small sketch per task. Exact
counts are computed only for lines whose estimate is within the error margin of the threshold.

Copied documents also repeat lines across sites, but those lines are content. Exact duplicates
therefore count once, and a line whose site count comes from a single cluster of near-duplicates is
not treated as boilerplate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    left,
    length,
    lit,
    md5,
    posexplode,
    right,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.functions.arrays import bind, indices
from tillhouse.llm.columns import join_findings
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import BROADCAST_BYTES, lookup, materialize_for_join

_WHITESPACE = " \t\r\x0b\x0c"
# Estimates within this many standard errors of the threshold fall back to an exact count.
_STANDARD_ERROR_MARGIN = 6
# Length of the prefix and suffix used to match edited copies of a line.
_AFFIX_LENGTH = 32
# Minimum overlap, so that short texts dominated by a shared banner are not clustered as duplicates.
_MIN_COPIED_CHARS = 200


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    count_column: str = "n_lines_removed",
    sketch_bits: int = 12,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites.

    Identical texts count as one site, taken from the lowest id with a non-null site. Content shared
    by a cluster of near-duplicates is preserved. Among copies with no lines of their own, only the
    text with the lowest id keeps that content, and the others become empty.

    Texts are split on line feeds and lines are trimmed for comparison. Retained lines keep their
    original form and order, and ``count_column`` holds the number removed. Blank lines are never
    boilerplate. A null text stays null, and a text that is all boilerplate becomes empty. Rows with
    a null site are cleaned but do not contribute to site counts. Identical texts get the same
    result. Texts are processed in full, empty input returns no rows, and an existing
    ``count_column`` is overwritten.
    """
    lines = materialize(hash_lines(docs, id_column, text_column, site_column))
    lines = materialize(_deduplicate_texts(lines))
    cross_site_lines = find_cross_site_lines(
        lines, min_sites, sketch_bits, broadcast_bytes
    )
    removals = _find_lines_to_remove(
        lines, cross_site_lines, min_sites, broadcast_bytes
    )

    def build_outputs(removal: Column) -> Column:
        def drop_lines(text_lines: Column) -> Column:
            retained_indices = array_except(
                indices(size(text_lines)), removal["numbers"]
            )
            return array_join(
                transform(retained_indices, lambda i: text_lines[i]), "\n"
            )

        cleaned = when(removal.isNotNull(), bind(split(text_column, "\n"), drop_lines))
        return struct(
            coalesce(cleaned, col(text_column)).alias(text_column),
            coalesce(array_size(removal["numbers"]), lit(0)).alias(count_column),
        )

    return join_findings(
        docs, _digest(col(text_column)), removals, build_outputs, broadcast_bytes
    )


def hash_lines(
    docs: DataFrame, id_column: str, text_column: str, site_column: str
) -> DataFrame:
    """Return one row per non-blank line, with its document, ``number``, ``size`` and hashes."""
    content = col("content")
    affix_hashes = [xxhash64(fn(content, lit(_AFFIX_LENGTH))) for fn in (left, right)]
    return (
        docs.select(
            col(id_column).alias("id"),
            _digest(col(text_column)).alias("digest"),
            col(site_column).alias("site"),
            col(text_column).alias("text"),
        )
        .select("*", posexplode(split("text", "\n")).alias("number", "content"))
        .withColumn("content", btrim(content, lit(_WHITESPACE)))
        .filter(content != "")
        .withColumns(
            {
                "line": _digest(content),
                "size": length(content),
                "ends": array(*affix_hashes),
            }
        )
        .drop("text", "content")
    )


def find_cross_site_lines(
    lines: DataFrame,
    min_sites: int,
    sketch_bits: int = 12,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, with ``n_sites`` and ``is_exact``."""
    if min_sites < 2:
        raise ValueError("A line needs at least two sites to be shared between them.")
    margin = math.ceil(
        min_sites * _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(1 << sketch_bits)
    )
    n_sites = col("n_sites")
    estimates = materialize(
        lines.groupBy("line")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"))
        .filter(n_sites >= min_sites - margin)
    )
    above_margin = n_sites > min_sites + margin
    borderline = materialize_for_join(
        estimates.filter(~above_margin).select("line"), broadcast_bytes
    )
    exact_counts = (
        lines.join(borderline, "line", "left_semi")
        .groupBy("line")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(n_sites >= min_sites)
        .withColumn("is_exact", lit(True))
    )
    return (
        estimates.filter(above_margin)
        .withColumn("is_exact", lit(False))
        .unionByName(exact_counts)
    )


def _digest(text: Column) -> Column:
    return unhex(md5(text))


def _deduplicate_texts(lines: DataFrame) -> DataFrame:
    """Return each distinct text's lines with one hashed ``site``. ``text`` sorts by lowest id."""
    sort_keys = [col("id").isNull().alias("is_nameless"), "id"]
    site = col("site")
    return (
        lines.groupBy("digest", "number", "line", "size", "ends")
        .agg(
            F.min(struct(*sort_keys, "digest")).alias("text"),
            F.min(when(site.isNotNull(), struct(*sort_keys, site)))["site"].alias(
                "site"
            ),
        )
        .withColumn("site", when(site.isNotNull(), xxhash64(site)))
        .drop("digest")
    )


def _find_lines_to_remove(
    lines: DataFrame, cross_site_lines: DataFrame, min_sites: int, broadcast_bytes: int
) -> DataFrame:
    """Return the line ``numbers`` to remove from each text, keyed by its digest in ``row``.

    ``is_hollow`` flags texts that consist entirely of cross-site lines.
    """
    flagged = materialize_for_join(
        cross_site_lines.select("line", lit(True).alias("is_wide")), broadcast_bytes
    )
    occurrences = materialize(
        lines.join(flagged, "line", "left")
        .groupBy("text")
        .agg(
            collect_list(when(col("is_wide"), struct("number", "line"))).alias("wide"),
            (count("is_wide") == count("*")).alias("is_hollow"),
        )
        .join(_cluster_copied_texts(lines), "text")
        .select("text", "family", "is_hollow", inline("wide"))
    )
    content_lines = materialize_for_join(
        _find_copied_content_lines(occurrences, min_sites), broadcast_bytes
    )
    is_redundant = bool_and(col("is_hollow") & ~col("text").eqNullSafe(col("keeper")))
    boilerplate = collect_list(when(col("is_body").isNull(), col("number")))
    return (
        occurrences.join(content_lines, "line", "left")
        .groupBy(col("text.digest").alias("row"))
        .agg(
            when(is_redundant, collect_list("number"))
            .otherwise(boilerplate)
            .alias("numbers")
        )
    )


def _cluster_copied_texts(lines: DataFrame) -> DataFrame:
    """Assign each ``text`` to a near-duplicate cluster, identified by ``family``.

    The cluster id is the origin of over two thirds of the text's characters, or the text itself if
    there is none. A line's origin is the lowest-id text that shares its prefix or suffix.
    """
    affixes = lines.select("text", "number", "size", explode("ends").alias("end"))
    repeated_affixes = (
        affixes.groupBy("end").count().filter(col("count") > 1).select("end")
    )
    affix_matches = materialize(lookup(affixes, repeated_affixes, ["end"], "left_semi"))
    origins = affix_matches.groupBy("end").agg(F.min("text").alias("origin"))
    top_origins = (
        lookup(affix_matches, origins, ["end"])
        .groupBy("text", "number", "size")
        .agg(F.min("origin").alias("origin"))
        .groupBy("text", "origin")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") >= _MIN_COPIED_CHARS)
        .groupBy("text")
        .agg(F.max(struct("size", "origin")).alias("most"))
    )
    origin = when(3 * col("most.size") > 2 * col("size"), col("most.origin"))
    return (
        lines.groupBy("text")
        .agg(F.sum("size").alias("size"))
        .join(top_origins, "text", "left")
        .select("text", coalesce(origin, "text").alias("family"))
    )


def _find_copied_content_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Find cross-site lines that are copied content rather than boilerplate.

    A line qualifies if it appears only in ``is_hollow`` texts, or if most texts containing it are
    in one cluster. In the latter case the remaining texts must be too few to reach the threshold,
    or under a third of the total, since some copies of a widely copied text are edited too heavily
    to cluster. ``keeper`` is the lowest-id ``is_hollow`` text that contains the line.
    """
    members = occurrences.select("line", "family", "text", "is_hollow").distinct()
    cluster_stats = members.groupBy("line", "family").agg(
        count("*").alias("n_texts"),
        bool_and("is_hollow").alias("is_hollow"),
        F.min(when(col("is_hollow"), col("text"))).alias("keeper"),
    )
    n_copies = F.max("n_texts")
    n_others = F.sum("n_texts") - n_copies
    is_copied = (n_copies > n_others) & (
        (n_others < min_sites - 1) | (n_copies > 2 * n_others)
    )
    return (
        cluster_stats.groupBy("line")
        .agg(
            (is_copied | bool_and("is_hollow")).alias("is_body"),
            F.min("keeper").alias("keeper"),
        )
        .filter("is_body")
    )
