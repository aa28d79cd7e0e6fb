"""Detect credentials in text by matching known patterns and testing long tokens for randomness.

Secret keys look like random symbols, while words, paths and identifiers have structure. Every long
token is checked with the tests in ``randomness``. Significantly non-random tokens are filtered out
and the rest are reported. The Benjamini-Hochberg procedure, applied over the whole corpus, bounds
the expected fraction of filtered-out tokens that are truly random. It is stratified by encoding and
length bucket, because the tests' power and the proportion of real keys depend on both.

Only built-in functions are used, and full document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    log10,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillhouse.functions.arrays import bind, prefix_sums
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.randomness import combined_p_value, infer_encoding


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret.

    Leftmost, non-overlapping matches count if ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
LONG_TOKEN_PATTERN = SecretPattern("random", r"[\w+/-]{20,}")

# The evidence score is -log10(p) quantised to integer steps. Rounding down keeps the p-values
# valid and lets Benjamini-Hochberg run on a small histogram instead of sorting all tokens.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def scan_secrets(
    docs: DataFrame,
    text_column: str = "text",
    shapes: Sequence[SecretPattern] = KNOWN_PATTERNS,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every finding.

    Offsets are zero-based code point positions that span the whole match, with ``end`` exclusive.
    Findings are sorted by start, then by pattern order in ``shapes``, with the ``random`` kind
    last. Different kinds may overlap, and the randomness tests never remove a known-pattern match.

    Null or empty text has no findings. Duplicate rows each get their own findings, but tokens are
    deduplicated when computing the thresholds. Text is never truncated, empty input gives empty
    output, and an existing ``secrets`` column is overwritten.
    """
    text = text_or_empty(text_column)
    # Collects at most one row per encoding and power-of-two length bucket.
    rows = dismissal_thresholds(docs, text_column, false_discovery_rate).collect()
    thresholds = create_map(*(lit(value) for row in rows for value in row))

    def looks_random(match: Column) -> Column:
        threshold = try_element_at(
            thresholds.cast("map<string,int>"), _stratum(match["value"])
        )
        return coalesce(threshold > _evidence_score(match["value"]), lit(True))

    known_matches = [
        _find_matches(text, pattern, rank) for rank, pattern in enumerate(shapes)
    ]
    random_matches = F.filter(
        _find_matches(text, LONG_TOKEN_PATTERN, len(shapes)), looks_random
    )
    findings = transform(
        sort_array(concat(*known_matches, random_matches)),
        lambda match: struct(
            *(match[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", findings)


def dismissal_thresholds(
    docs: DataFrame, text_column: str = "text", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return the minimum ``evidence`` score that marks a token as non-random, per ``stratum``.

    Strata with no significantly non-random tokens are omitted.
    """
    tokens = regexp_extract_all(
        text_or_empty(text_column), lit(LONG_TOKEN_PATTERN.pattern), 0
    )
    token = col("token")
    histogram = (
        docs.select(explode(tokens).alias("token"))
        .distinct()
        .select(
            _stratum(token).alias("stratum"), _evidence_score(token).alias("evidence")
        )
        .groupBy("stratum", "evidence")
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("evidence")))
    critical_value = false_discovery_rate * rank / F.sum("count").over(stratum_window)
    p_value = F.pow(10.0, -col("evidence") / _STEPS_PER_DECADE)
    return (
        histogram.withColumn("is_discovery", p_value <= critical_value)
        .filter("is_discovery")
        .groupBy("stratum")
        .agg(F.min("evidence").alias("evidence"))
    )


def _stratum(token: Column) -> Column:
    length_bucket = length(F.bin(length(token)))
    return concat_ws(":", infer_encoding(token), length_bucket)


def _evidence_score(token: Column) -> Column:
    p_value = greatest(
        combined_p_value(token, infer_encoding(token)), lit(_MIN_P_VALUE)
    )
    return floor(-log10(p_value) * _STEPS_PER_DECADE).cast("int")


def _find_matches(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return a pattern's matches, with offsets from prefix sums of gap and match lengths."""

    def build_match_struct(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, pattern.pattern, pattern.group)
            if pattern.group
            else match
        )
        return struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            lit(pattern.kind).alias("kind"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        match_structs = zip_with(matches, prefix_sums(lengths), build_match_struct)
        return when(size(matches) > 0, match_structs).otherwise(array())

    return F.filter(
        bind(regexp_extract_all(text, lit(pattern.pattern), 0), add_offsets),
        lambda match: length(match["value"]) >= pattern.min_length,
    )
