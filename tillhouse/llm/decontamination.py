"""Find benchmark passages in training text by winnowing.

Of every few consecutive k-gram hashes, only the least is kept as a fingerprint (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). The choice depends on nothing outside those k-grams, so
two texts that share a long enough span pick the same fingerprint at the same place in it. The
fingerprints of documents and benchmark items are joined, and each hit is extended word by word in
both directions. The result is exact: no shared span is missed, and no hash collision counts.

Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    pmod,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.arrays import bind
from tillhouse.llm.columns import (
    row_key,
    text_or_empty,
    unique_column_name,
    join_findings,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import BROADCAST_BYTES, materialize_for_join

# All of ASCII but letters and digits. Java looks listed characters up in a table, whereas it tests
# ranges one by one.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)

# A pick is one long: a k-gram's hash above its position. The least is then the leftmost minimum.
_POSITION_BITS = 30
# Items below this length need unselective fingerprints, which longer ones should not share.
_TINY_ITEM_WORDS = 4
_BLOOM_FILTER_BLOCKS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add what each document shares with the ``item_id`` and ``text`` rows of ``benchmark``.

    A word is hit if it lies in ``window`` consecutive words that an item has too, or in the whole
    of a shorter item. Added are ``n_words``, ``n_hit``, ``hit_spans`` (word offsets from 0, end
    excluded), the sorted ``item_ids``, and ``contaminated``: whether there are hits and they
    reach ``min_percent`` of the words.

    A null or empty text has no words, on either side. Repeated documents each get their result.
    Repeated items count once, and an item without an id hits words but is not listed.
    Texts are read whole, no rows give no rows, and an empty benchmark hits nothing. Input columns
    named like the added ones are replaced.
    """
    overlaps = _find_overlaps(
        docs, benchmark, id_column, text_column, window, broadcast_bytes
    )

    def outputs(found: Column) -> Column:
        return struct(
            coalesce(found["n_hit"], lit(0)).alias("n_hit"),
            coalesce(found["hit_spans"], array()).alias("hit_spans"),
            coalesce(found["item_ids"], array()).alias("item_ids"),
            coalesce(_meets_overlap_threshold(found, min_percent), lit(False)).alias(
                "contaminated"
            ),
        )

    n_words = size(_split_words(text_or_empty(text_column))).cast("long")
    key = row_key(id_column, text_column)
    return join_findings(
        docs.withColumn("n_words", n_words), key, overlaps, outputs, broadcast_bytes
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """The rows that ``find_contamination`` would not call contaminated, unchanged."""
    overlaps = _find_overlaps(
        docs, benchmark, id_column, text_column, window, broadcast_bytes
    )
    name = unique_column_name(docs, "row")
    tainted = overlaps.filter(
        _meets_overlap_threshold(struct("n_hit", "n_words"), min_percent)
    )
    keys = materialize_for_join(tainted.select(col("row").alias(name)), broadcast_bytes)
    return docs.join(keys, row_key(id_column, text_column) == col(name), "left_anti")


def winnow(words: Column, guarantee: int) -> Column:
    """The picks of an array of words. Any ``guarantee`` consecutive words decide one of them."""
    gram = (guarantee + 1) // 2
    hashes = _sliding_reduce(
        transform(words, lambda word: xxhash64(word)),
        gram,
        lambda left, right, width: shiftleft(left, width).bitwiseXOR(right),
    )
    picks = transform(
        hashes, lambda one, at: shiftleft(one, _POSITION_BITS).bitwiseOR(at)
    )
    minima = _sliding_reduce(
        picks,
        guarantee - gram + 1,
        lambda left, right, _: call_function("if", left < right, left, right),
    )
    return array_compact(array_distinct(minima))


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Each run of ``width`` values as one, built from two halves that may overlap.

    That takes log(width) passes over the array. Runs that would pass its end give null.
    """
    if width == 1:
        return values
    half = (width + 1) // 2
    return bind(
        _sliding_reduce(values, half, combine),
        lambda runs: transform(
            runs, lambda run, at: combine(run, get(runs, at + (width - half)), half)
        ),
    )


def _meets_overlap_threshold(overlap: Column, min_percent: int) -> Column:
    return 100 * overlap["n_hit"] >= min_percent * overlap["n_words"]


def _split_words(text: Column) -> Column:
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


def _tokenize(text_column: str) -> Column:
    """Only A-Z are lower-cased."""
    return _split_words(
        translate(text_or_empty(text_column), ascii_uppercase, ascii_lowercase)
    )


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    window: int,
    broadcast_bytes: int,
) -> DataFrame:
    """One row per document with hits."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    index, guarantees = _build_benchmark_index(benchmark, window)
    words = col("words")
    texts = docs.select(
        row_key(id_column, text_column).alias("row"),
        _tokenize(text_column).alias("words"),
    )
    picks = concat(*(winnow(words, guarantee) for guarantee in guarantees))
    index = materialize_for_join(index, broadcast_bytes)
    hits = _apply_bloom_filter(_explode_fingerprints(texts, picks, window), index).join(
        index, "fingerprint"
    )
    span = struct(
        (
            col("at") - _common_prefix_length(reverse("before"), reverse("item_before"))
        ).alias("start"),
        (col("at") + _common_prefix_length(col("onward"), col("item_onward"))).alias(
            "end"
        ),
    )
    positions = transform("spans", lambda one: sequence(one["start"], one["end"] - 1))
    return (
        hits.withColumn("span", span)
        .filter(col("span.end") - col("span.start") >= col("needed"))
        .groupBy("row", "n_words")
        .agg(
            collect_set("span").alias("spans"), collect_set("item_id").alias("item_ids")
        )
        .withColumn("positions", sort_array(array_distinct(flatten(positions))))
        .select(
            "row",
            "n_words",
            size("positions").cast("long").alias("n_hit"),
            _positions_to_spans(col("positions")).alias("hit_spans"),
            sort_array("item_ids").alias("item_ids"),
        )
    )


def _build_benchmark_index(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, Sequence[int]]:
    """The items' fingerprints, and the guarantees with which documents must be winnowed.

    Items fall in up to three length classes, each winnowed for its shortest member. An item that
    is a single window must occur whole, so one of its fingerprints is enough.
    """
    words, needed = col("words"), col("needed")
    length_class = (
        when(needed == window, 0).when(needed >= _TINY_ITEM_WORDS, 1).otherwise(2)
    )
    items = (
        benchmark.select("item_id", _tokenize("text").alias("words"))
        .withColumn("needed", least(size(words), lit(window)))
        .filter(needed > 0)
    )
    shortest = dict(items.groupBy(length_class).agg(F.min(needed)).collect()) or {
        0: window
    }

    def of_class(number: int, guarantee: int) -> DataFrame:
        wanted = when(size(words) > window, size(words)).otherwise(1)
        picks = F.slice(winnow(words, guarantee), 1, wanted)
        return _explode_fingerprints(
            items.filter(length_class == number), picks, window
        )

    index = union_all(of_class(*entry) for entry in shortest.items()).drop(
        "at", "n_words"
    )
    names = {"before": "item_before", "onward": "item_onward"}
    return index.distinct().withColumnsRenamed(names), sorted(shortest.values())


def _explode_fingerprints(texts: DataFrame, picks: Column, window: int) -> DataFrame:
    """One row per pick, with as many words on each side as a window around it can cover."""
    at = col("at")
    preceding = least(at, lit(window - 1))
    # An inner explode would make the optimizer winnow a second time, to skip empty arrays.
    return (
        texts.withColumn("picks", picks)
        .withColumn("pick", explode_outer("picks"))
        .withColumn("at", col("pick").bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"))
        .withColumns(
            {
                "fingerprint": shiftright("pick", _POSITION_BITS),
                "n_words": size("words").cast("long"),
                "before": F.slice("words", at - preceding + 1, preceding),
                "onward": F.slice("words", at + 1, window),
            }
        )
        .drop("words", "picks", "pick")
    )


def _apply_bloom_filter(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    """The fingerprints that pass a Bloom filter of the index, with two bits in one 64-bit cell.

    The filter has a bounded size whatever the benchmark's. So where the index is too large to be
    broadcast, little more than the true hits is shuffled.
    """
    fingerprint = col("fingerprint")
    cell = pmod(shiftright(fingerprint, 12), lit(_BLOOM_FILTER_BLOCKS))
    one, other = (
        call_function("shiftleft", lit(1).cast("long"), part.bitwiseAND(63).cast("int"))
        for part in (fingerprint, shiftright(fingerprint, 6))
    )
    bits = one.bitwiseOR(other)
    sieve = index.groupBy(cell.alias("cell")).agg(bit_or(bits).alias("mask"))
    passes = (cell == col("cell")) & (col("mask").bitwiseAND(bits) == bits)
    return fingerprints.join(broadcast(sieve), passes, "left_semi")


def _common_prefix_length(ours: Column, theirs: Column) -> Column:
    """How many leading words two arrays share."""
    equal = zip_with(ours, theirs, lambda one, other: one.eqNullSafe(other))
    return (array_position(array_append(equal, False), False) - 1).cast("int")


def _positions_to_spans(positions: Column) -> Column:
    """Sorted, distinct positions as spans of consecutive ones."""

    def edges(side: int) -> Column:
        return F.filter(
            positions,
            lambda word, at: ~get(positions, at + side).eqNullSafe(word + side),
        )

    def span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("end"))

    return zip_with(edges(-1), edges(1), span)
