"""Identify languages with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and store one bit per language in each slot, so the bitwise AND of an n-gram's slots is
the mask of all matching languages. Hits are counted per language across a text. A more saturated
filter produces more false positives, so each count is corrected for its filter's false-positive
rate before the highest-scoring language is selected.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bit_or,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.columns import text_or_empty, flatten_struct
from tillhouse.llm.sharing import share
from tillhouse.operators.frames import materialize
from tillhouse.session import shuffle_parallelism

UNDETERMINED = "und"

_SPACE = ord(" ")
_CHARACTERS_PER_STEP = 1 << 18
_NGRAMS_PER_BATCH = 1 << 22
# Odd 64-bit multipliers: one for the rolling n-gram hash, and one per Bloom filter hash function.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class NGramHasher:
    """Hashes n-grams of lowercased text, treating anything but letters and marks as a space."""

    longest: int = 4

    def of(self, text: str) -> Iterator[np.ndarray]:
        """Yield the hashes of all n-grams of length 1 to ``longest``, in bounded chunks."""
        codes = self._folding[
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        ]
        is_space = codes == _SPACE
        codes = codes[np.concatenate([[True], ~(is_space[1:] & is_space[:-1])])]
        for start in range(0, len(codes), _CHARACTERS_PER_STEP):
            chunk = codes[
                start : start + _CHARACTERS_PER_STEP + self.longest - 1
            ].astype(np.uint64)
            unigrams = chunk[:_CHARACTERS_PER_STEP]
            rolling_hashes = chunk
            hashes = [unigrams[unigrams != _SPACE]]
            for offset in range(1, self.longest):
                rolling_hashes = (
                    rolling_hashes[:-1] * _ROLLING_HASH_MULTIPLIER + chunk[offset:]
                )
                hashes.append(rolling_hashes[:_CHARACTERS_PER_STEP])
            yield np.concatenate(hashes)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial counts of each ``gram`` per ``language``."""
        for batch in batches:
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                for hashes in self._pooled(batch["text"].filter(languages == language)):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    labels = np.full(len(ngrams), language)
                    yield pa.record_batch(
                        {"language": labels, "gram": ngrams, "count": counts}
                    )

    def _pooled(self, texts: pa.Array) -> Iterator[np.ndarray]:
        buffer, size = [], 0
        for hashes in (hashes for text in texts for hashes in self.of(text.as_py())):
            buffer.append(hashes)
            size += len(hashes)
            if size >= _NGRAMS_PER_BATCH:
                yield np.concatenate(buffer)
                buffer, size = [], 0
        if buffer:
            yield np.concatenate(buffer)

    @cached_property
    def _folding(self) -> np.ndarray:
        codes = range(sys.maxunicode + 1)
        is_word_char = [unicodedata.category(chr(code))[0] in "LM" for code in codes]
        return np.where(is_word_char, np.arange(len(codes)), _SPACE).astype(np.uint32)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters packed eight ``languages`` per ``masks[byte, slot]``, most frequent first."""

    languages: Sequence[str]
    grams: NGramHasher
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        return (self._popcounts(self.masks) / self.masks.shape[1]) ** len(
            _SLOT_HASH_MULTIPLIERS
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the top language and its n-gram hit rate, corrected for false positives."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        hits, n_lookups = np.zeros(len(self.languages)), 0
        for hashes in self.grams.of(text):
            first_slots, *other_slots = _hash_to_slots(hashes, self.masks.shape[1])
            matches = self.masks.take(first_slots, axis=1)
            for slots in other_slots:
                matches &= self.masks.take(slots, axis=1)
            hits += self._popcounts(matches)
            n_lookups += len(hashes)
        fp_rates = self.false_positive_rates
        scores = (hits / n_lookups - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
        best = int(scores.argmax())
        return self.languages[best], min(max(float(scores[best]), 0.0), 1.0)

    def _popcounts(self, masks: np.ndarray) -> np.ndarray:
        """Count the masks that have each language's bit set."""
        per_byte = [np.bincount(row, minlength=256) @ _BITS_OF_BYTE for row in masks]
        return np.concatenate(per_byte)[: len(self.languages)]


def train_filters(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    sample_size: int = 4000,
    slot_bits: int = 20,
    min_frequency: float = 2e-6,
    min_dominance: float = 0.3,
    hasher: NGramHasher = NGramHasher(),
) -> LanguageFilters:
    """Train the filters on about ``sample_size`` documents per language, sampled by id hash.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_frequency`` and at least ``min_dominance`` times its highest frequency in any language.
    The first threshold bounds the number of entries, and the second excludes quotations and label
    noise. Rows with a null label or text are ignored, and duplicate texts count once. The filters
    use 2^``slot_bits`` bytes per eight languages.
    """
    label = col("label")
    language = col("language")
    labelled = docs.select(
        xxhash64(id_column).alias("draw"),
        col(label_column).cast("string").alias("label"),
        make_valid_utf8(text_column).alias("text"),
    ).filter(label.isNotNull() & col("text").isNotNull())
    doc_counts = dict(labelled.groupBy(label).count().collect())
    languages = sorted(doc_counts, key=lambda name: (-doc_counts[name], name))
    masks = np.zeros((len(languages) // 8 + 1, 1 << slot_bits), np.uint8)
    if not languages:
        return LanguageFilters(languages, hasher, masks)

    fraction = lit([sample_size / doc_counts[name] for name in languages])[language]
    counts = materialize(
        labelled.withColumn("language", array_position(lit(languages), label) - 1)
        .filter(shiftrightunsigned("draw", 11) / 2.0**53 < fraction)
        .select("language", "text")
        .distinct()
        .repartition(shuffle_parallelism(docs.sparkSession), "text")
        .mapInArrow(hasher.count, "language long, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    # Safe to broadcast: one row per language.
    totals = broadcast(counts.groupBy("language").agg(F.sum("count").alias("total")))
    frequency = col("count") / col("total")
    selected_ngrams = (
        counts.join(totals, "language")
        .withColumn("greatest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(
            (frequency >= min_frequency)
            & (frequency >= min_dominance * col("greatest"))
        )
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte, bit = np.divmod(batch["language"].to_numpy(), 8)
            for slots in _hash_to_slots(
                batch["gram"].to_numpy().view(np.uint64), 1 << slot_bits
            ):
                yield pa.record_batch(
                    {"cell": (byte << slot_bits) + slots, "mask": 1 << bit}
                )

    cells = (
        selected_ngrams.select("language", "gram")
        .mapInArrow(set_bits, "cell long, mask long")
        .groupBy("cell")
        .agg(bit_or("mask").alias("mask"))
        .toArrow()
    )
    masks.flat[cells["cell"].to_numpy()] = cells["mask"].to_numpy()
    return LanguageFilters(languages, hasher, masks)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the filters
    contain no languages. Ties go to the language with more training documents. Duplicate rows get
    the same result, empty input returns no rows, and existing output columns are overwritten.
    """
    shared_filters = share(docs.sparkSession, filters)
    result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shared_filters.value.predict(text.as_py()) for text in texts], result_type
        )

    return flatten_struct(
        docs, predict_batch(make_valid_utf8(text_or_empty(text_column)))
    )


def _hash_to_slots(hashes: np.ndarray, slot_count: int) -> list[np.ndarray]:
    """Return slot indices for each multiply-shift hash. ``slot_count`` must be a power of two."""
    shift = np.uint64(65 - slot_count.bit_length())
    return [
        ((hashes * multiplier) >> shift).view(np.int64)
        for multiplier in _SLOT_HASH_MULTIPLIERS
    ]
