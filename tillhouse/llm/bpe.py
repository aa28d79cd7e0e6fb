"""Byte-level BPE: texts to token ids and back.

A text is split into pieces by a pattern. Within a piece, the adjacent pair whose bytes have the
lowest rank is merged, the leftmost on ties, until no pair is a token (see ``bpe_merges``). Most
pieces recur, so each step of a few megabytes merges each distinct one once. Nothing is shuffled,
and the only broadcast is the vocabulary.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from tillhouse.llm.bpe_merges import BatchMerger
from tillhouse.llm.columns import text_or_empty, flatten_struct
from tillhouse.llm.sharing import share

# Splits text into contractions, words, numbers, punctuation and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES_PER_STEP = 4 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary in which a token's rank is also its id."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token.")
        if regex.compile(self.pattern).groups:
            raise ValueError("The split pattern must have no capturing groups.")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Read a local file with one base64 token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        numbers = defaultdict(count().__next__)
        numbered = array("i")
        ends = [0]
        for text in texts:
            numbered.extend(map(numbers.__getitem__, self._pieces(text.as_py())))
            ends.append(len(numbered))
        distinct = self._merger.merge_all(
            pa.array(numbers.keys(), pa.string()).cast(pa.binary())
        )
        pieces = distinct.take(np.frombuffer(numbered, np.int32))
        return pa.ListArray.from_arrays(pieces.offsets.take(ends), pieces.values)

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        ids, tokens = self._lookup_table
        first = id_lists.offsets[0]
        last = id_lists.offsets[-1]
        parts = tokens.take(
            pc.index_in(id_lists.values[first.as_py() : last.as_py()], ids)
        )
        grouped = pa.ListArray.from_arrays(pc.subtract(id_lists.offsets, first), parts)
        return pc.if_else(id_lists.is_valid(), pc.binary_join(grouped, b""), None)

    def _pieces(self, text: str) -> Iterable[str]:
        """A list is quicker, but that of a very long text would take ten times its memory."""
        if len(text) <= _BYTES_PER_STEP:
            return self._splitter.findall(text, concurrent=False)
        return (match[0] for match in self._splitter.finditer(text))

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _merger(self) -> BatchMerger:
        return BatchMerger(self.ranks)

    @cached_property
    def _lookup_table(self) -> tuple[pa.Array, pa.Array]:
        return pa.array(self.ranks.values(), pa.int32()), pa.array(
            self.ranks.keys(), pa.binary()
        )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``. A null or empty text has none, and there are no special tokens.

    Bytes that are not UTF-8 are read as U+FFFD. Rows are encoded alone, so repeated rows agree.
    Texts are read whole, no rows give no rows, and an input column ``token_ids`` is replaced.
    """
    shared = share(docs.sparkSession, tokenizer)

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(shared.value.encode_all, _split_batches(batches))

    # Left deterministic, it is inlined into every later use of the ids, and runs once for each.
    once = token_ids.asNondeterministic()
    return docs.withColumn(
        "token_ids", once(make_valid_utf8(text_or_empty(text_column)))
    )


def decode(
    rows: DataFrame,
    tokenizer: Tokenizer,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add what the ids stand for, as bytes, since a run of tokens may end inside a character.

    It is null if the list is null or holds an id that is null or unknown.
    """
    shared = share(rows.sparkSession, tokenizer)

    @arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(shared.value.decode_all, _split_batches(batches))

    return rows.withColumn(
        output_column, decoded(col(ids_column).try_cast("array<int>"))
    )


def round_trip(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    output_column: str = "decoded",
    packed: bool = False,
) -> DataFrame:
    """``encode`` and then ``decode``, in one worker, so that the ids cross to the JVM only once.

    With ``packed``, ``token_ids`` are bytes: little-endian 32-bit integers, as token files hold.
    """
    shared = share(docs.sparkSession, tokenizer)
    names = ["token_ids", output_column]
    types = [BinaryType() if packed else ArrayType(IntegerType()), BinaryType()]

    @arrow_udf(StructType(list(map(StructField, names, types))))
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(shared.value.encode_all, _split_batches(batches)):
            results = [
                _pack_token_ids(ids) if packed else ids,
                shared.value.decode_all(ids),
            ]
            yield pa.StructArray.from_arrays(results, names)

    return flatten_struct(
        docs, there_and_back(make_valid_utf8(text_or_empty(text_column)))
    )


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    words = id_lists.values.view(pa.binary(4)).cast(pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, words), b"")


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Smaller batches, as the work on one needs several times its size."""
    for batch in batches:
        rows = len(batch) * _BYTES_PER_STEP // max(batch.nbytes, 1) + 1
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))
