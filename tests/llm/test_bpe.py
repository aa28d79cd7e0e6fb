from __future__ import annotations

import hashlib
import random
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import executed_plan, frame, rows
from tillhouse.llm import bpe
from tillhouse.llm.bpe_merges import BatchMerger, merge_piece
from tillhouse.llm.queries import token_round_trip

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library(tokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "same",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def naive_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            return [ranks[part] for part in parts]
        _, i = min(candidates)
        parts[i : i + 2] = [pairs[i]]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.text("ab", min_size=1, max_size=70),
)
def test_merge_piece_matches_naive_bpe_for_any_vocabulary(tokens, piece):
    ranks = BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    assert merge_piece(piece.encode(), ranks) == naive_bpe_merge(piece.encode(), ranks)


@pytest.mark.parametrize("seed", range(5))
def test_batch_merger_matches_naive_bpe(seed):
    rng = random.Random(seed)

    def generate_word(max_length: int) -> bytes:
        return bytes(rng.choices(b"abc", k=rng.randint(2, max_length)))

    ranks = BYTE_RANKS | {generate_word(5): rank for rank in range(256, 320)}
    pieces = [generate_word(18) for _ in range(1500)] + [b"", b"a", generate_word(300)]
    merged = BatchMerger(ranks).merge_all(pa.array(pieces)).to_pylist()
    assert merged == [naive_bpe_merge(piece, ranks) for piece in pieces]


def test_encoding_matches_tiktoken_for_assigned_unicode_characters(tokenizer, library):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    sampled = assigned[:13_000] + assigned[13_000::25]
    texts = [f" {char}'s {char} " for char in sampled]
    actual = bpe.Tokenizer(tokenizer.ranks).encode_all(pa.array(texts)).to_pylist()
    assert actual == [library.encode_ordinary(text) for text in texts]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, tokenizer, library
):
    long_piece = "".join(random.Random(1).choices("etaoinshr", k=40_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> they'll   pay  $1,000.50\n\n",
        "a" * 20_000,
        " " * 5_000,
    ]
    texts += [long_piece, prose(1, 30_000)]
    result = bpe.decode(bpe.encode(documents(spark, texts), tokenizer), tokenizer)
    expected = [
        (library.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert [
        row[1:] for row in rows(result, "doc_id", "token_ids", "decoded")
    ] == expected


def test_decode_returns_null_for_unknown_ids_and_bytes_for_partial_utf8(
    spark, tokenizer
):
    lead_byte_id = tokenizer.ranks["é".encode()[:1]]
    token_id_lists = [
        [lead_byte_id],
        [],
        None,
        [lead_byte_id, None],
        [-1],
        [10**6],
        [2**40],
    ]
    tokens_df = frame(
        spark, list(enumerate(token_id_lists)), "doc_id long, token_ids array<long>"
    )
    assert (
        column(bpe.decode(tokens_df, tokenizer), "decoded")
        == [b"\xc3", b""] + [None] * 5
    )


def test_encode_runs_once_when_token_ids_are_reused(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_BYTES_PER_STEP", 500)
    texts = [prose(seed, seed) for seed in range(60)]
    result = bpe.decode(
        bpe.encode(documents(spark, texts).coalesce(1), tokenizer), tokenizer
    )
    assert executed_plan(result).count("token_ids(") == 1
    assert column(result, "decoded") == [text.encode() for text in texts]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        bpe.Tokenizer({b"a": 0})


def test_encoding_matches_tiktoken_for_generated_documents(
    spark, tables, generated_texts, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = sorted(
        build_expected_row(*document) for document in generated_texts.items()
    )
    assert rows(token_round_trip(spark, tables)) == expected
