from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import prose
from tests.support import frame, rows
from tillhouse.llm import bpe
from tillhouse.operators.frames import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_SCHEMA = (
    "kept int, removed int, n_lines_removed int, row int, n_words int, decoded int"
)
BANNER = "Sign in to read more"
ITEM = prose(900, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = frame(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder, tokenizer):
    clean_texts = {doc_id: prose(doc_id, 40) for doc_id in range(10)}
    texts = {doc_id: f"{BANNER}\n{text}" for doc_id, text in clean_texts.items()}
    texts |= {20: None, 21: "too short", 30: "\n".join([BANNER, prose(901, 6)])}
    texts |= {
        doc_id: f"{text}\n{prose(901, 6)}"
        for doc_id, text in texts.items()
        if doc_id < 10
    }
    texts |= {40: clean_texts[3].capitalize(), 50: f"{prose(902, 40)} {ITEM}"}
    data = [
        (n, text, None, f"site{n}", len(text or ""), *[7] * 6)
        for n, text in texts.items()
    ]
    docs = frame(spark, data + data[:1], f"{SCHEMA}, {CONFLICTING_SCHEMA}")
    input_dtypes = docs.dtypes
    previous_ids = set(texts)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        remaining_ids = {doc_id for (doc_id,) in rows(docs, "doc_id")}
        dropped_by_stage[name], previous_ids = (
            previous_ids - remaining_ids,
            remaining_ids,
        )
    assert dropped_by_stage == {
        "quality_rules": {20, 21},
        "line_dedup": {30},
        "near_dedup": {40},
        "decontamination": {50},
        "tokenization": set(),
    }
    decoded_df = bpe.decode(docs, tokenizer, output_column="bytes")
    assert rows(
        decoded_df, "doc_id", "bytes", "n_chars", "round_trips", "decoded", "removed"
    ) == [
        (doc_id, text.encode(), len(text), True, 7, 7)
        for doc_id, text in clean_texts.items()
    ]


def test_document_copied_across_sources_is_deduplicated_to_one_row(
    spark, folder, tokenizer
):
    text = f"{prose(1, 40)}\n{prose(2, 40)}"
    duplicates_df = frame(
        spark, [(n, text, "en", f"site{n}", len(text)) for n in range(20)], SCHEMA
    )
    duplicates_df.write.parquet(f"{folder}/documents.parquet")
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, folder), tokenizer, output_column="bytes"
    )
    assert rows(decoded_df, "doc_id", "bytes") == [(0, text.encode())]


def test_empty_corpus_returns_empty_result(spark, folder):
    frame(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder), "token_ids") == []
