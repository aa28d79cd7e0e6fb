"""Tests for language identification. The languages defined here are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import column, documents
from tests.support import frame, rows
from tillhouse.llm import language_id
from tillhouse.llm.language_id import NGramHasher, identify_language, train_filters
from tillhouse.llm.queries import document_languages, read_table

SCHEMA = "doc_id long, lang string, text string"
ALPHABETS = [ascii_lowercase] * 9 + ["абвгдежзиклмно", "的一是不了人我在有他这中大来上"]


def generate_text(language: int, n_words: int, seed: int = 0) -> str:
    syllable_rng = random.Random(language)
    text_rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(syllable_rng.choices(ALPHABETS[language], k=2)) for _ in range(25)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def filters(spark):
    """Train filters on 11 languages so the bitmasks need a second byte. One label in 12 is wrong."""
    training_rows = [
        (
            f"l{(language + (seed == 0)) % len(ALPHABETS)}",
            generate_text(language, 200, seed),
        )
        for language in range(len(ALPHABETS))
        for seed in range(12)
    ]
    training_rows += [(None, "unlabelled"), ("l0", None), ("l0", "")]
    return train_filters(
        frame(spark, [(i, *row) for i, row in enumerate(training_rows)], SCHEMA)
    )


def test_identifies_all_languages_from_unseen_short_texts(spark, filters):
    cases = [
        (language, seed)
        for language in range(len(ALPHABETS))
        for seed in range(100, 110)
    ]
    docs = documents(
        spark, [generate_text(language, 6, seed).upper() for language, seed in cases]
    )
    assert column(identify_language(docs, filters), "lang_pred") == [
        f"l{n}" for n, _ in cases
    ]


def test_prediction_uses_full_text(filters):
    language, score = filters.predict(
        f"{generate_text(1, 40_000)} {generate_text(2, 80_000)}"
    )
    assert language == "l2"
    assert 0.5 < score < filters.predict(generate_text(2, 1000))[1] <= 1


def test_chunking_does_not_drop_or_duplicate_ngrams(monkeypatch):
    hasher, text = NGramHasher(), generate_text(1, 50)
    expected = np.sort(np.concatenate(list(hasher.of(text))))
    monkeypatch.setattr(language_id, "_CHARACTERS_PER_STEP", 7)
    assert np.array_equal(np.sort(np.concatenate(list(hasher.of(text)))), expected)


def test_false_positives_from_saturated_filter_do_not_change_prediction(filters):
    noise = np.random.default_rng(1).random(filters.masks.shape[1]) < 0.9
    masks = filters.masks.copy()
    masks[0] |= noise
    saturated_filters = replace(filters, masks=masks)
    language_ids = [int(name[1:]) for name in filters.languages]
    mixed_text = (
        f"{generate_text(language_ids[1], 600)} {generate_text(language_ids[2], 400)}"
    )
    language, score = saturated_filters.predict(mixed_text)
    assert saturated_filters.false_positive_rates[0] > score
    assert language == filters.languages[1]


def test_only_texts_without_letters_are_undetermined(spark, filters):
    texts = [None, "", "12 + 30 = 42", "😀 Ⅷ \u0301", "אבג"]
    *no_letter_rows, unknown_script_row = rows(
        identify_language(documents(spark, texts), filters).drop("text")
    )
    assert [row[1:] for row in no_letter_rows] == [("und", 0.0)] * 4
    assert unknown_script_row[1] in filters.languages and unknown_script_row[2] < 0.2


def test_language_is_undetermined_without_labelled_examples(spark):
    untrained = train_filters(frame(spark, [(1, None, "words")], SCHEMA))
    assert column(
        identify_language(documents(spark, ["words"]), untrained), "lang_pred"
    ) == ["und"]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tables, tmp_path
):
    docs = read_table(spark, tables, "documents")
    result = document_languages(spark, tables)
    joined_df = docs.join(result, "doc_id")
    predictions = rows(joined_df.filter("held_out"), "lang", "lang_pred")
    assert (
        sum(label == pred for label, pred in predictions)
        >= 0.98 * len(predictions)
        > 200
    )

    mislabelled_df = joined_df.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    mislabelled_df.select(*docs.columns).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(document_languages(spark, str(tmp_path))) == rows(result)
