from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_table, frame, measured_work, rows
from tillhouse.llm.decontamination import drop_contaminated, find_contamination, winnow
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.llm.statements import BENCHMARK_CONTAMINATION


def make_benchmark_df(spark, items: list[tuple]):
    return frame(spark, items, "item_id long, text string")


def words_of(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(
    texts: list, items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window, len(words)) + 1):
                if words[start:end] in item_ids_by_ngram:
                    hit_positions |= set(range(start, end))
                    matched_ids |= item_ids_by_ngram[words[start:end]]
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                is_contaminated,
            )
        )
    return results


@pytest.mark.parametrize(
    ("window", "lengths", "broadcast_bytes"),
    [
        (13, [13, 14, 40], 1 << 20),
        (13, [2, 3, 7, 12, 13, 30], 0),
        (4, [1, 4, 9], 1 << 20),
    ],
)
def test_repetitive_texts_match_brute_force(spark, window, lengths, broadcast_bytes):
    rng = random.Random(window + len(lengths))

    def generate_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "é", "É", "b2"], [8, 8, 8, 1, 1], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = list(enumerate(generate_text(length) for length in lengths * 3))
    items += [
        items[0],
        (None, generate_text(20)),
        (90, None),
        (91, "?!"),
        (92, "a " * 30),
    ]
    texts = [generate_text(rng.randrange(120)) for _ in range(150)] + [
        "a " * 300,
        *EDGE_CASE_TEXTS,
    ]
    texts += [text for _, text in items]
    result = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, items),
        window=window,
        broadcast_bytes=broadcast_bytes,
    )
    actual = rows(result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == brute_force_contamination(texts, items, window)


def test_detects_all_full_windows_and_ignores_shorter_matches(spark):
    item_words = prose(1, 60).split()
    excerpts = [
        " ".join(item_words[i : i + size]) for size in (13, 12) for i in range(48)
    ]
    texts = [f"{prose(2, 5)} {excerpt.upper()}. {prose(3, 5)}" for excerpt in excerpts]
    result = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert column(result, "hit_spans") == [[{"start": 5, "end": 18}]] * 48 + [[]] * 48


def test_detects_overlap_at_end_of_long_text_and_applies_five_percent_threshold(spark):
    item = prose(1, 13)
    texts = [
        f"{prose(2, n_filler_words)} {item}" for n_filler_words in (247, 248, 200_000)
    ]
    docs = documents(spark, texts)
    benchmark = make_benchmark_df(spark, [(1, item)])
    result = find_contamination(docs, benchmark)
    assert rows(result, "n_words", "n_hit", "contaminated") == [
        (260, 13, True),
        (261, 13, False),
        (200_013, 13, False),
    ]
    assert rows(drop_contaminated(docs, benchmark), "doc_id") == [(1,), (2,)]


def test_documents_with_duplicate_ids_are_checked_independently(spark):
    item, clean_text = prose(1, 20), prose(2, 20)
    data = [
        (7, item),
        (7, clean_text),
        (7, clean_text),
        (None, item),
        (None, clean_text),
    ]
    docs = frame(spark, data, "doc_id long, text string")
    result = drop_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    assert rows(result) == [(None, clean_text), (7, clean_text), (7, clean_text)]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 5


def test_corpus_is_not_shuffled_when_benchmark_exceeds_broadcast_threshold(spark):
    texts = [prose(seed, 2000) for seed in range(100)]
    docs = documents(spark, texts)
    benchmark = make_benchmark_df(spark, [(1, texts[7][:700])])
    with measured_work(spark) as metrics:
        hit_counts = column(
            find_contamination(docs, benchmark, broadcast_bytes=0), "n_hit"
        )
    assert hit_counts == [0] * 7 + [100] + [0] * 92
    assert metrics["shuffled_bytes"] < 0.05 * sum(map(len, texts))


def test_winnowing_selects_about_a_quarter_of_positions(spark):
    words_df = documents(spark, [prose(1, 2000)]).select(
        split("text", " ").alias("words")
    )
    assert 400 < words_df.select(F.size(winnow(col("words"), 13))).first()[0] < 600


def test_generated_documents_match_reference_sql(spark, tables):
    expected = run_reference_sql(tables, BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_contamination(spark, tables), expected)
