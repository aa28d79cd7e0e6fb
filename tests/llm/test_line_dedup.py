from __future__ import annotations

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sequence,
    xxhash64,
)

from tests.llm.corpus import column, prose, run_reference_sql
from tests.support import assert_same_table, frame, rows
from tillhouse.llm.line_dedup import remove_boilerplate, find_cross_site_lines
from tillhouse.llm.queries import documents_without_boilerplate
from tillhouse.llm.statements import DOCUMENTS_WITHOUT_BOILERPLATE

SCHEMA = "doc_id long, source string, text string"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_removes_only_lines_meeting_distinct_site_threshold(spark, broadcast_bytes):
    cases = [
        ("a", "Share this\nown a\n\nTwo sites\nShare this", "own a\n\nTwo sites"),
        ("b", "\t Share this \r\n\nTwo sites\n", "\nTwo sites\n"),
        ("c", "Share this", ""),
        ("c", "share this\n\n", "share this\n\n"),
        (None, "Two sites\nShare this", "Two sites"),
        ("d", None, None),
        ("d", "", ""),
        *[("a", "One site's motto", "One site's motto")] * 50,
    ]
    docs = frame(
        spark, [(i, site, text) for i, (site, text, _) in enumerate(cases)], SCHEMA
    )
    result = remove_boilerplate(docs, min_sites=3, broadcast_bytes=broadcast_bytes)
    assert column(result, "text") == [expected for _, _, expected in cases]
    assert column(result, "n_lines_removed")[:7] == [2, 1, 1, 0, 1, 0, 0]


def test_rows_with_duplicate_ids_are_cleaned_independently(spark):
    data = [
        (1, "a", "menu\nx"),
        (1, "a", "menu\nx"),
        (1, "b", "y\nmenu"),
        (None, "b", "z\nmenu"),
    ]
    result = remove_boilerplate(frame(spark, data, SCHEMA), min_sites=2)
    assert rows(result, "doc_id", "text") == [(None, "z"), (1, "x"), (1, "x"), (1, "y")]


def test_long_document_is_cleaned_without_truncation(spark):
    unique_lines = [f"line {number}" for number in range(60_000)]
    data = [(0, "a", "\nmenu\n".join(unique_lines)), (1, "b", "menu")]
    result = remove_boilerplate(frame(spark, data, SCHEMA), min_sites=2)
    assert column(result, "text") == ["\n".join(unique_lines), ""]


def clean_with_distinct_sites(spark, texts: list[str]) -> list[str]:
    docs = frame(spark, [(i, f"site{i}", text) for i, text in enumerate(texts)], SCHEMA)
    return column(remove_boilerplate(docs), "text")


def test_default_threshold_is_five_sites(spark):
    bodies = [f"{prose(seed, 30)}\nThank you." for seed in range(4)] + [prose(4, 30)]
    assert (
        clean_with_distinct_sites(
            spark, [f"{text}\nAll rights reserved." for text in bodies]
        )
        == bodies
    )


def test_exact_duplicates_count_as_one_site_and_only_boilerplate_is_removed(spark):
    texts = [f"{prose(100, 8)}\n{prose(101, 8)}"] * 20 + [
        prose(seed, 30) for seed in range(9)
    ]
    assert (
        clean_with_distinct_sites(spark, [f"Share this\n{text}" for text in texts])
        == texts
    )


@pytest.mark.parametrize("words", [12, 80])
def test_first_near_duplicate_keeps_body_when_none_have_unique_lines(spark, words):
    body = prose(100, words)
    other_texts = [prose(seed, 30) for seed in range(10)]
    texts = [
        f"Share this\n{text}"
        for text in [body + " " * n for n in range(20)] + other_texts
    ]
    assert clean_with_distinct_sites(spark, texts) == [body] + [""] * 19 + other_texts


def test_lines_shared_with_edited_copies_are_preserved(spark):
    def make_edited_copy(copy_id: int) -> str:
        middle_words = [
            "and" if copy_id == 0 or i == copy_id % 3 else f"edit{copy_id}"
            for i in range(3)
        ]
        return "\n".join(
            f"{prose(n, 20)} {middle_words[n]} {prose(n + 3, 20)}" for n in range(3)
        )

    texts = [make_edited_copy(copy_id) for copy_id in range(40)]
    assert clean_with_distinct_sites(spark, texts) == texts


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    """Line n appears on n sites. A 256-register HLL sketch has an error of several percent."""
    lines = spark.range(1, 400).select(
        col("id").alias("line"), explode(sequence(lit(1), "id")).alias("number")
    )
    lines = lines.withColumn("site", xxhash64("line", "number"))
    estimates = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", 8))
    )
    assert any((line >= 200) != (estimate >= 200) for line, estimate in rows(estimates))
    actual = rows(find_cross_site_lines(lines, min_sites=200, sketch_bits=8))
    assert [line for line, _, _ in actual] == list(range(200, 400))
    assert all(line == n_sites for line, n_sites, is_exact in actual if is_exact)
    assert actual[0][2] and not actual[-1][2]


def test_generated_documents_match_reference_sql(spark, tables):
    expected = run_reference_sql(tables, DOCUMENTS_WITHOUT_BOILERPLATE)
    assert any(expected["n_lines_removed"].to_pylist())
    assert_same_table(documents_without_boilerplate(spark, tables), expected)
