"""All keys, tokens and passwords in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents
from tests.support import rows
from tillhouse.llm.queries import document_secrets
from tillhouse.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)
from tillhouse.llm.secret_scan import scan_secrets

KEYWORD_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = KEYWORD_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
]
REFERENCE_RULES += [("hex", "[0-9a-f]+", 0, 32)]


def brute_force_known_secrets(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts: list) -> list[list[tuple]]:
    spans_per_doc = column(scan_secrets(documents(spark, texts)), "secrets")
    return [[tuple(span.values()) for span in spans] for spans in spans_per_doc]


def get_randomness_flags(spark, tokens: list[str]) -> list[bool]:
    return [
        any(span[0] == "random" for span in spans)
        for spans in scan_secret_spans(spark, tokens)
    ]


def generate_random_tokens(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_known_pattern_offsets_match_reference_regex(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
    ]
    parts += [
        "AKIA",
        "ABCD1234",
        "0123456789abcdef",
        "0123456789abcdef",
        "short",
        "token = ",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += [
        "token=token: abcdefghij",
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
        *EDGE_CASE_TEXTS,
    ]
    expected = [brute_force_known_secrets(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == expected


def test_fully_scans_text_with_many_findings_and_long_token(spark):
    [blob] = generate_random_tokens(ENCODINGS["base64"], 300_000, 1)
    text = f"é {'ab' * 16} " * 20_000 + blob
    [spans] = scan_secret_spans(spark, [text])
    assert [span for span in spans if span[0] != "random"] == brute_force_known_secrets(
        text
    )
    assert [span for span in spans if span[0] == "random"] == [
        ("random", 700_000, len(text))
    ]


def test_flags_random_keys_but_not_structured_tokens(spark):
    keys = [
        key
        for alphabet in ENCODINGS.values()
        for length in (20, 40, 100)
        for key in generate_random_tokens(alphabet, length, 30)
    ]
    structured = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "SPARK_LOCAL_HOSTNAME_OVERRIDE",
        "/usr/share/doc/libexample/changelog",
        "how-to-train-a-language-model-in-2024",
        "00000000000000000000000000000001",
        "0123456789abcdef" * 4,
        "-" * 40,
    ]
    flags = get_randomness_flags(spark, keys + structured)
    assert sum(flags[: len(keys)]) >= 0.99 * len(keys)
    assert not any(flags[len(keys) :])


@pytest.mark.parametrize(
    ("token", "encoding", "telling_test"),
    [
        ("07a3f" * 12, "hex", "symbols"),
        ("thequickbrownfxjmpsvlazydg", "base62", "classes"),
        ("08192a3b4c5d6e7f" * 4, "hex", "runs"),
        ("".join(sorted("0123456789" * 5)), "decimal", "serial"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(
    spark, token, encoding, telling_test
):
    inferred = infer_encoding(col("text"))
    result = (
        documents(spark, [token])
        .select(inferred, run_randomness_tests(col("text"), inferred))
        .first()
    )
    assert result[0] == encoding
    assert result[1][telling_test] < 1e-5


def test_rejections_match_benjamini_hochberg_per_length_band(spark):
    tokens = [
        token
        for length in (24, 100)
        for alphabet in ("0123456789", "01234567890000")
        for token in generate_random_tokens(alphabet, length, 150)
    ]
    p_value = combined_p_value(col("text"), infer_encoding(col("text")))
    p_values = column(documents(spark, tokens).withColumn("p", p_value), "p")
    # Duplicate tokens must not affect the thresholds.
    flags = get_randomness_flags(spark, tokens + tokens[-1:] * 500)
    bands = defaultdict(list)
    for token, p, is_random in zip(tokens, p_values, flags):
        bands[len(token)].append((p, is_random))

    def count_discoveries(ranked: list, fdr: float) -> int:
        significant_ranks = [
            rank
            for rank, (p, _) in enumerate(ranked, 1)
            if p <= fdr * rank / len(ranked)
        ]
        return max(significant_ranks, default=0)

    for band in map(sorted, bands.values()):
        num_rejected = sum(not is_random for _, is_random in band)
        assert [is_random for _, is_random in band] == sorted(
            is_random for _, is_random in band
        )
        assert (
            count_discoveries(band, 0.01 / 10**0.05)
            <= num_rejected
            <= count_discoveries(band, 0.01)
        )
    assert sum(not is_random for _, is_random in bands[100]) > 100


def test_generated_documents_match_reference_regex(spark, tables, generated_texts):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = brute_force_known_secrets(text)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result = document_secrets(spark, tables).drop("spans")
    assert rows(result) == sorted(
        build_expected_row(*document) for document in generated_texts.items()
    )
