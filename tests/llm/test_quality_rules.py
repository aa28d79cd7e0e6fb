"""Tests for quality rules. The low-quality text and insults are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import rows
from tillhouse.llm.quality_rules import (
    DEFAULT_RULES,
    METRICS,
    RuleProfile,
    Rule,
    TextMetrics,
    apply_rules,
    find_first_failed_rule,
    filter_by_quality,
    order_rules,
    profile_rules,
)
from tillhouse.llm.queries import document_quality, read_table

LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 9),
    "repeated_phrases": f"{prose(2, 6)} {prose(3, 30)} {prose(2, 6)}",
    "repeated_lines": "\n".join(random.Random(1).choices(prose(4, 12).split(), k=40)),
    "one_word_stuffed": " cheap ".join(prose(5, 40).split()),
    "symbols": "### ".join(prose(6, 40).split()),
    "mostly_digits": " ".join(map(str, range(1000, 1040))),
    "word_length": " ".join(prose(n, 4).replace(" ", "") for n in range(20)),
    "shouting": prose(7, 40).upper(),
    "insults": f"{prose(8, 40)}, you IDIOT!",
}


def brute_force_metrics(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "é", "\n", "\r\n", "\x0b", "#", " ", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, prose(1, 100_000) * 2]
    result = apply_rules(documents(spark, texts), measures=METRICS)
    expected = [
        (doc_id, *brute_force_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(result, "doc_id", *METRICS) == expected


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text(spark):
    assert set(LOW_QUALITY_TEXTS) == {rule.name for rule in DEFAULT_RULES}
    text_at_repetition_limit = f"{prose(2, 5)} {prose(3, 40)} {prose(2, 5)}"
    cyrillic = "Это обычный русский текст о языке SQL, и в нём больше десяти слов."
    clean_texts = [
        prose(1, 10),
        text_at_repetition_limit,
        cyrillic,
        f"{prose(9, 400)} trash",
    ]
    docs = documents(spark, [*clean_texts, *LOW_QUALITY_TEXTS.values()])
    assert column(apply_rules(docs), "rejected_by") == [None] * len(clean_texts) + list(
        LOW_QUALITY_TEXTS
    )
    assert column(filter_by_quality(docs), "text") == clean_texts


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    seconds_by_rule = {
        "slow": 100.0,
        "twin": 2.0,
        "cheap": 1.0,
        "rare": 4.0,
        "idle": 0.5,
    }
    outcomes = {("cheap", "twin", "slow"): 50, ("slow",): 20, ("rare",): 5, (): 900}
    profile = RuleProfile(
        seconds_by_rule,
        {frozenset(failed_rules): count for failed_rules, count in outcomes.items()},
    )
    ordered_rules = order_rules([Rule(name, bool) for name in seconds_by_rule], profile)
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "rare",
        "slow",
        "idle",
        "twin",
    ]


def test_profiling_estimates_rule_cost_and_selectivity(spark):
    rules = [
        rule
        for rule in DEFAULT_RULES
        if rule.name in ("repeated_phrases", "mostly_digits")
    ]
    texts = ["1234 " * 500 if n % 4 == 0 else prose(n, 500) for n in range(800)]
    profile = profile_rules(documents(spark, texts), rules, sample_size=200)
    assert 140 < sum(profile.outcomes.values()) < 260
    assert 25 < profile.outcomes[frozenset(rule.name for rule in rules)] < 80
    assert order_rules(rules, profile)[0].name == "mostly_digits"


def test_rule_evaluation_short_circuits_on_first_failure():
    metrics = TextMetrics(b"too few words")
    assert find_first_failed_rule(metrics, DEFAULT_RULES) == "too_short"
    assert set(vars(metrics)) == {"data", "words", "n_words"}


def test_generated_documents_match_brute_force_and_labels(
    spark, tables, generated_texts
):
    result = document_quality(spark, tables).toArrow()
    expected = sorted(
        (doc_id, *brute_force_metrics(text)) for doc_id, text in generated_texts.items()
    )
    assert rows(result, "doc_id", *METRICS) == expected
    flags_by_id = {
        doc_id: flags
        for doc_id, *flags in rows(result, "doc_id", "base_failed", "kept")
    }
    assert [True, True] not in flags_by_id.values()
    labels = rows(read_table(spark, tables, "labels"))
    assert not any(
        flags_by_id[doc_id][1] for doc_id, quality, _ in labels if not quality
    )
    clean_doc_flags = [
        flags_by_id[doc_id]
        for doc_id, quality, toxic in labels
        if quality and not toxic
    ]
    assert clean_doc_flags.count([False, False]) <= 0.01 * len(clean_doc_flags)
