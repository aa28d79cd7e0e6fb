"""Filter out low-quality documents with a short-circuiting cascade of rules.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost but
never the result. Each rule is profiled on a sample for run time and rejections. Rules are then
ordered greedily by rejections per second on the documents that passed all earlier rules, which
avoids front-loading rules that reject the same documents. The documents are never shuffled.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from tillhouse.llm.columns import text_or_empty, flatten_struct

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Common English insults. Use ``make_blocklist_rule`` for another language or policy.
INSULTS = frozenset("""
    asshole bastard bitch clown cretin dimwit disgusting dumb dumbass idiot idiotic idiots imbecile
    jerk loser losers lowlife moron moronic morons pathetic scum scumbag stupid trash worthless
    """.split())

_REPEAT_WINDOW = 5
_PUNCTUATION_TO_SPACES = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


class TextMetrics:
    """Lazily computed metrics for one document, cached and shared across rules.

    Words are split on ASCII whitespace.
    """

    def __init__(self, data: bytes) -> None:
        self.data = data

    def count(self, characters: str) -> int:
        """Count occurrences of any of the given ASCII characters."""
        return len(self.data) - len(self.data.translate(None, characters.encode()))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.data.decode(errors="replace")) - self.count(" \t\n\v\f\r")

    @cached_property
    def n_symbols(self) -> int:
        return self.count("#*$%&|<>")

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a 5-gram that occurs more than once."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(_REPEAT_WINDOW))))
        counts = Counter(ngrams)
        n_covered = covered_end = 0
        if len(counts) < len(ngrams):
            for start, ngram in enumerate(ngrams):
                if counts[ngram] > 1:
                    n_covered += start + _REPEAT_WINDOW - max(start, covered_end)
                    covered_end = start + _REPEAT_WINDOW
        return n_covered

    @cached_property
    def n_top_word(self) -> int:
        return max(Counter(self.words).values(), default=0)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], bool]


@dataclass(frozen=True)
class RuleProfile:
    """Rule timings and rejection counts measured on a sample.

    ``seconds`` is each rule's mean CPU time per document with no metrics cached. ``outcomes``
    maps each set of rule names to the number of documents rejected by exactly those rules.
    """

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def make_blocklist_rule(
    name: str, words: Iterable[str], max_ratio: float = 0.005
) -> Rule:
    """Build a rule that rejects texts whose fraction of blocklisted words exceeds ``max_ratio``.

    Matching is case-insensitive for ASCII letters only.
    """
    blocklist = frozenset(word.encode().lower() for word in words)

    def rejects(text: TextMetrics) -> bool:
        tokens = text.data.lower().translate(_PUNCTUATION_TO_SPACES).split()
        return sum(map(blocklist.__contains__, tokens)) > max_ratio * len(tokens)

    return Rule(name, rejects)


def _is_mostly_uppercase(text: TextMetrics) -> bool:
    return text.count(ascii_uppercase) > max(
        2 * text.count(ascii_lowercase), text.word_chars / 3
    )


DEFAULT_RULES = (
    Rule("too_short", lambda text: text.n_words < 10),
    Rule(
        "repeated_phrases", lambda text: 100 * text.n_repeat_words > 20 * text.n_words
    ),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > text.count("\n") + 1),
    Rule(
        "one_word_stuffed", lambda text: text.n_top_word > max(10, 0.3 * text.n_words)
    ),
    Rule("symbols", lambda text: text.n_symbols > max(2, 0.1 * text.n_words)),
    Rule("mostly_digits", lambda text: 2 * text.count("0123456789") > text.word_chars),
    Rule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    Rule("shouting", _is_mostly_uppercase),
    make_blocklist_rule("insults", INSULTS),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_column: str = "text",
    measures: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the ``METRICS`` columns listed in ``measures``.

    ``rejected_by`` is the first failed rule in the cascade. It may vary between runs if a document
    fails several rules; ``kept`` is deterministic. Null text is treated as empty, which the default
    rules reject as too short. Rows are evaluated independently, so duplicates get the same result.
    Text is not truncated, empty input yields empty output, and existing columns with the same
    names as the added ones are overwritten.
    """
    cascade = order_rules(rules, profile_rules(docs, rules, text_column, sample_size))
    metric_fields = [(name, pa.int64()) for name in measures]
    result_type = pa.struct(
        [*metric_fields, ("rejected_by", pa.string()), ("kept", pa.bool_())]
    )
    schema = (
        "".join(f"{name} long, " for name in measures)
        + "rejected_by string, kept boolean"
    )

    def evaluate_document(text: TextMetrics) -> tuple:
        failed_rule = find_first_failed_rule(text, cascade)
        return (
            *(getattr(text, name) for name in measures),
            failed_rule,
            failed_rule is None,
        )

    @arrow_udf(schema)
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_document(TextMetrics(text.as_py())) for text in texts],
            result_type,
        )

    return flatten_struct(
        docs, evaluate_batch(text_or_empty(text_column).cast("binary"))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_column: str = "text",
    sample_size: int = 2000,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    cascade = order_rules(rules, profile_rules(docs, rules, text_column, sample_size))

    @arrow_udf("boolean")
    def passes_rules(texts: pa.Array) -> pa.Array:
        mask = [
            find_first_failed_rule(TextMetrics(text.as_py()), cascade) is None
            for text in texts
        ]
        return pa.array(mask, pa.bool_())

    return docs.filter(passes_rules(text_or_empty(text_column).cast("binary")))


def find_first_failed_rule(text: TextMetrics, cascade: Sequence[Rule]) -> str | None:
    return next((rule.name for rule in cascade if rule.rejects(text)), None)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    text_column: str = "text",
    sample_size: int = 2000,
) -> RuleProfile:
    """Profile every rule on the executors using a random sample of about ``sample_size`` rows."""
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names):
        raise ValueError("Every rule needs a name of its own.")
    result_type = pa.struct(
        [("fired", pa.list_(pa.string())), ("seconds", pa.list_(pa.float64()))]
    )

    def profile_document(data: bytes) -> tuple[list[str], list[float]]:
        failed_rules, durations = [], []
        for rule in rules:
            start_time = time.thread_time()
            if rule.rejects(TextMetrics(data)):
                failed_rules.append(rule.name)
            durations.append(time.thread_time() - start_time)
        return failed_rules, durations

    @arrow_udf("fired array<string>, seconds array<double>")
    def profile_batch(texts: pa.Array) -> pa.Array:
        return pa.array([profile_document(text.as_py()) for text in texts], result_type)

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    total_seconds = array(*(F.sum(col("trial.seconds")[i]) for i in range(len(rules))))
    # Collects at most one row per sampled document to the driver.
    groups = (
        docs.sample(fraction, seed=0)
        .select(profile_batch(text_or_empty(text_column).cast("binary")).alias("trial"))
        .groupBy("trial.fired")
        .agg(F.count("*").alias("documents"), total_seconds.alias("seconds"))
        .collect()
    )
    n_sampled = max(sum(group.documents for group in groups), 1)
    return RuleProfile(
        {
            name: sum(g.seconds[i] for g in groups) / n_sampled
            for i, name in enumerate(names)
        },
        {frozenset(group.fired): group.documents for group in groups},
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules greedily by additional rejections per second, breaking ties by lower cost."""
    outcomes, remaining_rules, cascade = dict(profile.outcomes), list(rules), []

    def score_rule(rule: Rule) -> tuple[float, float]:
        cost = max(profile.seconds[rule.name], 1e-9)
        return (
            sum(count for failed, count in outcomes.items() if rule.name in failed)
            / cost,
            -cost,
        )

    while remaining_rules:
        best = max(remaining_rules, key=score_rule)
        remaining_rules.remove(best)
        cascade.append(best)
        outcomes = {
            failed: count
            for failed, count in outcomes.items()
            if best.name not in failed
        }
    return cascade
