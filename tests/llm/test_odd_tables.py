"""Operator contract tests for nulls, duplicate rows, column name collisions and empty tables."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import executed_plans, frame, rows
from tillhouse.llm import bpe
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.html_extraction import extract_text, train_without_labels
from tillhouse.llm.language_id import identify_language, train_filters
from tillhouse.llm.line_dedup import remove_boilerplate
from tillhouse.llm.quality_rules import apply_rules
from tillhouse.llm.queries import default_tokenizer
from tillhouse.llm.secret_scan import scan_secrets
from tillhouse.llm.sharding import ShardTree, assign_shards

# Column names the operators use internally, plus one that requires quoting.
PASSTHROUGH_COLUMNS = [
    "Row",
    "found",
    "fields",
    "run",
    "first_slot",
    "words",
    "line",
    "count",
    "a.b",
]


def decontaminate(docs):
    items = [(1, prose(1, 20), 0)]
    benchmark = frame(docs.sparkSession, items, "item_id long, text string, at int")
    return find_contamination(docs, benchmark)


OPERATORS = {
    "shard": partial(assign_shards, tree=ShardTree.regular(2, 2, 2)),
    "secrets": scan_secrets,
    "contaminated": decontaminate,
    "kept": apply_rules,
    "n_lines_removed": remove_boilerplate,
    "token_ids": lambda docs: bpe.encode(docs, default_tokenizer()),
    "lang_pred": lambda docs: identify_language(docs, train_filters(docs)),
    "text": lambda docs: extract_text(
        docs, train_without_labels(docs, "text", layouts=9), "text"
    ),
}


@pytest.fixture
def odd_docs(spark):
    data = [(i, text, "en", "site") for i, text in enumerate(EDGE_CASE_TEXTS)]
    data += [(None, None, None, None), (None, "x", None, None)] + [
        (1, prose(1, 30), "en", "b")
    ] * 2
    docs = frame(spark, data, "doc_id long, text string, lang string, source string")
    invalid_utf8_df = docs.limit(1).withColumn(
        "text", lit(b"caf\xe9 \xff au lait").cast("string")
    )
    return docs.union(invalid_utf8_df).withColumns(
        {name: lit("mine") for name in PASSTHROUGH_COLUMNS}
    )


@pytest.mark.parametrize("output", OPERATORS)
def test_output_is_non_null_and_passthrough_columns_are_preserved(odd_docs, output):
    docs = (
        odd_docs
        if output == "text"
        else odd_docs.withColumn(output, lit(None).cast("date"))
    )
    result = OPERATORS[output](docs).toArrow()
    preserved_columns = ["doc_id", "lang", "source", *PASSTHROUGH_COLUMNS]
    assert result.column_names[: len(docs.columns)] == docs.columns
    assert rows(result, *preserved_columns) == rows(docs, *preserved_columns)
    assert result[output].null_count == 0


@pytest.mark.parametrize("output", OPERATORS)
def test_empty_input_returns_empty_result(odd_docs, output):
    assert rows(OPERATORS[output](odd_docs.limit(0)), output) == []


@pytest.mark.parametrize(
    "output", ["shard", "secrets", "contaminated", "n_lines_removed"]
)
def test_native_operators_do_not_use_python_udfs(spark, odd_docs, output):
    with executed_plans(spark) as plans:
        OPERATORS[output](odd_docs).select(output).collect()
    assert plans
    assert not [
        plan
        for plan in plans
        for marker in ("Python", "InArrow", "Pandas")
        if marker in plan
    ]
