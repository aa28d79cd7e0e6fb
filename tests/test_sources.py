"""Tests for reading files and parsing documents. The malformed documents are synthetic."""

from __future__ import annotations

import gzip
import io
import json
import os
import random

import pytest

from tests.support import make_log_row, frame, rows, write_logs
from tillhouse.plans.models import silver_orders, silver_products_history
from tillhouse.quality.monitors import feed_schema_drift
from tillhouse.quality.records import (
    bad_input_quarantine,
    feed_records_flatten,
    snapshot_current_state,
)
from tillhouse.sources.feeds import PRODUCTS, STORES
from tillhouse.sources.records import read_records, with_document

DEEPLY_NESTED_JSON = '{"a\\"]":[1.50,' * 600 + "null" + "]}" * 600


def write_file(root, name: str, text: str, mtime: int = 1_700_000_000) -> None:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, "utf-8")
    os.utime(path, (mtime, mtime))


def test_parses_only_fully_valid_json(spark):
    valid = ['{"a": 1}', " [] \n", "null", '"text"', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        "[01]",
    ]
    valid += [
        DEEPLY_NESTED_JSON,
        "[" * 50_000 + "]" * 50_000,
        "9" * 1100,
        "[-0, 1E400]",
    ]
    invalid += [
        DEEPLY_NESTED_JSON[:-1],
        DEEPLY_NESTED_JSON.replace("null", "nul"),
        DEEPLY_NESTED_JSON.replace("null", "1 2"),
        DEEPLY_NESTED_JSON + ",1",
    ]
    invalid += ["{1.50: 2}", "[01.50]", "[1.50.0]", "[1e]", "[.50]", '1], "other": [2']
    raw_documents = frame(
        spark, [(text,) for text in valid + invalid], "raw_data string"
    )
    documents = with_document(raw_documents)
    parseable = documents.filter(documents.document.isNotNull()).select("raw_data")
    assert rows(parseable) == sorted((text,) for text in valid)


def test_fields_are_strings_and_non_object_elements_keep_their_position(spark):
    elements = [
        {"name": True, "size": 12},
        None,
        [1],
        {"name": {"z": 1, "a": [None]}, "Size": 1},
    ]
    documents = frame(
        spark, [(json.dumps({"products_data": elements}),)], "raw_data string"
    )
    records = read_records(documents, PRODUCTS)
    assert rows(records.select("position", "record.name", "record.size")) == [
        (1, "true", "12"),
        (2, None, None),
        (3, None, None),
        (4, '{"a":[null],"z":1}', None),
    ]


def test_string_fields_preserve_number_formatting(spark):
    record = r'{"size" : 10.50, "name": 1E3, "color": "\"size\": 2.0", "dimensions": {"size": 5}}'
    documents = frame(spark, [(f'{{"products_data": [{record}]}}',)], "raw_data string")
    parsed = read_records(documents, PRODUCTS).select("record.*")
    assert rows(parsed, "size", "name", "color", "dimensions") == [
        ("10.50", "1E3", '"size": 2.0', '{"size":5}')
    ]


def test_top_level_and_nested_numeric_literals_are_preserved(spark):
    rng = random.Random(1)
    integer_parts = ["0", "7", "10", "123456789012345678", "9" * 19, "9" * 45]
    fractional_parts = [
        "",
        "",
        ".0",
        ".5",
        ".50",
        ".000001",
        ".0000001",
        ".123456",
        "." + "3" * 40,
    ]
    exponents = ["", "", "", "e3", "E+03", "e-400"]
    parts = (["", "-"], integer_parts, fractional_parts, exponents)
    numbers = sorted({"".join(map(rng.choice, parts)) for _ in range(900)})
    template = '{"product_id"%s: N, "dimensions": {"weight": N, "size": "N", "all": [N, {"x": N}]}}'
    records = ",".join(template.replace("N", number) % (" " * 18) for number in numbers)
    documents = frame(
        spark, [(f'{{"products_data": [{records}]}}',)], "raw_data string"
    )
    parsed = read_records(documents, PRODUCTS).select(
        "record.product_id", "record.dimensions"
    )
    expected_template = '{"all":[N,{"x":N}],"size":"N","weight":N}'
    assert rows(parsed) == [
        (number, expected_template.replace("N", number)) for number in numbers
    ]


def test_numeric_ids_differing_only_in_formatting_remain_distinct(spark, tmp_path):
    def make_log_rows(feed: str, template: str) -> list[dict]:
        records = ",".join(template.replace("ID", number) for number in ("1.10", "1.1"))
        return [
            make_log_row(
                feed, f'{{"{feed}_data": [{records}]}}', "2024-05-01", "2024-05-01"
            )
        ]

    orders = make_log_rows(
        "orders",
        '{"order_id": ID, "order_items": [{"quantity":2.0, "unit_price":1e1}]}',
    )
    products = make_log_rows(
        "products", '{"product_id": ID, "dimensions": {"w": 1.50, "h": 10.0}}'
    )
    source = write_logs(tmp_path, orders=orders, products=products)
    ids = ["1.1", "1.10"]
    assert rows(silver_orders(spark, source), "order_id", "total_amount") == [
        (n, 20) for n in ids
    ]
    history = rows(silver_products_history(spark, source), "product_id", "dimensions")
    assert history == [(number, '{"h":10.0,"w":1.50}') for number in ids]
    for job in (feed_records_flatten, snapshot_current_state):
        assert rows(
            job(spark, source).filter("feed = 'products'"), "entity_id", "payload"
        ) == [
            (n, f'{{"dimensions":{{"h":10.0,"w":1.50}},"product_id":{n}}}') for n in ids
        ]


def test_no_job_drops_records_with_deep_nesting_or_long_numbers(spark, tmp_path):
    records = [
        f'{{"extra":{DEEPLY_NESTED_JSON},"store_id":"A"}}',
        f'{{"n":{"9" * 1100},"store_id":"B"}}',
    ]
    text = f'{{"stores_data": [{", ".join(records)}]}}'
    log_rows = [
        make_log_row("stores", *file, "2024-05-01")
        for file in [(text, "a"), (text[:-1], "b")]
    ]
    source = write_logs(tmp_path, stores=log_rows)
    flattened = rows(feed_records_flatten(spark, source), "entity_id", "payload")
    assert flattened == list(zip("AB", records))
    assert rows(bad_input_quarantine(spark, source), "source_file") == [("b",)]
    drift = feed_schema_drift(spark, source).filter("json_type <> 'number'")
    counts = dict(rows(drift, "path", "value_count"))
    assert (counts["store_id"], counts["extra" + '.a"][]' * 600]) == (2, 1)


MIXED_VALUES = [
    ('{"a": "} {\\"b\\": [", "c": "} {"}', "\n"),
    ('{\n  "a": [\n    {\n      "b": 1\n    },\n{"b": 2}\n  ]\n}', "\r\n\n"),
    ('{"a": 1}', ""),
    ('{"a": 1}', " "),
    ("{}", " "),
    ('[{"a": 1}, {"a": "é"}]', " "),
    ("12", " "),
    ('"text {"', "\n"),
    ('{"cut": "in a str', "\n"),
    ('{"cut": [1,', "\n"),
    ('{"whole": true}', "\n"),
    ("not JSON at all", "\n"),
    ('{"long": "' + "x" * 700 + '"}', "\n"),
    ('{\n  "cut":', ""),
]
EDGE_CASE_LINES = [
    ("a", "\r\n"),
    ("", "\n"),
    ("b" * 600, "\r"),
    ("c", "\r\n"),
    ("", "\r"),
    ("end", ""),
]
