"""Tests for parsing regular JSON documents without VARIANT. Corrupted documents are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from tests.support import frame, rows
from tillhouse.sources import records
from tillhouse.sources.feeds import ORDERS, Feed

VALUES = [
    *(
        "null",
        "true",
        "0",
        "-0",
        "7",
        "1.50",
        "0.0001",
        "12345678.5",
        "1E3",
        "9" * 30,
        "[]",
        "{}",
    ),
    *(
        '""',
        '" a "',
        '"é\\u00e9\\ud83d\\ude00😀"',
        '"\\ud800"',
        '"a\\"1.0,"',
        '"a\\\\"',
    ),
    *(
        '"[1.0]"',
        '"{\\"b\\":1,\\"a\\":2}"',
        '"\\u005b1, 2]"',
        '"\\u007B }"',
        '"\x7f#=\x7f1"',
    ),
    *('{"b": 1.50, "a": [-0, "\\n\\ud800😀"], "b": 2e0}', "[1, null]"),
    *('[{"quantity": 2.0}, null]', '"1.0"'),
]


def test_regular_document_bypasses_variant_parser(spark, monkeypatch):
    monkeypatch.setattr(records, "_parsed", lambda text: lit(None).cast("variant"))
    text = '{"orders_data": [{"order_id": "a\\"", "order_items": [{"unit_price": 1.50}]}, null]}'
    feed = Feed(ORDERS.name, ORDERS.id_field, ORDERS.fields)
    parsed = records.read_records(frame(spark, [(text,)], "raw_data string"), feed)
    fields = parsed.select(
        "position", "record.order_id", "record.order_items.unit_price"
    )
    assert rows(fields) == [(1, 'a"', ["1.50"]), (2, None, None)]


@pytest.mark.parametrize("damaged", [False, True])
def test_text_parser_matches_variant_parser(spark, damaged):
    rng = random.Random(3)
    templates = [
        '{"orders_data": [{"order_id": %s, "order_items": [{"quantity": %s}]}]}',
        '{"other": %s, "orders_data": [{"order_id": "A", "order_id": %s, "Store_id": 1}]}',
        '{"orders_data": [{"order_items": [%s]}, {"order_items": %s, "store_id": "S"}]}',
        '{"orders_data": [%s, {"tax_amount": %s}]}',
        '{"orders_data": [{"order_id": %s}], "orders_data": %s}',
        '[{"orders_data": [{"order_id": %s}]}, %s]',
        '{"orders_data": [{"order_id": %s}]}, %s',
        '{"orders_data": [{"order_id": %s}]}], "other": [%s',
        '{"orders_data": [{"order_id": %s}]}]} %s',
    ]

    def make_document() -> str:
        text = rng.choice(templates) % tuple(rng.choices(VALUES, k=2))
        offset = rng.randrange(len(text))
        noise = rng.choice([*"\"\\,:[]{}'0.e \t\0\ufeff", ""])
        return (
            text[:offset] + noise + text[offset + rng.randrange(2) :]
            if damaged
            else text
        )

    documents = frame(
        spark, [(None,), *((make_document(),) for _ in range(4000))], "raw_data string"
    )
    paths = tuple(ORDERS.fields)
    actual = records._text_records(ORDERS, paths)
    expected = records._variant_records(ORDERS, paths)
    assert rows(documents.filter(~actual.eqNullSafe(expected))) == []
