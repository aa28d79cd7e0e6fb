"""Small fuzzed feeds with frequent ties, missing data, duplicate deliveries and type mismatches.

All names, contact details and corrupted text are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, timedelta

from tests.support import make_log_row
from tillhouse.sources.feeds import FEEDS, Feed

INVALID_VALUES = [None, "", "  ", "N/A", True, 7, [], [1, "x"], {"a": 1}, "1\t", " 5"]
DAYS = [
    date(2024, 3, 20) + timedelta(n)
    for n in (0, 13, 14, 50, 80, 103, 104, 105, 150, 192)
]
TIMES = [
    "",
    "",
    "T04:59:59",
    " 05:00:00",
    "T12:00:00.250Z",
    "T21:59:59-05:00",
    "T24:00:00",
]
NUMBERS = [
    0,
    1,
    2,
    3,
    5,
    8,
    -1,
    12.5,
    "2.5",
    "-2.5",
    " 4 ",
    "+1",
    "1e1",
    ".5",
    "0.005",
    "1e30",
]
VALUES_BY_KIND = {
    "text": [
        "o'NEL-varo*",
        " kids' toys ",
        "KIDS' TOYS",
        "* émile=x`y\tz_w\nq",
        "ÀB.ç/ДОМ [3]",
        "***",
        "1 elm st,  port vale, tx, 12345-6789, usa, extra",
        "2 oak rd, lume",
    ],
    "number": [*NUMBERS, 0.15, 0.333333, "$5", 5000, 10000, 10000.01],
    "whole": NUMBERS,
    "money": [*NUMBERS, 19.99, "$1,204.50", "$ 90", "100", "(3.00)", "$"],
    "flag": [True, False, " Y ", "on", 1, "no"],
    "email": [
        *(f"p{n}@mail.example" for n in range(14)),
        " P1@Mail.Example ",
        "x@y",
        "a@b.co\n",
    ],
    "phone": [
        *(f"1-555-010-00{n:02}" for n in range(14)),
        5550100001,
        "25550100001",
        "0100",
    ],
    "postal": ["12345", 54321, " 12345-6789", "1234", "12345\n"],
}
VALUES_BY_FIELD = {
    "order_status": ["Completed", " DELIVERED ", "completed", "Delivered", "Returned"],
    "weight": ["1.5 kg", "0.125KG", "1-2 kg", "light", 2],
    "technical_specs": [{"z": 1, "a": {"y": [1], "b": None}}, "model_no=X-1; ±3%"],
    "target_audience": ["students", "STUDENTS*", "families"],
    "birth_date": [f"{2024 - age}-12-31" for age in (17, 18, 35, 36, 55, 56)],
    "start_date": ["0001-01-01", *map(str, DAYS[:7])],
    "end_date": ["9999-12-31", *map(str, DAYS[4:])],
}
ID_COUNTS = {"order": 150, "customer": 25, "product": 7, "campaign": 9}


def generate_fuzzed_logs(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {feed.name: _generate_log(rng, feed) for feed in FEEDS}


def _generate_log(rng: random.Random, feed: Feed) -> list[dict]:
    log = []
    for _ in range(140 if feed.name in ("orders", "products") else 40):
        day = rng.choice(DAYS)
        file_prefix = rng.choice(
            [day] * 12 + ["latest", "2024-02-30", f"é {day} 100%+"]
        )
        arrival_date = day + timedelta(rng.choice([1, 1, 2, 14, 15, 70]))
        row = make_log_row(
            feed.name,
            _generate_document(rng, feed),
            f"{feed.name}/{file_prefix}_{rng.choice('aB')}.json",
            f"{arrival_date} 00:00:{len(log) % 60:02}.{len(log):06}",
            rng.choice([1, 2, 10]),
        )
        log += [row] * rng.choice([1, 1, 1, 2])
    return log


def _generate_document(rng: random.Random, feed: Feed) -> list | str | None:
    records = [
        _maybe_invalid_value(rng, lambda: _generate_record(rng, feed))
        for _ in range(rng.randrange(9))
    ]
    if rng.random() < 0.9:
        return records
    text = json.dumps({feed.table: records}, indent=1)
    invalid_root_docs = [
        json.dumps({feed.table: root}) for root in (None, "none", {"a": 1})
    ]
    return rng.choice(
        [
            None,
            "",
            " ",
            "null",
            text,
            text[:-2],
            text + "}",
            text * 2,
            *invalid_root_docs,
        ]
    )


def _generate_record(rng: random.Random, feed: Feed, prefix: str = "") -> dict:
    relative_paths = [
        path.removeprefix(prefix) for path in feed.fields if path.startswith(prefix)
    ]
    record = {}
    for key in dict.fromkeys(path.partition(".")[0] for path in relative_paths):
        if rng.random() < 0.96:
            value = _maybe_invalid_value(
                rng, lambda key=key: _generate_field_value(rng, feed, prefix + key)
            )
            record[key.removesuffix("[]")] = value
    if rng.random() < 0.02:
        record["Extra.key"] = {"deep": [[{"deeper": {"deepest": [None, {}]}}], 1.5]}
    return record


def _generate_field_value(rng: random.Random, feed: Feed, path: str) -> object:
    def generate_nested_record() -> dict:
        return _generate_record(rng, feed, f"{path}.")

    if path.endswith("[]"):
        return [
            _maybe_invalid_value(rng, generate_nested_record)
            for _ in range(rng.randrange(7))
        ]
    if path not in feed.fields:
        return generate_nested_record()
    name = path.rpartition(".")[2]
    kind = feed.fields[path].name
    if name in VALUES_BY_FIELD:
        return rng.choice(VALUES_BY_FIELD[name])
    if kind == "id":
        entity = "store" if name == "work_location" else name.removesuffix("_id")
        entity_id = f"{entity.upper()}{rng.randrange(ID_COUNTS.get(entity, 5))}"
        return rng.choice([entity_id] * 12 + [f" {entity_id} ", entity_id.lower()])
    if kind in ("date", "time"):
        day = rng.choice(DAYS * 3 + ["2024-02-30", "05/31/2024", "2024-05"])
        return f"{day}{rng.choice(TIMES)}"
    return rng.choice(VALUES_BY_KIND[kind])


def _maybe_invalid_value(
    rng: random.Random, value_factory: Callable[[], object]
) -> object:
    return value_factory() if rng.random() < 0.94 else rng.choice(INVALID_VALUES)
