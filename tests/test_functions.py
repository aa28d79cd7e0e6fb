"""Tests for column functions using hand-picked values. Names and contact details are synthetic."""

from __future__ import annotations

import hashlib
import random
import string
from datetime import date, datetime
from decimal import Decimal, localcontext
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from tests.support import frame, settings
from tillhouse.functions import arithmetic, dates, keys, parsing, text

PARSING_CASES = {
    "number": (
        parsing.read_number,
        {
            "1.005": Decimal("1.01"),
            " -1.005 ": Decimal("-1.01"),
            "+.5": 0.5,
            "2e3": 2000,
        },
        ["$5", "1,000", "NaN", "5\t", "5\n", "٣", "1e16", "1e999999999", "1 2", "."],
    ),
    "whole": (
        parsing.read_whole,
        {"12.7": 13, "-2.5": -3, "9223372036854775807": 2**63 - 1},
        ["9223372036854775808", "3 approx"],
    ),
    "money": (
        parsing.read_money,
        {" $1,204.50 ": Decimal("1204.5"), "-$3": -3, "$ 90": 90},
        ["$", "(3.00)", "€5", "USD 5"],
    ),
    "weight": (
        parsing.read_weight,
        {"1.255KG": Decimal("1.26")},
        ["1-2 kg", "approx. 0.3 kg"],
    ),
    "time": (
        parsing.read_time,
        {
            "2024-02-29": datetime(2024, 2, 29),
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            "2024-05-01T23:59:59.25-05:00": datetime(2024, 5, 1, 23, 59, 59, 250000),
        },
        [
            "2023-02-29",
            "2024-02",
            "05/31/2024",
            "2024-05-01T24:00:00",
            "2024-5-1",
            "0000-01-01",
        ],
    ),
    "email": (
        parsing.read_email,
        {" Ann.Lee@Mail.Example ": "ann.lee@mail.example"},
        ["x@bccc", "a@b.c", "a@mail.example\n", "é@mail.example"],
    ),
    "phone": (
        parsing.read_phone,
        {"555.010.0123": "(555) 010-0123", "+1 155 010 0123": "(155) 010-0123"},
        ["25550100123", "0100123"],
    ),
    "postal": (
        parsing.read_postal_code,
        {" 12345-6789": "12345-6789"},
        ["1234", "12345\n"],
    ),
    "file date": (
        parsing.date_in_name,
        {"p/p_2024-07-07_2024-08-08.json": date(2024, 7, 7)},
        ["p/latest.json", "p/2024-02-30_2024-03-01.json"],
    ),
}

TEXT_FORMAT_CASES = [
    (
        text.title_case,
        " mary-JANE o'neil a_b.c x=y\tz é",
        "Mary-Jane O'neil A_B.C X=y\tZ É",
    ),
    (text.title_case, "no\u00a0break", "No\u00a0break"),
    (
        partial(text.title_case, marks=text.NAME_PUNCTUATION),
        "o'NEL-varo*",
        "O'nel-Varo",
    ),
    (partial(text.title_case, marks=text.NAME_PUNCTUATION), "* ann *", " Ann "),
    (text.pascal_case, "kids' toys & games", "KidsToysGames"),
    (text.upper_case, " crème ", "CRÈME"),
]


def evaluate(spark, function, values, column_type="string"):
    input_df = frame(spark, [(value,) for value in values], f"value {column_type}")
    return input_df.select(function(col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("read", "readable", "unreadable"), PARSING_CASES.values(), ids=PARSING_CASES
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    spark, read, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([None, "", "  ", *unreadable])}
    assert dict(zip(expected, evaluate(spark, read, expected))) == expected


def test_flags_are_never_null(spark):
    flags = evaluate(
        spark, parsing.read_flag, [" YES ", "1", "on", "no", "2", "", None]
    )
    assert flags == [True, True, True, False, False, False, False]


@pytest.mark.parametrize(("spell", "raw", "standard"), TEXT_FORMAT_CASES)
def test_text_formatters_preserve_nulls_and_empty_strings(spark, spell, raw, standard):
    assert evaluate(spark, spell, [raw, None, ""]) == [standard, None, ""]


def test_title_case_matches_python_reference(spark):
    def reference_title_case(raw: str) -> str:
        delimiters = set(string.whitespace + string.punctuation) - set("'=`")
        lowered = raw.strip(" ").lower()
        pairs = zip(" " + lowered, lowered)
        return "".join(
            char.upper() if prev in delimiters else char for prev, char in pairs
        )

    rng = random.Random(2)
    alphabet = string.printable + "éÉßǆİıΣσДд中😀\u00a0\u2028" * 3
    samples = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    assert evaluate(spark, text.title_case, samples) == [
        reference_title_case(s) for s in samples
    ]


def test_apply_discount_preserves_full_precision(spark):
    cases = [
        (Decimal("123456789012345.67890123"), Decimal("0.333333")),
        (Decimal("-0.00000001"), Decimal("0.999999")),
        (Decimal("-19.99"), Decimal("15")),
    ]
    amounts = frame(spark, cases, "amount decimal(38,8), rate decimal(18,6)")
    results = amounts.select(
        arithmetic.apply_discount(col("amount"), col("rate"))
    ).collect()
    with localcontext(prec=60):
        assert [result for (result,) in results] == [
            amount * (1 - rate) for amount, rate in cases
        ]


def test_surrogate_key_uses_placeholder_for_nulls(spark):
    def build_key(value):
        return keys.surrogate_key(value, lit(date(2024, 7, 1)))

    hash_inputs = ["P1-2024-07-01", f"{keys.NULL_KEY_PART}-2024-07-01"]
    digests = [
        hashlib.md5(hash_input.encode()).hexdigest() for hash_input in hash_inputs
    ]
    assert evaluate(spark, build_key, ["P1", None]) == digests


def test_start_of_hour_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hours = evaluate(
            spark, dates.start_of_hour, [dst_gap_timestamp], "timestamp_ntz"
        )
    assert hours == [datetime(2024, 3, 10, 2)]


def test_read_number_handles_exponents_of_any_length(spark):
    cases = {
        "1e-10000": 0,
        "1e-999999999": 0,
        " -7.5E-99999999999999999999 ": 0,
        "0e10000": 0,
        "-0.00e+99999999999999": 0,
        "5e-000000000000001": Decimal("0.5"),
        "1" + "0" * 12_000 + "e-12000": 1,
        "0." + "0" * 12_000 + "25e12001": Decimal("2.5"),
        "1e10000": None,
        "1e2147483647": None,
        "1e99999999999999999999": None,
        "0e5e5": None,
    }
    assert evaluate(spark, parsing.read_number, list(cases)) == list(cases.values())


def test_net_amount_is_exact_up_to_decimal_limit(spark):
    rng = random.Random(1)

    def rand_decimal(digits: int, scale: int) -> Decimal:
        return Decimal(f"{rng.randint(-(10**digits) + 1, 10**digits - 1)}e-{scale}")

    cases = [
        (
            rand_decimal(digits, 8),
            rng.choice([rand_decimal(6, 6), Decimal("0.5")]),
            rand_decimal(digits - 7, 2),
        )
        for digits in (9, 20, 27, 31, 37, 38)
        for _ in range(150)
    ]
    amounts = frame(
        spark, cases, "amount decimal(38,8), rate decimal(18,6), costs decimal(38,2)"
    )
    results = amounts.select(
        arithmetic.net_amount(*map(col, amounts.columns))
    ).collect()
    with localcontext(prec=60, rounding="ROUND_HALF_UP"):
        exact = [
            (a * (1 - rate) - costs).quantize(Decimal("1e-8"))
            for a, rate, costs in cases
        ]
        assert [result for (result,) in results] == [
            n if abs(n) < 10**30 else None for n in exact
        ]
