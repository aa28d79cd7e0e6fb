"""Parse typed values from raw strings. Malformed input returns null instead of raising an error.

Spark's casts are more lenient than the feed formats allow (``2024-02`` would be a date, and a
number could end in a tab), so each parser first validates the format of the entire string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

# Accepted formats. Zero is parsed without its exponent. Any other number with an exponent of ten
# or more digits either overflows or underflows to zero.
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_ZERO_PATTERN = r"[+-]?(?:0++\.?0*+|\.0++)(?=[eE])"
_NUMBER_PATTERN = rf"({_ZERO_PATTERN}|{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,9}})?+(?![eE]))(?:[eE][+-]?\d++)?"
_NEGATIVE_EXPONENT_PATTERN = rf"{_MANTISSA_PATTERN}[eE]-(\d++)"
_MAX_DECIMAL_PLACES = 38
_TIMESTAMP_PATTERN = (
    r"((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d:\d\d)?"
)
_EMAIL_PATTERN = r"([a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,})"
_POSTAL_CODE_PATTERN = r"(\d{5}(?:-\d{4})?)"
_TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")


def read_number(text: Column, scale: int = 2, precision: int = 18) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on overflow."""
    # Rounding 1e-999999999 would hang, so detect underflow from the exponent before casting.
    abs_exponent = _extract_full_match(text, _NEGATIVE_EXPONENT_PATTERN).try_cast(
        "double"
    )
    is_underflow = text.contains("-") & (
        abs_exponent > length(text) + _MAX_DECIMAL_PLACES
    )
    number = when(is_underflow, "0").otherwise(
        _extract_full_match(text, _NUMBER_PATTERN)
    )
    return number.try_cast(f"decimal({precision},{scale})")


def read_whole(text: Column) -> Column:
    """Parse a number and round it to a bigint, so ``12.7`` becomes 13."""
    return read_number(text, scale=0, precision=19).try_cast("bigint")


def read_money(text: Column) -> Column:
    """Parse an amount that may contain dollar signs and thousands separators."""
    return read_number(replace(replace(text, lit("$")), lit(",")))


def read_weight(text: Column) -> Column:
    """Parse the numeric part of a weight such as ``1.5 kg``."""
    return read_number(regexp_replace(text, r"[^0-9.\-]", ""), precision=10)


def read_time(text: Column) -> Column:
    """Parse an ISO date or timestamp as the source's local time, ignoring any time zone suffix."""
    return _extract_full_match(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def read_date(text: Column) -> Column:
    return read_time(text).cast("date")


def read_flag(text: Column) -> Column:
    """Return true for common truthy strings and false for anything else, including null."""
    return coalesce(lower(trim(text)).isin(*_TRUE_VALUES), lit(False))


def read_email(text: Column) -> Column:
    return nullif(_extract_full_match(lower(text), _EMAIL_PATTERN), lit(""))


def read_postal_code(text: Column) -> Column:
    """Parse a US ZIP or ZIP+4 code."""
    return nullif(_extract_full_match(text, _POSTAL_CODE_PATTERN), lit(""))


def read_phone(text: Column) -> Column:
    """Normalize a US phone number, with or without country code, to ``(XXX) XXX-XXXX``."""
    digits = regexp_extract(regexp_replace(text, r"\D", ""), r"^1?(\d{10})$", 1)
    return regexp_replace(
        nullif(digits, lit("")), r"(\d{3})(\d{3})(\d{4})", "($1) $2-$3"
    )


def date_in_name(path: Column | str) -> Column:
    """Parse the first ``YYYY-MM-DD`` in a file path. Return null if it is missing or invalid."""
    return read_date(regexp_extract(path, r"\d{4}-\d\d-\d\d", 0))


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return group 1 of a full match, ignoring surrounding spaces, or else an empty string."""
    return regexp_extract(text, rf"^ *+{pattern} *+\z", 1)
