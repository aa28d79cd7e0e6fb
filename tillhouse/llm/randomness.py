"""Statistical tests of whether a token was drawn at random from its encoding's alphabet.

All tests are column expressions that run in time linear in the token's length.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    create_map,
    exp,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pi,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tillhouse.functions.arrays import bind, indices

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "_-",
    "mixed_base64": _BASE62 + "+/_-",
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[^0-9A-Z]")


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the token, or null if none does.

    Letter-only tokens are treated as base62, so that a word's single case and lack of digits count
    as evidence against randomness. A smaller alphabet would hide that evidence.
    """
    encoding = when(token.rlike("^[A-Za-z]+$"), "base62")
    for name, alphabet in ENCODINGS.items():
        encoding = encoding.when(token.rlike(f"^[{alphabet}]+$"), name)
    return encoding


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return each test's p-value under the null hypothesis of uniform, independent symbols.

    ``symbols`` and ``classes`` are chi-squared tests of uniformity, over individual symbols and
    over character classes (digits, uppercase, other). ``runs`` is a runs test on the lower and
    upper halves of the alphabet, and ``serial`` tests lag-1 serial correlation.
    """
    alphabets = create_map(*(lit(item) for pair in ENCODINGS.items() for item in pair))

    def run_tests(alphabet: Column) -> Column:
        base = length(alphabet).cast("double")
        centred = transform(
            split(token, ""), lambda symbol: position(symbol, alphabet) - (base + 1) / 2
        )
        return bind(
            centred,
            lambda values: struct(
                _symbol_uniformity_p_value(token, alphabet).alias("symbols"),
                _class_uniformity_p_value(token, alphabet).alias("classes"),
                _runs_p_value(values).alias("runs"),
                _serial_correlation_p_value(values, base).alias("serial"),
            ),
        )

    return bind(alphabets[encoding], run_tests)


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values with the Bonferroni correction, which is valid for dependent tests."""
    return bind(
        run_randomness_tests(token, encoding),
        lambda p: least(
            lit(1.0), 4 * least(p["symbols"], p["classes"], p["runs"], p["serial"])
        ),
    )


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test on symbol frequencies.

    Most expected counts are below 1, so the tail is fitted to the statistic's exact moments.
    """
    n = octet_length(token).cast("double")
    k = length(alphabet).cast("double")
    sum_of_squares = _array_sum(
        split(alphabet, ""),
        lambda symbol: F.pow(n - octet_length(replace(token, symbol)), 2),
    )
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / (n * n)
    z_score = (sum_of_squares * k / n - n - (k - 1)) / sqrt(variance)
    return bind(
        8 * F.pow(variance, 3) / F.pow(third_moment, 2),
        lambda dof: _chi_squared_tail(dof + z_score * sqrt(2 * dof), dof),
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    def count_class(class_pattern: str) -> Column:
        probability = regexp_count(alphabet, lit(class_pattern)) / length(alphabet)
        return struct(
            regexp_count(token, lit(class_pattern)).alias("seen"),
            (probability * octet_length(token)).alias("due"),
        )

    return bind(
        F.filter(array(*map(count_class, _CHARACTER_CLASSES)), lambda x: x["due"] > 0),
        lambda class_counts: _chi_squared_tail(
            _array_sum(
                class_counts, lambda x: F.pow(x["seen"] - x["due"], 2) / x["due"]
            ),
            greatest(size(class_counts) - 1, lit(1)),
        ),
    )


def _runs_p_value(values: Column) -> Column:
    n_pairs = size(values) - 1
    sign_changes = _array_sum(
        indices(n_pairs), lambda i: (values[i] * values[i + 1] < 0).cast("double")
    )
    deviation = greatest(F.abs(sign_changes - n_pairs / 2) - 0.5, lit(0.0))
    return 2 * _normal_tail(deviation / sqrt(n_pairs / 4))


def _serial_correlation_p_value(values: Column, base: Column) -> Column:
    n_pairs = size(values) - 1
    sum_of_products = _array_sum(indices(n_pairs), lambda i: values[i] * values[i + 1])
    return 2 * _normal_tail(
        F.abs(sum_of_products) / ((base * base - 1) / 12 * sqrt(n_pairs))
    )


def _array_sum(items: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0.0), lambda acc, item: acc + func(item))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty (1931) cube-root method."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the upper tail probability of the standard normal distribution.

    Uses Börjesson and Sundberg (1979), whose relative error stays below 0.3% far into the tail.
    """

    def approximate_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / sqrt(2 * pi())
        tail_probability = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    return bind(z_score, approximate_tail)
