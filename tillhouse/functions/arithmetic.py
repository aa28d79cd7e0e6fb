"""Ratios and exact monetary arithmetic.

Feeds may contain extreme values. Multiplication returns null on overflow instead of raising an
error, so that one bad record cannot fail a run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    lit,
    pmod,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from tillhouse.functions.arrays import bind

MONEY_TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 times the quotient as a double, or null if the denominator is not positive."""
    return ratio(numerator.cast("double") * 100, denominator)


def extended_amount(quantity: Column | str, price: Column | str) -> Column:
    """Multiply quantity by price, exact to the cent."""
    return try_multiply(quantity, price).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts, returning null if all inputs are null."""
    return try_sum(amount).cast(MONEY_TOTAL_TYPE)


def add_decimals(left: Column, right: Column, scale: int) -> Column:
    """Add two decimals, preserving all 38 digits of precision.

    Spark reduces the scale by one when adding two maximum-precision decimals. To avoid this, use a
    narrower type when the operands fit. Otherwise, add their unscaled integer values, which have no
    fractional digits to lose.
    """

    def shift_decimal_point(value: Column, places: int, result_type: str) -> Column:
        return concat(value.try_cast("string"), lit(f"e{places}")).try_cast(result_type)

    narrow_type = f"decimal(37,{scale})"
    unscaled_sum = try_add(
        *(shift_decimal_point(value, scale, "decimal(38,0)") for value in (left, right))
    )
    wide_sum = shift_decimal_point(unscaled_sum, -scale, f"decimal(38,{scale})")
    return coalesce(left.try_cast(narrow_type) + right.try_cast(narrow_type), wide_sum)


def sum_decimals(values: Column, scale: int) -> Column:
    """Return the exact sum of an array of decimals, or 0 if the array is empty."""
    zero = lit(0).cast(f"decimal(38,{scale})")
    return aggregate(values, zero, lambda acc, x: add_decimals(acc, x, scale))


def apply_discount(amount: Column, rate: Column) -> Column:
    """Compute ``amount * (1 - rate)`` exactly, for amounts of scale 8 and rates of scale 6.

    Spark rounds the product of high-precision decimals to scale 6, so the integer and fractional
    parts are multiplied separately. The integer part is unaffected by that rounding, and the
    fractional part is narrow enough to multiply exactly. The result has scale 14, which leaves 22
    integer digits.
    """
    integer_term, fraction_term = _discounted_parts(amount, rate)
    return (integer_term.try_cast("decimal(36,14)") + fraction_term).try_cast(
        "decimal(36,14)"
    )


def net_amount(amount: Column, rate: Column, costs: Column) -> Column:
    """Compute ``amount * (1 - rate) - costs``, rounded once to scale 8, for results below 1e30."""
    integer_term, fraction_term = _discounted_parts(amount, rate)

    def add_fraction(subtotal: Column) -> Column:
        # Rounding depends on the sign, so add the fraction to a value with the subtotal's sign.
        clamped = greatest(least(subtotal, lit(10**18)), lit(-(10**18))).cast(
            "decimal(25,6)"
        )
        rounded = (clamped.cast("decimal(33,14)") + fraction_term).cast("decimal(28,8)")
        return add_decimals(subtotal - clamped, rounded, 8)

    return bind(try_subtract(integer_term, costs), add_fraction)


def _discounted_parts(amount: Column, rate: Column) -> tuple[Column, Column]:
    fraction = pmod(amount, lit(1)).cast("decimal(8,8)")
    return try_multiply(floor(amount), 1 - rate), fraction * (1 - rate)
