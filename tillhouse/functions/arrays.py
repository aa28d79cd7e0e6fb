"""Array functions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression referenced inside a higher-order function is otherwise re-evaluated per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_sums(array_col: Column) -> Column:
    """Compute an array's prefix sums in log n passes; pass k adds the value 2^k positions back."""

    def apply_scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    def accumulate(values: Column) -> Column:
        num_passes = ceil(log2(size(values) + 1)).cast("int")
        return aggregate(indices(num_passes), values, apply_scan_step)

    return bind(array_col, accumulate)
