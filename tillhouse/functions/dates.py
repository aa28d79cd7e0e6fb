"""Date and ``timestamp_ntz`` helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    hour,
    lit,
    sequence,
    timestamp_add,
    transform,
    trunc,
    unix_date,
    when,
)


def time_literal(moment: datetime) -> Column:
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_hour(moment: Column) -> Column:
    return timestamp_add(
        "HOUR", hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def start_of_month(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def days_between(start: Column, end: Column) -> Column:
    """Return the inclusive date range as an array, or null if the bounds are reversed or null."""
    epoch_days = when(start <= end, sequence(unix_date(start), unix_date(end)))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))
