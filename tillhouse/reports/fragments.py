"""Spark SQL fragments shared by the reports."""

from __future__ import annotations

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE


def dimension_join(entity: str, *attributes: str) -> str:
    """Build a left join to the dimension rows that have a non-null ID.

    The join key is already unique, but grouping by it lets the optimizer eliminate the join when
    a query uses none of the dimension's columns. The rebalance hint allows a skewed key to be
    split across tasks.
    """
    columns = ", ".join(
        f"first({name}) AS {name}" for name in (f"{entity}_id", *attributes)
    )
    subquery = (
        f"SELECT /*+ REBALANCE */ {entity}_key, {columns} FROM {{dim_{entity}s}} "
        f"WHERE {entity}_id IS NOT NULL GROUP BY {entity}_key"
    )
    return f"LEFT JOIN ({subquery}) AS {entity} USING ({entity}_key)"


def date_join(*attributes: str) -> str:
    columns = ", ".join(["date_key", *attributes])
    return f"LEFT JOIN (SELECT {columns} FROM {{dim_date}}) USING (date_key)"


def money(amount: str) -> str:
    """Build SQL that sums monetary amounts. The sum is null if all amounts are null."""
    return f"CAST(try_sum({amount}) AS {MONEY_TOTAL_TYPE})"


def percentage(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage as a double, or null unless ``denominator`` is positive."""
    return f"if({denominator} > 0, double({numerator}) * 100 / double({denominator}), NULL)"
