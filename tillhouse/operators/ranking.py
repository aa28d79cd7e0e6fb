"""Row numbers, running totals, ranks and ntiles without sorting a whole group in one task.

A window function processes each group in a single task, so ranking globally or within a heavily
skewed group does not scale. These operators range-partition the rows by sort order, number each
partition independently, and add offsets computed from one summary row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_add,
    try_sum,
    when,
)

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    accumulate: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size``. ``order_by`` must not produce ties.

    If ``accumulate`` names a column, also add its inclusive ``running_total`` and its
    ``group_total``. Null grouping values form their own group.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_group": struct(lit(0).alias("_"), *group_cols),
                "_range": spark_partition_id(),
            }
        )
    )
    amount = coalesce(accumulate, lit(0)) if accumulate else lit(0)
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(count("*").alias("rows"), try_sum(amount).alias("amount"))
        .select(
            "_group",
            "_range",
            coalesce(F.sum("rows").over(preceding_window), lit(0)).alias("position"),
            F.sum("rows").over(group_window).alias("group_size"),
            coalesce(try_sum("amount").over(preceding_window), lit(0)).alias(
                "running_total"
            ),
            try_sum("amount").over(group_window).alias("group_total"),
        )
    )
    partition_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Use a left join: sorted rows compress so well that an inner join might broadcast the large side.
    numbered_df = partitioned_df.join(
        offsets_df, ["_group", "_range"], "left"
    ).withColumns(
        {
            "position": col("position") + row_number().over(partition_window),
            "running_total": try_add(
                "running_total", try_sum(amount).over(partition_window)
            ),
        }
    )
    unused_cols = [] if accumulate else ["running_total", "group_total"]
    return numbered_df.drop("_group", "_range", *unused_cols)


def with_rank(
    df: DataFrame, score_col: str, id_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``rank`` by descending score and the ``group_total`` of the scores.

    The rank is 1 plus the number of rows in the group with a higher score. ``id_col`` must be
    unique within a group, so that large ties are also spread across range partitions.
    """
    numbered_df = with_position(
        df, [desc(score_col), id_col], group_cols, accumulate=score_col
    )
    ranks_df = numbered_df.groupBy(*group_cols, score_col).agg(
        F.min("position").alias("rank")
    )
    totals_df = numbered_df.select(*df.columns, "group_total")
    return lookup(totals_df, ranks_df, [*group_cols, score_col], match_nulls=True)


def tile(num_tiles: int) -> Column:
    """Compute ``ntile`` from ``position`` and ``group_size``.

    Tile sizes differ by at most one row, with the larger tiles first.
    """
    row_index = col("position") - 1
    base_size = _integer_divide(col("group_size"), lit(num_tiles))
    num_large_tiles = col("group_size") % num_tiles
    tile_index = when(
        row_index < num_large_tiles * (base_size + 1),
        _integer_divide(row_index, base_size + 1),
    ).otherwise(_integer_divide(row_index - num_large_tiles, base_size))
    return (tile_index + 1).cast("int")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
