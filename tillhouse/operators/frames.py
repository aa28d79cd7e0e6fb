"""DataFrame helpers for unions, literal rows and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tillhouse.session import scratch_folder


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame from a few literal rows, so the optimizer knows it is small."""
    structs = [
        struct(*(lit(value).alias(key) for key, value in row.items())) for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, by default in the same session.

    This avoids recomputation across consumers, truncates lineage, survives executor loss and
    gives the optimizer accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
