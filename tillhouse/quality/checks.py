"""Declarative column checks. Failures are reported without stopping the run or dropping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.arithmetic import zero_if_null
from tillhouse.operators.frames import (
    literal_rows,
    materialize,
    union_all,
    union_labelled,
)
from tillhouse.operators.joins import materialize_for_join

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Check:
    """A column rule. Relationship checks reference the column of the same name in ``parent``."""

    model: str
    column: str
    rule: str
    parent: str | None = None


def not_null_checks(model: str, *columns: str) -> list[Check]:
    return [Check(model, column, NOT_NULL) for column in columns]


def unique_key_checks(model: str, *columns: str) -> list[Check]:
    return not_null_checks(model, *columns) + [
        Check(model, column, UNIQUE) for column in columns
    ]


def foreign_key_checks(model: str, **parents: str) -> list[Check]:
    fk_checks = [
        Check(model, column, RELATIONSHIPS, parent)
        for column, parent in parents.items()
    ]
    return not_null_checks(model, *parents) + fk_checks


SILVER_CHECKS = (
    *unique_key_checks("silver_customers", "customer_id"),
    *unique_key_checks("silver_employees", "employee_id"),
    *unique_key_checks("silver_stores", "store_id"),
    *unique_key_checks("silver_suppliers", "supplier_id"),
    *unique_key_checks("silver_products", "product_id"),
    *unique_key_checks("silver_campaigns", "campaign_id"),
    *unique_key_checks("silver_orders", "order_id"),
    *unique_key_checks("silver_order_items", "order_item_key"),
    *not_null_checks("silver_order_items", "order_id", "product_id"),
    *unique_key_checks("silver_products_history", "product_history_key"),
    *not_null_checks("silver_products_history", "product_id", "source_snapshot_date"),
    *unique_key_checks("silver_inventory", "inventory_key"),
    *not_null_checks("silver_inventory", "product_id", "inventory_date"),
)

GOLD_CHECKS = (
    *unique_key_checks("dim_date", "date_key", "full_date"),
    *unique_key_checks("dim_products", "product_key", "product_id"),
    *unique_key_checks("dim_stores", "store_key", "store_id"),
    *unique_key_checks("dim_suppliers", "supplier_key", "supplier_id"),
    *unique_key_checks("dim_campaigns", "campaign_key", "campaign_id"),
    *not_null_checks("dim_campaigns", "start_date", "end_date"),
    *unique_key_checks("fact_inventory", "inventory_key"),
    *foreign_key_checks(
        "fact_inventory",
        product_key="dim_products",
        date_key="dim_date",
        store_key="dim_stores",
        supplier_key="dim_suppliers",
    ),
    *unique_key_checks("fact_marketing_performance", "marketing_performance_key"),
    *foreign_key_checks(
        "fact_marketing_performance", campaign_key="dim_campaigns", date_key="dim_date"
    ),
    *not_null_checks("fact_marketing_performance", "campaign_id", "full_date"),
)


def get_checked_models(checks: Sequence[Check]) -> list[str]:
    """Return the sorted names of the models that the checks read, including parents."""
    return sorted(
        {name for check in checks for name in (check.model, check.parent) if name}
    )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count and a ``pass`` or ``fail`` status.

    Depending on the rule, failures are null rows, distinct duplicated values, or rows with no match
    in the parent. A single scan of each model finds nulls and duplicate hashes. Only values with a
    duplicate hash are reread and compared, so uniqueness checks never shuffle a valid table's keys.
    """
    columns = sorted({(c.model, c.column) for c in checks if c.rule != RELATIONSHIPS})
    failure_dfs = [
        _find_orphans(check, models) for check in checks if check.rule == RELATIONSHIPS
    ]
    null_counts = {}
    if columns:
        candidates_df = materialize(
            _count_nulls_and_duplicate_hashes(models, checks, columns)
        )
        is_null = col("hash").isNull()
        summary_df = candidates_df.groupBy("column").agg(
            F.sum(when(is_null, col("count")).otherwise(0)), bool_or(~is_null)
        )
        for index, null_count, has_duplicate_hashes in summary_df.collect():
            model, column = columns[index]
            null_counts[Check(model, column, NOT_NULL)] = null_count
            if has_duplicate_hashes:
                hashes_df = candidates_df.filter(col("column") == index).select("hash")
                failure_dfs.append(
                    _find_duplicates(
                        Check(model, column, UNIQUE), models[model], hashes_df
                    )
                )
    checks_df = literal_rows(
        models[checks[0].model].sparkSession,
        (
            {**_check_labels(check), "failures": null_counts.get(check, 0)}
            for check in dict.fromkeys(checks)
        ),
    )
    return (
        union_all([checks_df, *failure_dfs])
        .groupBy("model", "column_name", "rule")
        .agg(zero_if_null(F.sum("failures")).alias("failures"))
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
    )


def _count_nulls_and_duplicate_hashes(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """Count nulls and duplicate hashes, grouped by ``column`` and ``hash``.

    ``column`` is an index into ``columns``, and ``hash`` is null for null values.
    """

    def build_entry(index: int) -> Column:
        model, column = columns[index]
        value = col(column)
        value_hash = when(value.isNotNull(), xxhash64(value.cast("string")))
        entry = struct(lit(index).alias("column"), value_hash.alias("hash"))
        return (
            entry
            if Check(model, column, UNIQUE) in checks
            else when(value.isNull(), entry)
        )

    def unpivot_hashes(model: str) -> DataFrame:
        entries = [
            build_entry(index)
            for index, (name, _) in enumerate(columns)
            if name == model
        ]
        return (
            models[model]
            .select(inline(array(*entries)))
            .filter(col("column").isNotNull())
        )

    model_names = dict.fromkeys(model for model, _ in columns)
    counts_df = (
        union_all(map(unpivot_hashes, model_names)).groupBy("column", "hash").count()
    )
    return counts_df.filter(col("hash").isNull() | (col("count") > 1))


def _find_duplicates(check: Check, df: DataFrame, hashes_df: DataFrame) -> DataFrame:
    hash_matches = xxhash64("value") == col("hash")
    candidates_df = _non_null_values(df, check.column).join(
        materialize_for_join(hashes_df), hash_matches, "left_semi"
    )
    duplicates_df = candidates_df.groupBy("value").count().filter(col("count") > 1)
    return _label_failures(check, duplicates_df, lit(1))


def _find_orphans(check: Check, models: Mapping[str, DataFrame]) -> DataFrame:
    """Find values missing from the parent, using a union and aggregation to avoid join skew."""
    sides = {"used": check.model, "known": check.parent}
    value_dfs = {
        side: _non_null_values(models[name], check.column)
        for side, name in sides.items()
    }
    count_exprs = [count_if(col("side") == side).alias(side) for side in sides]
    counts_df = union_labelled("side", value_dfs).groupBy("value").agg(*count_exprs)
    return _label_failures(check, counts_df.filter(col("known") == 0), col("used"))


def _non_null_values(df: DataFrame, column: str) -> DataFrame:
    value = col(column)
    return df.filter(value.isNotNull()).select(value.cast("string").alias("value"))


def _label_failures(check: Check, df: DataFrame, failure_count: Column) -> DataFrame:
    labels = [lit(value).alias(name) for name, value in _check_labels(check).items()]
    return df.select(*labels, failure_count.alias("failures"))


def _check_labels(check: Check) -> dict[str, str]:
    return {"model": check.model, "column_name": check.column, "rule": check.rule}
