"""Test helpers for building landing logs and comparing results with DuckDB."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise, takewhile
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.feeds import FEEDS
from tillhouse.storage.tables import Table

LOG_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "row_num": pa.int64(),
        "file_last_modified": pa.timestamp("us"),
        "raw_data": pa.string(),
    }
)


def make_log_row(
    feed: str,
    records: list | str | None,
    source_file: str,
    landed_at: str,
    row: int = 1,
) -> dict:
    """Build a landing log row. ``records`` is either the root JSON array or the raw text."""
    raw_data = (
        json.dumps({f"{feed}_data": records}) if isinstance(records, list) else records
    )
    return dict(
        zip(
            LOG_SCHEMA.names,
            (source_file, row, datetime.fromisoformat(landed_at), raw_data),
        )
    )


def write_logs(source_dir: Path, **logs: Sequence[dict]) -> str:
    """Append one Parquet file to each feed's landing log. Omitted feeds get an empty file."""
    for feed in FEEDS:
        log_dir = source_dir / f"{feed.table}.parquet"
        log_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(logs.get(feed.name, [])), LOG_SCHEMA)
        pq.write_table(table, log_dir / f"{uuid.uuid4().hex}.parquet")
    return str(source_dir)


def frame(spark: SparkSession, data: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 4}) as connection:
        for feed in FEEDS:
            log_path = Path(source_dir, f"{feed.table}.parquet")
            files = log_path / "*.parquet" if log_path.is_dir() else log_path
            connection.read_parquet(str(files)).create_view(feed.table)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    tuples = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, allowing for floating-point rounding."""
    table = actual.toArrow()
    assert table.column_names == expected.column_names
    assert (
        table.schema.types == expected.schema.types
    ), f"{table.schema}\n\n{expected.schema}"
    assert table.num_rows == expected.num_rows
    float_cols = [
        column.name for column in table.schema if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(table.column_names, key=float_cols.__contains__)
    ]
    actual_sorted = table.sort_by(sort_keys)
    expected_sorted = expected.sort_by(sort_keys)
    for name in table.column_names:
        index = pc.index(
            _compare_columns(actual_sorted[name], expected_sorted[name]), False
        ).as_py()
        assert (
            index < 0
        ), f"{name}\n{rows(actual_sorted.slice(index, 1))}\n{rows(expected_sorted.slice(index, 1))}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous = spark.conf.getAll
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
            if key in previous:
                spark.conf.set(key, previous[key])


@contextmanager
def outage_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between the table's file write and commit, and assert the block raises."""
    write_files = Table._write_files

    def write_then_fail(table: Table, data: DataFrame) -> dict:
        written = write_files(table, data)
        if table.path.endswith(f"/{table_name}"):
            raise OSError("simulated outage")
        return written

    with mock.patch.object(Table, "_write_files", write_then_fail):
        with pytest.raises(Exception, match="simulated outage"):
            yield


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plan of every action and write in the block. The list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_desc() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return _iterate_java(status_store.executionsList().reverseIterator())

    last_id = next(
        (execution.executionId() for execution in iter_executions_desc()), -1
    )
    with settings(spark, {"spark.sql.ui.explainMode": "simple"}):
        yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id, iter_executions_desc()
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Sum the block's ``rows_read``, ``rows_written`` and ``shuffled_bytes`` metrics on exit."""
    sc, metrics = spark.sparkContext, Counter()

    def iter_stages_desc() -> Iterator:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(spark._jvm.double, 0)
        stages = (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, [])
        )
        return _iterate_java(stages.iterator())

    last_id = next((stage.stageId() for stage in iter_stages_desc()), -1)
    yield metrics
    for stage in takewhile(lambda stage: stage.stageId() > last_id, iter_stages_desc()):
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_written"] += stage.outputRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()


@contextmanager
def only_distributed_steps(spark: SparkSession) -> Iterator[None]:
    """Assert that every plan in the block is distributed, including intermediate writes.

    Cartesian and nested loop joins are disallowed, and only partial aggregates may be shuffled
    to a single partition.
    """
    with executed_plans(spark) as plans:
        yield
    assert plans
    for plan in plans:
        for node, child in pairwise(plan.splitlines()):
            assert "CartesianProduct" not in node and "NestedLoopJoin" not in node, node
            is_single_partition = (
                "Exchange SinglePartition" in node and "ReusedExchange" not in node
            )
            assert not is_single_partition or "partial_" in child, child


def _iterate_java(iterator) -> Iterator:
    while iterator.hasNext():
        yield iterator.next()


def _compare_columns(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> pa.ChunkedArray:
    if pa.types.is_floating(actual.type):
        tolerance = pc.multiply(pc.add(pc.abs(expected), 1), 1e-9)
        equal = pc.less_equal(pc.abs(pc.subtract(actual, expected)), tolerance)
    else:
        equal = pc.equal(actual, expected)
    return pc.coalesce(equal, pc.and_(actual.is_null(), expected.is_null()))
