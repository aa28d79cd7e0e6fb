"""A versioned Parquet table with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are durable. Instead, each
write goes to its own directory and becomes visible only when a small commit file references it::

    <table>/data/<write id>/[_partition=<name>/]part-*.parquet
    <table>/commits/<version>.json

An interrupted write leaves the previous version in place. Writes never delete data, so a job can
read the version it is replacing. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring
from pyspark.sql.types import DateType, StructType

from tillhouse.storage.files import Folder

UNDATED = "undated"
DEFAULT_PARTITION = "all"
# Partition granularity for new date-partitioned tables: "month" or "day".
GRAIN_SETTING = "spark.tillhouse.partitionGrain"

_PARTITION_NAME_LENGTHS = {"month": len("YYYY-MM"), "day": len("YYYY-MM-DD")}
_PARTITION = "_partition"
_INDEXED_PAGE_ROWS = 256


@dataclass(frozen=True)
class Commit:
    """A table version: its schema, each partition's data directories, and custom metadata."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    grain: str | None = None


class Table:
    """A Parquet table backed by a commit log.

    Data is overwritten a whole partition at a time. ``partition_by`` is a column that evaluates to
    a short partition name or to a date, which is truncated to the grain the table was created with.
    If it is a string, all rows written through this instance go to the partition with that name.

    Rows are rebalanced by partition before a write; otherwise every task would write a file to
    every partition. Disable ``gather`` for data that is already clustered or too large to shuffle.
    ``index_by`` lists the columns to sort and index files by. ``notes`` is metadata stored with
    each commit made through this instance, and ``on_commit`` is called after each one. ``journal``
    tracks the data directories this instance writes. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | str = DEFAULT_PARTITION,
        notes: Mapping[str, object] | None = None,
        gather: bool = True,
        index_by: Sequence[str] = (),
        on_commit: Callable[[], None] = lambda: None,
        journal: set[str] | None = None,
        options: Mapping[str, object] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._notes = dict(notes or {})
        self._gather = gather
        self._index_by = index_by
        self._on_commit = on_commit
        self._journal = set() if journal is None else journal
        self._options = dict(options or {})
        self._folder = Folder(spark, path)
        self._seen = Commit()

    def last_commit(self) -> Commit:
        """Return the latest commit, or an empty version 0 if nothing has been committed.

        Versions are contiguous, so an exponential search finds the latest without listing them all.
        """
        version, step = self._seen.version, 1
        while self._folder.has(_commit_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._folder.has(_commit_name(version + step)):
                version += step
        if version > self._seen.version:
            self._seen = Commit(
                **json.loads(self._folder.read_text(_commit_name(version)))
            )
        return self._seen

    def exists(self) -> bool:
        return self.last_commit().version > 0

    def partitions(self) -> set[str]:
        return set(self.last_commit().folders)

    def read(
        self, partitions: Collection[str] | None = None, commit: Commit | None = None
    ) -> DataFrame:
        """Read an immutable snapshot of all or some partitions at ``commit`` (default: latest)."""
        commit = commit or self.last_commit()
        if not commit.version:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        paths = [
            f"{self.path}/{folder}"
            for partition, folders in commit.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        schema = StructType.fromJson(commit.schema)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self._no_rows(schema)
        )

    def read_or_empty(
        self, schema: StructType, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with ``schema`` for a missing table."""
        return self.read(partitions) if self.exists() else self._no_rows(schema)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows in ``df`` belong to."""
        return self.read(self.partitions_of(df))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows in ``df`` belong to."""
        if isinstance(self._partition_by, str):
            return [self._partition_by]
        names_df = df.select(self.partition_name(df)).distinct()
        return [name for (name,) in names_df.collect()]

    def partition_name(self, df: DataFrame) -> Column:
        if isinstance(self._partition_by, str):
            return lit(self._partition_by)
        name = self._partition_by.cast("string")
        if df.select(self._partition_by).schema[0].dataType != DateType():
            return name
        return coalesce(
            substring(name, 1, _PARTITION_NAME_LENGTHS[self._grain()]), lit(UNDATED)
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that each table partition uses as few tasks as its size allows."""
        labelled_df = df.withColumn(_PARTITION, self.partition_name(df))
        return labelled_df.hint("rebalance", col(_PARTITION)).drop(_PARTITION)

    def location(self) -> str:
        """Return a glob pattern that matches exactly the current version's data directories."""
        folders = [
            folder for paths in self.last_commit().folders.values() for folder in paths
        ]
        if not folders:
            self._folder.make("empty")
        root = re.sub(r"[][{}*?\\]", r"\\\g<0>", self._folder.uri())
        return f"{root}/{{{','.join(folders or ['empty'])}}}"

    def replace(self, df: DataFrame, **notes: object) -> None:
        """Overwrite the table with ``df``. This is the only write that may change the schema."""
        self._write(df, None, notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        after: Future | None = None,
        **notes: object,
    ) -> None:
        """Drop the given partitions and append ``df``, leaving all other files unchanged.

        ``after`` is an in-flight write to this table. The new files are written concurrently, but
        are committed on top of that write only after it succeeds.
        """
        staged_folders = None
        if after:
            staged_folders = self._write_files(df)
            after.result()
        self._write(df, partitions, notes, staged_folders)

    def append(self, df: DataFrame, **notes: object) -> None:
        self._write(df, (), notes)

    def unused_folders(self) -> list[str]:
        """List data directories not in the current version, for a retention job to expire."""
        folder_lists = self.last_commit().folders.values()
        used = {folder.split("/")[1] for folders in folder_lists for folder in folders}
        return [
            f"{self.path}/data/{n}"
            for n in self._folder.names("data/*")
            if n not in used
        ]

    def discard_own_leftovers(self) -> None:
        """Delete only the directories in the journal that the current version doesn't reference."""
        unused = self.unused_folders()
        for folder in self._journal:
            if f"{self.path}/{folder}" in unused:
                self._folder.discard(folder)

    def _grain(self) -> str:
        return self.last_commit().grain or self.spark.conf.get(GRAIN_SETTING, "month")

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_row_df = self.spark.range(1).select(lit(None).cast(schema).alias("row"))
        return null_row_df.select("row.*").limit(0)

    def _write(
        self,
        df: DataFrame,
        replaced: Collection[str] | None,
        notes: dict,
        staged_folders: Mapping[str, str] | None = None,
    ) -> None:
        previous = self.last_commit()
        folders = {}
        if replaced is not None and previous.version:
            _require_same_columns(StructType.fromJson(previous.schema), df.schema)
            folders = {
                name: paths
                for name, paths in previous.folders.items()
                if name not in replaced
            }
        if staged_folders is None:
            staged_folders = self._write_files(df)
        for name, folder in staged_folders.items():
            folders[name] = [*folders.get(name, []), folder]
        commit = Commit(
            previous.version + 1,
            df.schema.jsonValue(),
            folders,
            {**previous.notes, **self._notes, **notes},
            self._grain(),
        )
        self._folder.publish_text(
            _commit_name(commit.version), json.dumps(asdict(commit))
        )
        self._on_commit()

    def _write_files(self, df: DataFrame) -> dict[str, str]:
        """Stage ``df`` in an uncommitted directory and return each partition's relative path."""
        folder = f"data/{uuid.uuid4().hex}"
        self._journal.add(folder)
        if isinstance(self._partition_by, str):
            self._writer(df).parquet(f"{self.path}/{folder}")
            return {self._partition_by: folder}
        df = self.gathered(df) if self._gather else df
        labelled_df = df.withColumn(_PARTITION, self.partition_name(df))
        self._writer(labelled_df, _PARTITION).parquet(f"{self.path}/{folder}")
        partition_folders = self._folder.names(f"{folder}/{_PARTITION}=*")
        return {
            name.partition("=")[2]: f"{folder}/{name}" for name in partition_folders
        }

    def _writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        if not self._index_by:
            return df.write.partitionBy(*partition_cols).options(**self._options)
        index_options = {
            f"parquet.bloom.filter.enabled#{self._index_by[0]}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.page.row.count.limit": _INDEXED_PAGE_ROWS,
        }
        sorted_df = df.sortWithinPartitions(*partition_cols, *self._index_by)
        return sorted_df.write.partitionBy(*partition_cols).options(
            **(index_options | self._options)
        )


def _commit_name(version: int) -> str:
    return f"commits/{version:012d}.json"


def column_types(schema: StructType) -> dict[str, str]:
    """Map column names to data types, ignoring column order and nullability."""
    return {column.name: column.dataType.simpleString() for column in schema}


def _require_same_columns(expected: StructType, actual: StructType) -> None:
    mismatches = column_types(expected).items() ^ column_types(actual).items()
    if mismatches:
        raise ValueError(f"The rows don't fit the stored table: {sorted(mismatches)}")
