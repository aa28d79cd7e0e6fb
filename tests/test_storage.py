from __future__ import annotations

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from tests.support import frame, outage_before_commit, rows, settings
from tillhouse.session import scratch_folder
from tillhouse.storage import merge
from tillhouse.storage.files import Folder
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.tables import GRAIN_SETTING, Table

SCHEMA = "shelf string, id int, stock int"
INITIAL = [("a", 1, 10), ("a", 2, 20), ("b", 3, 30)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    stock_table = Table(spark, str(tmp_path / "stock"), col("shelf"))
    stock_table.replace(frame(spark, INITIAL, SCHEMA))
    return stock_table


def test_failed_task_preserves_previous_version(table):
    failing_df = table.read().withColumn(
        "stock", when(col("id") == 3, raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.withColumn("stock", col("stock").cast("int")))
    assert rows(table.read()) == INITIAL


def test_uncommitted_files_are_not_visible_to_readers(spark, table):
    with outage_before_commit("stock"):
        table.append(frame(spark, [("a", 9, 9)], SCHEMA))
    assert rows(table.read()) == INITIAL
    assert len(table.unused_folders()) == 1


def test_reads_have_snapshot_isolation(table):
    snapshot = table.read()
    table.replace(snapshot.limit(0))
    assert (rows(snapshot), rows(table.read())) == (INITIAL, [])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["b"]).inputFiles()
    for _ in range(2):
        merge.upsert(table, frame(spark, [("a", 2, 0), ("c", 4, 40)], SCHEMA), ["id"])
    assert rows(table.read()) == [("a", 1, 10), ("a", 2, 0), ("b", 3, 30), ("c", 4, 40)]
    assert table.read(["b"]).inputFiles() == unaffected_files


def test_inserts_skip_existing_keys_and_compact_small_appends(
    spark, table, monkeypatch
):
    monkeypatch.setattr(merge, "MOST_APPENDS", 2)
    for new_id in (4, 5, 6):
        merge.insert_missing(
            table, frame(spark, [("a", 1, 0), ("a", new_id, 0)], SCHEMA), ["id"]
        )
    assert rows(table.read(["a"]), "id", "stock") == [
        (1, 10),
        (2, 20),
        (4, 0),
        (5, 0),
        (6, 0),
    ]
    assert len(table.last_commit().folders["a"]) <= 2


def test_table_retains_original_partition_granularity(spark, tmp_path):
    daily_table = Table(spark, str(tmp_path), col("day"))
    with settings(spark, {GRAIN_SETTING: "day"}):
        daily_table.replace(
            frame(spark, [(date(2024, 5, 1), 1), (None, 1)], "day date, stock int")
        )
    merge.upsert(
        daily_table,
        frame(spark, [(date(2024, 5, 1), 2)], "day date, stock int"),
        ["day"],
    )
    assert daily_table.partitions() == {"2024-05-01", "undated"}
    assert rows(daily_table.read()) == [(None, 1), (date(2024, 5, 1), 2)]


def test_partial_write_rejects_schema_change(table):
    with pytest.raises(ValueError, match="stock"):
        table.append(table.read().drop("stock"))


def test_dropped_column_is_null_when_added_back(table):
    merge.sync_columns(table, StructType.fromDDL("shelf string, id bigint"))
    merge.sync_columns(table, StructType.fromDDL(SCHEMA))
    assert rows(table.read()) == [(shelf, row_id, None) for shelf, row_id, _ in INITIAL]


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(scratch_folder(spark, "step")).is_relative_to(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "step")


def test_finds_last_commit_without_directory_listing(spark, table, monkeypatch):
    first_commit_path = Path(table.path, "commits/000000000001.json")
    monkeypatch.setattr(Folder, "_glob", None)
    for version in range(2, 40):
        commit_json = first_commit_path.read_text().replace(
            '"version": 1', f'"version": {version}'
        )
        first_commit_path.with_stem(f"{version:012d}").write_text(commit_json)
        assert Table(spark, table.path).last_commit().version == version
    assert table.last_commit().version == 39


def test_shuffled_rows_are_written_as_one_file_per_partition(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path), col("id") % 7)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_table.replace(spark.range(1000).repartition(32, "id"))
    assert len(partitioned_table.read().inputFiles()) == 7


def test_keyed_table_matches_dict_semantics_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MOST_APPENDS", 2)
    keyed_table, rng, expected = (
        KeyedTable(spark, str(tmp_path), ["id"]),
        random.Random(1),
        {},
    )
    schema = "id int, stock int"
    keys = [None, *range(600)]
    for step, batch_size in enumerate([500, 5, 5, 5, 5, 300, 5]):
        upserts = dict.fromkeys(
            rng.sample(keys, batch_size) + keys[step % 2 : 3 : 2], step
        )
        deletes = dict.fromkeys(rng.sample(keys, 5) + keys[:3], 0)
        keyed_table.put(
            *(
                frame(spark, list(changes.items()), schema)
                for changes in (upserts, deletes)
            )
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert rows(keyed_table.read()) == [
            (key, expected[key]) for key in keys if key in expected
        ]
    assert set(keyed_table.last_commit().folders) == {"settled", "recent"}
    for lookup_keys in (keys[:9], keys[::2], []):
        matches = keyed_table.find(
            frame(spark, [(key,) for key in lookup_keys], "id int"),
            keyed_table.read().schema,
        )
        assert rows(matches) == [
            (key, expected[key]) for key in lookup_keys if key in expected
        ]
