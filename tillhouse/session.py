"""Spark session setup, shared scratch directories and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings the jobs require. No other settings are changed in a caller-provided session.
REQUIRED_SETTINGS = {
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Accept JSON objects with duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Each task writes up to this many partitions concurrently before falling back to a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

SESSION_DEFAULTS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A refresh compiles far more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column costs more than planning the wide models.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of customers and products, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_scratch_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to a session that was not created by ``build_session``."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
            root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the partition count for expensive stages whose small input must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs share the cluster."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
