"""Read and write the tables in a warehouse directory for a single pipeline run."""

from __future__ import annotations

import hashlib
import json
import logging
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.documents import load_bronze
from tillhouse.bronze.erasure import erase_from_documents
from tillhouse.operators.frames import materialize
from tillhouse.plans.catalog import BRONZE, GOLD, SCHEMAS, Model, retail_models
from tillhouse.schedule import LATEST_RUN, REPORTING_CALENDAR, Calendar, Run
from tillhouse.session import prepare_session, scratch_folder
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, Feed
from tillhouse.sources.landing import read_landing
from tillhouse.sources.receipts import LandingLog
from tillhouse.sources.shared import FeedRead, SharedRecordCache
from tillhouse.storage import registry
from tillhouse.storage.files import Folder
from tillhouse.storage.tables import DEFAULT_PARTITION, Table

_LANDING_TABLES = {feed.table: feed for feed in FEEDS}
# Bronze uses small row groups because each is read by a single task and raw text is slow to parse.
# Gold row groups are capped too, since a task writing a fact table buffers one per month.
# Inventory keys are unique, so Parquet would build a dictionary for them only to discard it.
_WRITE_OPTIONS = {
    BRONZE: {"parquet.block.size": 4 << 20},
    GOLD: {
        "parquet.block.size": 16 << 20,
        "parquet.enable.dictionary#inventory_key": "false",
    },
}

_log = logging.getLogger(__name__)


class Warehouse:
    """Models built from the landing logs in ``source_dir`` and stored under ``target_dir``.

    Stored models are read from their tables. Other models are derived on the fly from their
    inputs, so a job can run against a built warehouse or directly against the feeds. If
    ``target_dir`` is omitted, a new, empty warehouse in the shared scratch folder is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        target_dir: str | None = None,
        run: Run = LATEST_RUN,
        calendar: Calendar = REPORTING_CALENDAR,
    ) -> None:
        self.spark = prepare_session(spark)
        self.source_dir = source_dir
        self.target_dir = target_dir or scratch_folder(spark, "warehouse")
        self.run = run
        self.models = retail_models(spark, run, calendar, self._load_feed)
        self.erasures = Table(spark, self.path("privacy", "erased_customers"))
        self._journal: set[str] = set()

    def path(self, layer: str, name: str) -> str:
        return f"{self.target_dir}/{layer}/{name}"

    def table(self, name: str, **metadata: object) -> Table:
        """Return a model's table, configured to record ``metadata`` with each commit."""
        model = self.models[name]
        return Table(
            self.spark,
            self.path(model.layer, name),
            model.partition_by() if model.partition_by else DEFAULT_PARTITION,
            metadata,
            gather=model.gather,
            on_commit=partial(self.announce, name),
            journal=self._journal,
            options=_WRITE_OPTIONS.get(model.layer),
        )

    def read(self, name: str) -> DataFrame:
        """Read a model or landing table by name."""
        return self.read_all([name])[name]

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read each name as in :meth:`read`, parsing shared feeds only once."""
        names = list(names)
        reader = self._reader(SharedRecordCache(self._feeds_parsed_for(names)))
        return {name: reader(name) for name in names}

    def inputs_of(
        self, name: str, **derive_kwargs: Mapping[str, object]
    ) -> list[DataFrame]:
        """Return a model's inputs. Only the columns it uses are guaranteed to be populated.

        ``derive_kwargs`` maps input names to keyword arguments for their ``derive`` functions.
        It applies only to inputs that are not stored.
        """
        model = self.models[name]
        record_cache = SharedRecordCache(self._feeds_parsed_by(model, ()))
        return _resolve_inputs(
            model, self._reader(record_cache, **derive_kwargs), record_cache
        )

    def bronze(self, feed: Feed) -> DataFrame:
        return self.read(f"bronze_{feed.name}")

    def screen(self, feed: Feed, landing_df: DataFrame) -> DataFrame:
        """Remove erased customers' data from landing rows before they are stored."""
        if feed is CUSTOMERS and self.erasures.exists():
            return erase_from_documents(landing_df, self.erasures.read())
        return landing_df

    def reusable(self, name: str, *columns: str) -> DataFrame:
        """Select columns from a model, materializing them for reuse if it is not stored."""
        df = self.read(name).select(*columns)
        return df if self.table(name).exists() else materialize(df)

    def build(self, *names: str, **metadata: object) -> None:
        """Write the named tables and register the named reports as temporary views.

        Each model starts as soon as its inputs in ``names`` are built. If one fails, independent
        models still finish before the error is raised. Writing to a table that was last written
        by a later run is rejected.
        """
        if unknown := set(names) - set(self.models):
            raise KeyError(f"Unknown models: {sorted(unknown)}")
        futures: dict[str, Future] = {}
        record_cache = SharedRecordCache(
            read
            for name in set(names)
            for read in self._feeds_parsed_by(self.models[name], names)
        )

        def build_when_ready(model: Model) -> None:
            for name in model.inputs:
                if name in futures:
                    futures[name].result()
            self.spark.sparkContext.setJobDescription(f"{self.run.id}: {model.name}")
            start = time.monotonic()
            self._build(model, metadata, record_cache)
            _log.info(
                "%s built %s in %.1f s",
                self.run.id,
                model.name,
                time.monotonic() - start,
            )

        with ThreadPoolExecutor(max(len(names), 1)) as pool:
            for name, model in self.models.items():
                if name in names:
                    build_task = inheritable_thread_target(self.spark)(build_when_ready)
                    futures[name] = pool.submit(build_task, model)
        for future in futures.values():
            future.result()

    def publish(self, schemas: Mapping[str, str] = SCHEMAS) -> list[str]:
        """Register models in the session catalog and return their qualified names.

        ``schemas`` maps each layer to publish to its schema. The mapping is persisted, so later
        writes from any session update the table's catalog entry. Readers that have already
        queried a table need to run Spark's ``REFRESH TABLE``.
        """
        self._publications().publish_next(json.dumps(dict(schemas)))
        for schema in set(schemas.values()):
            registry.create_schema(self.spark, schema, self.path("catalog", schema))
        models = [model for model in self.models.values() if model.layer in schemas]
        names = {model.name: f"{schemas[model.layer]}.{model.name}" for model in models}
        for model in models:
            if model.query:
                registry.register_view(
                    self.spark, names[model.name], model.query.format(**names)
                )
            else:
                registry.register_table(names[model.name], self.table(model.name))
        return list(names.values())

    def announce(self, name: str) -> None:
        """Refresh a table's temporary view for reports and its catalog entry, where they exist."""
        layer = self.models[name].layer
        table = self.table(name)
        if layer == GOLD and self.spark.catalog.tableExists(self._alias(name)):
            table.read().createOrReplaceTempView(self._alias(name))
        if latest_file := self._publications().last_name("*.txt"):
            schema = json.loads(self._publications().read_text(latest_file)).get(layer)
            if schema and registry.is_registered(f"{schema}.{name}", table):
                registry.register_table(f"{schema}.{name}", table)

    def _reader(
        self, record_cache: SharedRecordCache, **derive_kwargs: Mapping[str, object]
    ) -> Callable[[str], DataFrame]:
        """Return a function that reads by name, memoized so shared inputs are planned once."""

        @cache
        def read_by_name(name: str) -> DataFrame:
            if feed := _LANDING_TABLES.get(name):
                return read_landing(
                    self.spark, self.source_dir, feed, self.run.landed_before
                )
            model = self.models[name]
            table = Table(self.spark, self.path(model.layer, name))
            if table.exists():
                return table.read()
            _log.info("%s is not stored, so it is derived from its inputs", name)
            return model.derive(
                *_resolve_inputs(model, read_by_name, record_cache),
                **derive_kwargs.get(name, {}),
            )

        return read_by_name

    def _feeds_parsed_for(
        self, names: Iterable[str], build_targets: Collection[str] = ()
    ) -> Iterator[FeedRead]:
        """Yield every feed read that ``names`` require, treating ``build_targets`` as stored."""
        for name in names:
            model = self.models.get(name)
            if model and name not in build_targets:
                if not Table(self.spark, self.path(model.layer, name)).exists():
                    yield from self._feeds_parsed_by(model, build_targets)

    def _feeds_parsed_by(
        self, model: Model, build_targets: Collection[str]
    ) -> Iterator[FeedRead]:
        if model.shares:
            yield model.shares, model.shares.fields
        else:
            for feed, paths in self._feeds_parsed_for(model.inputs, build_targets):
                yield feed, model.rests_on.get(feed, paths)

    def _load_feed(self, feed: Feed, table: Table) -> None:
        landing_log = LandingLog(self.spark, self.source_dir, feed)
        load_bronze(table, landing_log, self.run, partial(self.screen, feed))

    def _publications(self) -> Folder:
        return Folder(self.spark, f"{self.target_dir}/catalog")

    def _alias(self, name: str) -> str:
        """Return the warehouse-specific temporary view name that reports use for a table."""
        target_uri = Folder(self.spark, self.target_dir).uri()
        return f"_{name}_{hashlib.sha256(target_uri.encode()).hexdigest()[:12]}"

    def _define_view(self, model: Model, inputs: list[DataFrame]) -> None:
        aliases = {name: self._alias(name) for name in model.inputs}
        for name, df in zip(model.inputs, inputs):
            df.createOrReplaceTempView(aliases[name])
        query = model.query.format(**aliases)
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {model.name} AS {query}")

    def _build(
        self, model: Model, metadata: dict, record_cache: SharedRecordCache
    ) -> None:
        inputs = _resolve_inputs(model, self._reader(record_cache), record_cache)
        if model.query:
            self._define_view(model, inputs)
            return
        table = self.table(model.name, run_id=self.run.id, **metadata)
        if (last_run := table.last_commit().notes.get("run_id", "")) > self.run.id:
            raise ValueError(
                f"{self.run.id} cannot follow {last_run}, which wrote {model.name}"
            )
        if model.load:
            model.load(table, *inputs)
        else:
            table.replace(model.derive(*inputs))


def _resolve_inputs(
    model: Model, reader: Callable[[str], DataFrame], record_cache: SharedRecordCache
) -> list[DataFrame]:
    if model.shares in record_cache:
        return [record_cache.read(model.shares, partial(reader, *model.inputs))]
    return [reader(name) for name in model.inputs]
