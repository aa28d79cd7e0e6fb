"""Run the warehouse from the command line, or under spark-submit."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from inspect import getmembers, isfunction, signature
from itertools import chain
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from tillhouse import analytics, ml, plans, quality
from tillhouse.plans.catalog import AUDIT, REPORT, SCHEMAS
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.loads import restate_inventory_month
from tillhouse.plans.refresh import refresh
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.gate import STAGES, run_gate
from tillhouse.schedule import REPORTING_CALENDAR, Calendar, Run
from tillhouse.session import build_session
from tillhouse.sources.raw_files import land_folders
from tillhouse.sources.raw_values import LINES, VALUES
from tillhouse.streaming.catalog import STREAMS, await_streams, start_stream

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _land(spark: SparkSession, options: Namespace) -> None:
    """Ingest each feed's new JSON files into the landing logs."""
    layout = LINES if options.lines else VALUES
    land_folders(spark, options.raw, options.source, layout, options.only_new)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Build or refresh all models. Rerun the command to resume an interrupted run."""
    warehouse = _create_warehouse(spark, options, options.target)
    _write_or_show(refresh(warehouse))
    for name, model in warehouse.models.items():
        if model.layer == AUDIT:
            _write_or_show(
                warehouse.table(name)
                .read([warehouse.run.id])
                .filter("status <> 'pass'")
            )
    if options.fail_on:
        _gate(spark, options)


def _gate(spark: SparkSession, options: Namespace) -> None:
    """Check freshness and the data quality of stored tables, then save and show the results."""
    results = run_gate(Warehouse(spark, options.source, options.target), [options.at])
    _write_or_show(results)
    if (
        options.fail_on
        and results.filter(results.stage == options.fail_on).first().exit_status
    ):
        sys.exit(1)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Register the tables and reports in the catalog, for other sessions to query."""
    schemas = {layer: options.prefix + schema for layer, schema in SCHEMAS.items()}
    print(*Warehouse(spark, options.source, options.target).publish(schemas), sep="\n")


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Erase customers' personal data, and list the superseded directories that must be expired."""
    warehouse = _create_warehouse(spark, options, options.target)
    print(*erase_customers(warehouse, spark.read.parquet(options.customers)), sep="\n")


def _build(spark: SparkSession, options: Namespace) -> None:
    """Build only the named models."""
    _create_warehouse(spark, options, options.target).build(*options.models)


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Recompute and overwrite one month of the inventory fact from all current source files."""
    stored = _create_warehouse(spark, options, options.target)
    recomputed = _create_warehouse(spark, options, None)
    restate_inventory_month(stored, recomputed, options.month)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the tables and reports of a built warehouse by name."""
    warehouse = Warehouse(spark, options.source, options.target)
    for name, model in warehouse.models.items():
        if name not in options.query.lower():
            continue
        if model.layer == REPORT:
            warehouse.build(name)
        else:
            warehouse.table(name).read().createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.query), options.output)


def _list() -> None:
    """List the available jobs and their descriptions."""
    for name, job in _jobs().items():
        print(f"{name:33}{job.__doc__.splitlines()[0]}")


def _job(spark: SparkSession, options: Namespace) -> None:
    """Run an analysis, an audit or a model, such as sales_rollup."""
    job = _jobs()[options.name]
    job_kwargs = {"target_dir": options.target} if options.target else {}
    for name, text in options.set:
        is_date_param = isinstance(signature(job).parameters[name].default, date)
        job_kwargs[name] = (
            date.fromisoformat(text) if is_date_param else json.loads(text)
        )
    _write_or_show(job(spark, options.source, **job_kwargs), options.output)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream updates from the landing logs into a table."""
    warehouse = Warehouse(spark, options.source, options.target)
    await_streams(
        start_stream(warehouse, options.name, options.interval, options.files_per_batch)
    )


def _jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the functions whose only required parameters are ``spark`` and ``source_dir``."""
    jobs = {}
    packages = (analytics, ml, plans, quality)
    modules = (
        iter_modules(package.__path__, f"{package.__name__}.") for package in packages
    )
    for module in chain.from_iterable(modules):
        for name, function in getmembers(import_module(module.name), isfunction):
            parameters = signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if function.__module__ == module.name and required == [
                "spark",
                "source_dir",
            ]:
                jobs[name] = function
    return jobs


def _create_warehouse(
    spark: SparkSession, options: Namespace, target_dir: str | None
) -> Warehouse:
    run = Run(options.at, options.landed_before, options.only_new, options.full_refresh)
    calendar = Calendar(*options.calendar, tuple(options.holidays))
    return Warehouse(spark, options.source, target_dir, run, calendar)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, needs_target: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--source", required=True, help="folder of the landing logs"
        )
        if needs_target:
            subparser.add_argument(
                "--target", required=True, help="folder of the warehouse"
            )
        return subparser

    subparsers.add_parser("list", help=_list.__doc__).set_defaults(command=_list)

    land = add_command("land", _land, needs_target=False)
    land.add_argument(
        "--raw", required=True, help="folder with one folder of files per feed"
    )
    land.add_argument(
        "--lines", action="store_true", help="a document is a line, not a JSON value"
    )
    land.add_argument(
        "--only-new", action="store_true", help="don't open logged files again"
    )

    build = add_command("build", _build)
    restate = add_command("restate", _restate)
    build.add_argument("models", nargs="+")
    restate.add_argument("month", type=_month, help="YYYY-MM")
    refresh_parser = add_command("refresh", _refresh)
    gate = add_command("gate", _gate)
    erase = add_command("erase", _erase)
    erase.add_argument("customers", help="Parquet table with the column customer_id")
    for subparser in (refresh_parser, build, restate, erase):
        _add_run_options(subparser)
    gate.add_argument(
        "--at", required=True, type=datetime.fromisoformat, help="time of the check"
    )
    for subparser in (refresh_parser, gate):
        subparser.add_argument(
            "--fail-on", choices=STAGES, help="exit with this stage's status"
        )
    add_command("publish", _publish).add_argument(
        "--prefix", default="", help="for the schema names"
    )

    sql = add_command("sql", _sql)
    job = add_command("job", _job, needs_target=False)
    sql.add_argument("query")
    job.add_argument(
        "name", choices=_jobs(), metavar="name", help="see the list command"
    )
    job.add_argument(
        "--target", help="a warehouse whose stored tables the job should use"
    )
    job.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a date or number for the job, such as: cut_off 2024-07-01",
    )
    for subparser in (sql, job):
        subparser.add_argument(
            "--output", help="new Parquet folder; without it, print some rows"
        )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )
    return parser


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _add_run_options(parser: ArgumentParser) -> None:
    parse_timestamp = datetime.fromisoformat
    parse_date = date.fromisoformat
    default_calendar = REPORTING_CALENDAR
    parser.add_argument(
        "--at", required=True, type=parse_timestamp, help="the time of the run"
    )
    parser.add_argument(
        "--landed-before", type=parse_timestamp, help="ignore files that landed since"
    )
    parser.add_argument(
        "--only-new", action="store_true", help="load only newly landed files"
    )
    parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild the product history"
    )
    parser.add_argument(
        "--calendar",
        nargs=2,
        type=parse_date,
        metavar=("FIRST_DAY", "LAST_DAY"),
        default=(default_calendar.first_day, default_calendar.last_day),
    )
    parser.add_argument(
        "--holidays",
        nargs="*",
        type=parse_date,
        metavar="DAY",
        default=default_calendar.holidays,
    )
