"""Command line: run the daily job, any ready-made job, or SQL over a warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fraudmart.modes import Mode
from fraudmart.plans.registry import JOBS
from fraudmart.rules.policy import DEFAULT_THRESHOLDS, RuleThresholds
from fraudmart.session import session_builder
from fraudmart.sources.database import SourceDatabase
from fraudmart.sources.named_tables import load_path
from fraudmart.sources.staging import Staging
from fraudmart.streaming.ingest import LandingFileLoader
from fraudmart.warehouse import status
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.cycle import DailyCycle, initialise_warehouse
from fraudmart.warehouse.database_import import import_dimensions
from fraudmart.warehouse.feeds import OfficeFiles, StagedFeeds

_PARAMETER_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    time: time.fromisoformat,
    bool: json.loads,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fraudmart").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fraudmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        needs_warehouse: bool = True,
        has_output: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
        if has_output:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the whole result as Parquet to a new folder",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="N",
                help="rows to print otherwise",
            )
        return subparser

    init_parser = add_command("init", _init)
    source_group = init_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder with the dimension tables")
    source_group.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="JSON file of JDBC options, with 'url'",
    )
    init_parser.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.CORRECTED.value
    )
    init_parser.add_argument(
        "--from-files",
        action="store_true",
        help="the feeds will be office files, not staged tables",
    )
    init_parser.add_argument(
        "--reset", action="store_true", help="start again from an empty warehouse"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "--input", required=True, help="folder with the daily feeds"
    )
    run_parser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="run only this day, even if it is complete",
    )
    run_parser.add_argument(
        "--load-ts",
        type=_parse_datetime,
        metavar="TIME",
        help="when that day's snapshot takes effect, or 'now'",
    )
    run_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="expiry cutoff of the parity rules"
    )
    run_parser.add_argument(
        "--city-gap",
        type=_parse_minutes,
        default=DEFAULT_THRESHOLDS.city_gap,
        metavar="MINUTES",
    )
    run_parser.add_argument(
        "--burst-length",
        type=int,
        default=DEFAULT_THRESHOLDS.burst_length,
        metavar="REJECTIONS",
    )
    run_parser.add_argument(
        "--burst-span",
        type=_parse_minutes,
        default=DEFAULT_THRESHOLDS.burst_span,
        metavar="MINUTES",
    )

    for ingest_parser in (init_parser, run_parser):
        ingest_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a faulty row or file; don't set it aside",
        )

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument(
        "--input", required=True, help="folder in which transaction files land"
    )
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else catch up and stop",
    )

    load_parser = add_command("load", _load, needs_warehouse=False, has_output=True)
    load_parser.add_argument(
        "path", help="a file, a folder, or a pattern of file names"
    )
    load_parser.add_argument("--into", required=True, help="folder for the tables")
    load_parser.add_argument(
        "--table", help="one name for all files, in place of their own"
    )

    add_command("status", _status, has_output=True)
    add_command("sql", _sql, has_output=True).add_argument("statement")
    add_command("jobs", _list_jobs, needs_warehouse=False)

    job_parser = add_command("job", _run_job, needs_warehouse=False, has_output=True)
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("--input", required=True, help="input folder")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def _init(options: argparse.Namespace) -> None:
    """Create the warehouse unless it exists, and load or refresh its dimensions."""
    warehouse_args = (
        options.warehouse,
        Mode(options.mode),
        options.from_files,
        options.reset,
        options.strict,
    )
    if options.database:
        jdbc_properties = json.loads(options.database.read_text())
        warehouse = Warehouse.create(_get_spark_session(), *warehouse_args)
        import_dimensions(
            warehouse, SourceDatabase(jdbc_properties.pop("url"), jdbc_properties)
        )
    else:
        warehouse = initialise_warehouse(
            Staging(_get_spark_session(), options.input), *warehouse_args
        )
    status.dimension_keys(warehouse).groupBy("dimension", "status").count().orderBy(
        "dimension", "status"
    ).show()


def _run(options: argparse.Namespace) -> None:
    """Load and report every delivered day that is not complete or has changed, or one given day."""
    if options.load_ts and not options.day:
        raise SystemExit("--load-ts needs --day")
    warehouse = Warehouse(_get_spark_session(), options.warehouse, options.strict)
    feeds = (OfficeFiles if warehouse.by_office else StagedFeeds).of(
        Staging(warehouse.spark, options.input)
    )
    thresholds = RuleThresholds(
        options.city_gap, options.burst_length, options.burst_span
    )
    cycle = DailyCycle(warehouse, feeds, options.cutoff, thresholds)
    if options.day:
        cycle.run_day(options.day, options.load_ts)
    completed_days = [options.day] if options.day else cycle.backfill()
    print("completed:", ", ".join(map(str, completed_days)) or "nothing was pending")


def _watch(options: argparse.Namespace) -> None:
    """Load transaction files as they land, each exactly once."""
    loader = LandingFileLoader(
        Warehouse(_get_spark_session(), options.warehouse), options.input
    )
    file_stream = loader.arrivals()
    if options.every:
        loader.writer(file_stream).trigger(
            processingTime=options.every
        ).start().awaitTermination()
    else:
        loader.catch_up(file_stream)


def _load(options: argparse.Namespace) -> None:
    """Store workbooks and semicolon-separated files of any layout as typed tables."""
    _save_or_show(
        load_path(_get_spark_session(), options.path, options.into, options.table),
        options,
    )


def _status(options: argparse.Namespace) -> None:
    """Count what the warehouse holds for each batch day, latest first."""
    _save_or_show(
        status.day_counts(Warehouse(_get_spark_session(), options.warehouse)).orderBy(
            "batch_date", ascending=False
        ),
        options,
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables."""
    warehouse = Warehouse(_get_spark_session(), options.warehouse)
    warehouse.define_views()
    _save_or_show(warehouse.spark.sql(options.statement), options)


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the ready-made jobs with their parameters."""
    for name, job in JOBS.items():
        param_names = list(inspect.signature(job).parameters)[2:]
        print(f"{name}({', '.join(param_names)})\n    {job.__doc__}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one ready-made job. Its run dates, cutoffs and timestamps default to the current date and time."""
    job = JOBS[options.name]
    now = _parse_datetime("now")
    params = list(inspect.signature(job).parameters.values())[2:]
    param_names = [param.name for param in params]
    now_by_type = {date: now.date(), datetime: now}
    job_kwargs = {
        param.name: now_by_type[type(param.default)]
        for param in params
        if type(param.default) in now_by_type
    }
    if "cutoff" in param_names:
        job_kwargs.setdefault("cutoff", str(now))
    for name, _, text in (setting.partition("=") for setting in options.set):
        if name not in param_names:
            raise SystemExit(
                f"{options.name} has no parameter {name!r}; it takes: {', '.join(param_names) or 'none'}"
            )
        type_hint = typing.get_type_hints(job)[name]
        param_type = next(iter(typing.get_args(type_hint)), type_hint)
        job_kwargs[name] = _PARAMETER_PARSERS.get(param_type, param_type)(text)
    _save_or_show(job(_get_spark_session(), options.input, **job_kwargs), options)


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def _parse_datetime(text: str) -> datetime:
    return (
        datetime.now().replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()
