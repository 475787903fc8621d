"""Run the cleaning, loading, reporting and streaming jobs from the command line."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sponsorlens import catalog
from sponsorlens.jobs.conflicts import load_without_conflicts
from sponsorlens.jobs.daily_summary import refresh_daily_summary
from sponsorlens.jobs.dashboards import refresh_dashboards
from sponsorlens.jobs.date_recovery import DEFAULT_FORMATS, load_with_date_formats
from sponsorlens.jobs.export import clean_and_export
from sponsorlens.jobs.ingest import ingest_lines
from sponsorlens.jobs.key_enforcement import load_with_key_enforcement
from sponsorlens.jobs.refresh import refresh_everything
from sponsorlens.jobs.restatements import upsert_performance
from sponsorlens.jobs.segmentation import export_segments
from sponsorlens.jobs.validation import report_data_quality
from sponsorlens.jobs.warehouse import DEFAULT_NAMESPACE, load_warehouse
from sponsorlens.plans.portfolio import (
    TRUST_IDS_SETTING,
    Portfolio,
    open_clean,
    open_database,
    open_raw,
)
from sponsorlens.plans.views import REVENUE_PER_CONVERSION
from sponsorlens.rfm.metrics import ENTITIES
from sponsorlens.session import build_session
from sponsorlens.sources import parquet
from sponsorlens.sources.jdbc import Database
from sponsorlens.streaming.measurements import (
    CampaignPayback,
    DailyPlatformKpis,
    EffectivenessFeed,
)
from sponsorlens.streaming.updates import RestatedRfmMetrics, UpdateQuality

# Read database credentials from the environment to keep them out of command lines and logs.
DB_CREDENTIAL_ENV_VARS = {
    "user": "SPONSORLENS_DB_USER",
    "password": "SPONSORLENS_DB_PASSWORD",
}

_STREAMING_JOBS = {
    "effectiveness": EffectivenessFeed,
    "platform-kpis": DailyPlatformKpis,
    "payback": CampaignPayback,
    "rfm-metrics": RestatedRfmMetrics,
    "update-quality": UpdateQuality,
}

_ARGUMENTS = {
    "csv_dir": {"help": "folder with the five raw CSV tables"},
    "export_dir": {"help": "folder that the clean command wrote"},
    "raw_dir": {"help": "folder of raw tables, each stored as <table>.parquet"},
    "source": {"help": "folder that the load command wrote, or a jdbc: URL"},
    "output_dir": {"help": "folder to write to"},
    "job": {"choices": list(_STREAMING_JOBS)},
    "name": {"help": "one of the reports that the list command shows"},
    "--raw": {
        "action": "store_true",
        "help": "the source is a folder of raw Parquet tables",
    },
    "--namespace": {
        "default": DEFAULT_NAMESPACE,
        "help": "where tables and views are named",
    },
    "--revenue-per-conversion": {
        "type": int,
        "default": REVENUE_PER_CONVERSION,
        "help": "what the growth page takes a conversion to be worth",
    },
    "--entity": {"default": ENTITIES[0], "choices": ENTITIES},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--redelivery-window": {"help": "forget ids after this long, such as '14 days'"},
    "--date-format": {
        "action": "append",
        "type": lambda formats: tuple(formats.split("|")),
        "help": "a format to accept besides ISO, or rivals such as 'MM/dd/yyyy|dd/MM/yyyy'",
    },
    "--trust-ids": {
        "action": "store_true",
        "help": "take rows with one id to be copies, which is faster than comparing them",
    },
    "--output-dir": {"help": "also write the result as Parquet, under its name"},
}

Command = Callable[[SparkSession, Namespace], DataFrame]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its result or summary."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.get_all_queries().items():
            print(f"{name:38}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sponsorlens").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    handler(build_session(args.master), args).show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sponsorlens", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _source(spark: SparkSession, args: Namespace) -> Portfolio:
    if args.source.startswith("jdbc:"):
        credentials = {
            key: os.environ[env_var]
            for key, env_var in DB_CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return open_database(spark, Database(args.source, credentials))
    if args.raw:
        return open_raw(spark, args.source)
    return open_clean(spark, args.source)


@_register_command("refresh", "csv_dir", "output_dir", "--namespace")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run clean, load, validate, dashboards and rfm in order, resuming any interrupted run."""
    return refresh_everything(spark, args.csv_dir, args.output_dir, args.namespace)


@_register_command("clean", "csv_dir", "output_dir")
def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the raw CSV tables and export them as CSV."""
    return clean_and_export(spark, args.csv_dir, args.output_dir)


@_register_command("load", "export_dir", "output_dir", "--namespace")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the cleaned exports into catalog tables and create the views."""
    return load_warehouse(spark, args.export_dir, args.output_dir, args.namespace)


@_register_command("enforce-keys", "source", "output_dir", "--raw")
def _enforce_keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the rows that satisfy all key constraints and quarantine the rest."""
    rejections = load_with_key_enforcement(_source(spark, args), args.output_dir)
    return rejections.groupBy("table_name", "reason").count()


@_register_command("validate", "source", "output_dir", "--raw")
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the data quality checks and write the results."""
    return report_data_quality(_source(spark, args), args.output_dir)


@_register_command(
    "dashboards", "source", "output_dir", "--raw", "--revenue-per-conversion"
)
def _dashboards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the datasets for the five dashboard pages."""
    return refresh_dashboards(
        _source(spark, args), args.output_dir, args.revenue_per_conversion
    )


@_register_command("rfm", "source", "output_dir", "--raw", "--entity")
def _rfm(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export RFM segments as CSV, and preview the input and the result."""
    segmentation = export_segments(_source(spark, args), args.entity, args.output_dir)
    segmentation.preview_input().show()
    return segmentation.preview_result()


@_register_command("ingest", "raw_dir", "output_dir")
def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the raw lines in performance_lines and quarantine malformed records."""
    lines = parquet.read_raw(spark, args.raw_dir, "performance_lines")
    return ingest_lines(lines, args.output_dir).groupBy("status").count()


@_register_command("recover-dates", "raw_dir", "output_dir", "--date-format")
def _recover_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the cleaned tables, parsing dates with additional fallback formats."""
    formats = args.date_format or DEFAULT_FORMATS
    parse_results = load_with_date_formats(
        open_raw(spark, args.raw_dir), args.output_dir, formats
    )
    return parse_results.groupBy("table_name", "column_name", "date_format").count()


@_register_command("conflicts", "raw_dir", "output_dir")
def _conflicts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load performance and performance_updates with equal priority; quarantine conflicting IDs."""
    tables = ("performance", "performance_updates")
    source_dfs = [parquet.read_raw(spark, args.raw_dir, table) for table in tables]
    return (
        load_without_conflicts(source_dfs, args.output_dir)
        .groupBy("differing_columns")
        .count()
    )


@_register_command("upsert", "source", "raw_dir", "output_dir", "--raw")
def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert performance_updates into a stored performance table."""
    updates = parquet.read_raw(spark, args.raw_dir, "performance_updates")
    merged = upsert_performance(_source(spark, args), updates, args.output_dir)
    return merged.groupBy("outcome").count()


@_register_command("daily-summary", "source", "raw_dir", "output_dir", "--raw")
def _daily_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply performance_updates to stored daily totals, and show the latest days."""
    updates = parquet.read_raw(spark, args.raw_dir, "performance_updates")
    summary = refresh_daily_summary(_source(spark, args), updates, args.output_dir)
    return summary.orderBy("date", ascending=False)


@_register_command(
    "stream", "job", "raw_dir", "output_dir", "--interval", "--redelivery-window"
)
def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process the rows that arrived since the job last ran."""
    job = _STREAMING_JOBS[args.job](
        open_raw(spark, args.raw_dir), args.output_dir, args.redelivery_window
    )
    input_stream = parquet.stream_raw(spark, args.raw_dir, job.source_table)
    job.start(input_stream, args.interval).awaitTermination()
    return job.result()


@_register_command("report", "name", "raw_dir", "--output-dir", "--trust-ids")
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one report from the raw tables."""
    queries = catalog.get_all_queries()
    if args.name not in queries:
        raise SystemExit(
            f"no report named {args.name!r}; the list command shows them all"
        )
    session = spark.newSession()
    session.conf.set(TRUST_IDS_SETTING, args.trust_ids)
    result = queries[args.name](session, args.raw_dir)
    return (
        parquet.write_table(result, args.output_dir, args.name)
        if args.output_dir
        else result
    )
