"""Command-line interface for running jobs, refreshes, bronze loads and streams, and monitoring their outputs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfmark import catalog
from shelfmark.bronze.folders import MAX_AGE_HOURS, ingest_folders
from shelfmark.bronze.loader import load_manifest, read_manifest
from shelfmark.monitoring import runs
from shelfmark.monitoring.queries import drift_since_training
from shelfmark.monitoring.run_log import read_run_logs
from shelfmark.plans.refresh import SCHEDULES, refresh
from shelfmark.quality.freshness import list_file_deliveries, compute_source_freshness
from shelfmark.session import build_session, build_local_session
from shelfmark.sources.sinks import write_parquet
from shelfmark.streaming import extract, sales, stock
from shelfmark.streaming.runner import read_inbox_stream

# Maps each stream name to its input table and the job that consumes it.
STREAMS = {
    "weekly_sales": ("invoice_lines", sales.maintain_weekly_sales),
    "customer_activity": ("invoice_lines", sales.maintain_customer_activity),
    "stock_alerts": ("stock_snapshots", stock.maintain_stock_alerts),
    "extract_quality": ("retail_extract", extract.maintain_extract_quality),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        build_local_session() if options.local else build_session()
    )
    try:
        options.action(spark, options).show(options.rows, truncate=False)
    except FileNotFoundError as error:
        sys.exit(f"shelfmark: {error}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        sys.exit(f"shelfmark: nothing found at {error.getMessageParameters()['path']}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = catalog.discover_jobs()[options.job]
    result = job(spark, options.data_dir, **_get_job_kwargs(job, options))
    if options.output_dir is None:
        return result
    return write_parquet(result, f"{options.output_dir}/results/{options.job}").read()


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return refresh(
        spark,
        options.data_dir,
        options.schedule,
        options.output_dir,
        _resolve_run_time(options).date(),
    )


def _run_manifest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return load_manifest(
        spark, read_manifest(spark, options.manifest), f"{options.output_dir}/bronze"
    )


def _run_folders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = dict(options.source)
    return ingest_folders(
        spark,
        folders,
        options.output_dir,
        _resolve_run_time(options),
        options.max_age_hours,
        options.as_map,
    )


def _show_freshness(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    deliveries = list_file_deliveries(
        spark, {name: path for name, path, _ in options.source}
    )
    return compute_source_freshness(
        deliveries,
        _resolve_run_time(options),
        {name: int(hours) for name, _, hours in options.source},
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table_name, job = STREAMS[options.stream]
    return job(
        read_inbox_stream(spark, options.inbox, table_name, options.files_per_batch),
        **_get_job_kwargs(job, options),
    )


def _show_drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return drift_since_training(spark, options.output_dir).orderBy(
        "p_value", "feature_name"
    )


def _show_health(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return runs.compute_job_health(
        read_run_logs(spark, options.output_dir),
        _resolve_run_time(options),
        expected_jobs=SCHEDULES["both"],
    )


def _resolve_run_time(options: argparse.Namespace) -> datetime:
    """Return the start of the run date, or the current UTC time if no run date was given."""
    return (
        datetime.combine(options.run_date, time.min)
        if options.run_date
        else datetime.now(UTC).replace(tzinfo=None)
    )


def _get_job_kwargs(
    job: Callable[..., DataFrame], options: argparse.Namespace
) -> dict[str, object]:
    """Return the common options that the job's signature accepts."""
    now = _resolve_run_time(options)
    common_kwargs = {
        "output_dir": options.output_dir,
        "run_date": now.date(),
        "now": now,
    }
    return {
        name: value
        for name, value in common_kwargs.items()
        if name in inspect.signature(job).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local", action="store_true", help="size the session for this machine"
    )
    common.add_argument("--rows", type=int, default=20, help="result rows to show")
    common.add_argument(
        "--run-date",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="by default today",
    )

    parser = argparse.ArgumentParser(
        prog="shelfmark", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and what it is for")

    run_parser = subparsers.add_parser("run", parents=[common], help="run one job")
    run_parser.add_argument("job", choices=catalog.discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data-dir", required=True)
    run_parser.add_argument(
        "--output-dir", help="keep the job's files and its result here"
    )
    run_parser.set_defaults(action=_run_job)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[common], help="run the daily job, the weekly job or both"
    )
    refresh_parser.add_argument("schedule", choices=SCHEDULES)
    refresh_parser.add_argument("--data-dir", required=True)
    refresh_parser.add_argument("--output-dir", required=True)
    refresh_parser.set_defaults(action=_run_refresh)

    bronze_parser = subparsers.add_parser(
        "bronze", parents=[common], help="load the sources of a manifest into bronze"
    )
    bronze_parser.add_argument(
        "manifest", help="JSON list of {table_name, source_format, path}"
    )
    bronze_parser.add_argument("--output-dir", required=True)
    bronze_parser.set_defaults(action=_run_manifest)

    folders_parser = subparsers.add_parser(
        "folders",
        parents=[common],
        help="load folders of JSON files and report on each",
    )
    folders_parser.add_argument(
        "--source", nargs=2, action="append", required=True, metavar=("NAME", "PATH")
    )
    folders_parser.add_argument(
        "--as-map",
        action="append",
        default=[],
        metavar="NAME",
        help="its field names are data",
    )
    folders_parser.add_argument("--max-age-hours", type=int, default=MAX_AGE_HOURS)
    folders_parser.add_argument("--output-dir", required=True)
    folders_parser.set_defaults(action=_run_folders)

    freshness_parser = subparsers.add_parser(
        "freshness", parents=[common], help="rate landed files by their age"
    )
    freshness_parser.add_argument(
        "--source",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "PATH", "HOURS"),
    )
    freshness_parser.set_defaults(action=_show_freshness)

    stream_parser = subparsers.add_parser(
        "stream", parents=[common], help="work off the new files in an inbox"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument("--output-dir", required=True)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.set_defaults(action=_run_stream)

    drift_parser = subparsers.add_parser(
        "drift",
        parents=[common],
        help="test the latest features against their baselines",
    )
    drift_parser.add_argument("--output-dir", required=True)
    drift_parser.set_defaults(action=_show_drift)

    health_parser = subparsers.add_parser(
        "health", parents=[common], help="show how the refresh jobs have been running"
    )
    health_parser.add_argument("--output-dir", required=True)
    health_parser.set_defaults(action=_show_health)
    return parser
