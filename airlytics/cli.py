"""The command line: ``python -m airlytics --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airlytics import plans
from airlytics.functions.csv_fields import Dialect
from airlytics.jobs.etl import run_etl
from airlytics.jobs.exports import export_table, write_ranked_documents
from airlytics.jobs.load import ANNUAL
from airlytics.jobs.summary import HOME_CITY, SUMMARY, WORST_CITIES
from airlytics.session import build_session
from airlytics.sources.deliveries import watch_deliveries
from airlytics.sources.tables import watch_table
from airlytics.storage.formats import FILE_FORMATS, write_files
from airlytics.storage.versions import find_unused_versions
from airlytics.storage.warehouse import Warehouse
from airlytics.streaming.alerts import PoorSessions
from airlytics.streaming.daily import CsvIngest, MonthlyRollup
from airlytics.streaming.feed import DailyReadings, FeedLanding, SlidingMean
from airlytics.streaming.monitors import LatestStatus, MonitorOutages

MAX_DISPLAY_ROWS = 20

# The streaming jobs that need nothing but a folder to watch, with how each reads it.
_watch_live_readings = partial(watch_table, name="live_readings")
STREAM_JOBS = {
    "csv_ingest": (CsvIngest, watch_deliveries),
    "monthly_rollup": (MonthlyRollup, partial(watch_table, name="city_day")),
    "feed_landing": (FeedLanding, _watch_live_readings),
    "daily_readings": (DailyReadings, _watch_live_readings),
    "sliding_mean": (SlidingMean, _watch_live_readings),
    "poor_sessions": (PoorSessions, _watch_live_readings),
    "latest_status": (LatestStatus, _watch_live_readings),
    "monitor_outages": (MonitorOutages, _watch_live_readings),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airlytics").setLevel(logging.INFO)
    return options.run(options) or 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made queries of ``airlytics.plans``, by name."""
    topics = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    found = {}
    for topic in sorted(topics - {"inputs", "shared_sql"}):
        module = importlib.import_module(f"{plans.__name__}.{topic}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = function
    return found


def _etl(options: argparse.Namespace) -> int:
    """Load CSV deliveries into a warehouse and validate it. Exits with 1 if a report fails."""
    warehouse = _open_warehouse(options)
    result = run_etl(
        options.source,
        warehouse,
        baseline_city=options.baseline_city,
        home_city=options.home_city,
        load_id=options.load_id,
        dialect=Dialect(tuple(options.missing), tuple(options.date_format)),
    )
    for outcome in result.outcomes:
        print(f"{outcome.report}: {outcome}")
    for table in (SUMMARY, WORST_CITIES, HOME_CITY):
        print(table)
        warehouse.table(table).show(truncate=False)
    return 0 if result.passed else 1


def _sql(options: argparse.Namespace) -> None:
    """Run SQL statements on the published tables, and give the result of the last."""
    _output_result(_open_warehouse(options).run_script(options.script), options)


def _export(options: argparse.Namespace) -> None:
    """Export the annual view as CSV, JSON and Parquet, and as ranked yearly documents."""
    annual = _open_warehouse(options).table(ANNUAL)
    export_table(annual, options.folder, ANNUAL)
    write_ranked_documents(annual, options.folder)


def _watch(options: argparse.Namespace) -> None:
    """Bring a streaming job's tables up to date with the files that land in a folder."""
    spark = build_session(options.master)
    job_type, watch = STREAM_JOBS[options.job]
    job = job_type(spark, options.folder)
    job.start(watch(spark, options.inbox), options.interval).awaitTermination()
    job.read().show(MAX_DISPLAY_ROWS, truncate=False)


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    query = get_named_queries()[options.name]
    _output_result(query(build_session(options.master), options.data_dir), options)


def _list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_named_queries().items():
        print(f"{name:28} {inspect.getdoc(query)}")


def _unused(options: argparse.Namespace) -> None:
    """List the replaced table versions in the folder of a warehouse or a job. Removes nothing."""
    for path in find_unused_versions(build_session(options.master), options.folder):
        print(path)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.database, options.warehouse)


def _output_result(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        write_files(rows, f"{options.output}/result.{options.format}", options.format)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airlytics", description="Air-quality analytics on Spark"
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    commands = parser.add_subparsers(required=True, metavar="command")

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    warehouse.add_argument(
        "--database", default="air_quality", help="their catalog database"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="folder for the whole result; else its top is shown"
    )
    output.add_argument("--format", choices=FILE_FORMATS, default="parquet")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name, text = run.__name__.lstrip("_"), run.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    etl = command(_etl, warehouse)
    etl.add_argument("source", help="a CSV file or a folder of them")
    etl.add_argument(
        "--baseline-city", required=True, help="the city that reports compare with"
    )
    etl.add_argument(
        "--home-city", required=True, help="the city that the summary singles out"
    )
    etl.add_argument("--load-id", help="repeat it to resume an interrupted load")
    repeatable = {"action": "append", "default": []}
    etl.add_argument(
        "--missing", **repeatable, help="a further mark of a missing value, as N/A"
    )
    etl.add_argument(
        "--date-format", **repeatable, help="a further date format, as yyyy/MM/dd"
    )

    command(_sql, warehouse, output).add_argument(
        "script", help="statements between semicolons"
    )
    command(_export, warehouse).add_argument("folder")
    command(_unused).add_argument("folder")

    watch = command(_watch)
    watch.add_argument("job", choices=STREAM_JOBS)
    watch.add_argument("inbox", help="the folder to watch")
    watch.add_argument(
        "folder", help="the job's own folder, for its tables and its checkpoint"
    )
    watch.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )

    query = command(_query, output)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="folder with the <table>.parquet inputs")
    command(_list)
    return parser
