"""Command-line interface for the daily run, reports, SQL queries, batch jobs and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from epitally.domain import DEFAULT_END, DEFAULT_START, TRACKED_CONTINENT
from epitally.functions.dates import MONTH_NAMES
from epitally.jobs import GROUPS, JOBS
from epitally.operators.feed import FeedRun
from epitally.plans.exchange.catalog import run_sql
from epitally.plans.exchange.delivery import DailyDelivery
from epitally.plans.exchange.pages import PageStore, build_page_requests
from epitally.plans.exchange.transfers import import_case_batches
from epitally.plans.loading.daily_job import DailyJob
from epitally.plans.loading.ingest import (
    ALL_SERIES,
    TRACKED,
    FeedScope,
    IncompleteFeedError,
)
from epitally.plans.reports.dashboard import build_report_page
from epitally.session import build_session
from epitally.sources.cursors import read_load_log
from epitally.sources.database import Database
from epitally.sources.fetch import HttpSource
from epitally.sources.inputs import read_input
from epitally.sources.warehouse import Warehouse
from epitally.streaming.base import StreamJob
from epitally.streaming.ingest import FeedIngestStream
from epitally.streaming.monitors import LoadMonitorStream, SilentSeriesStream
from epitally.streaming.reports import IncidenceAlertStream, MonthlyTotalsStream
from epitally.streaming.totals import DailyDeltaStream, LatestTotalsStream

_STREAMS = {
    "ingest": FeedIngestStream,
    "daily-deltas": DailyDeltaStream,
    "latest-totals": LatestTotalsStream,
    "monthly-totals": MonthlyTotalsStream,
    "alerts": IncidenceAlertStream,
    "load-monitor": LoadMonitorStream,
    "silent-series": SilentSeriesStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, with job status messages sent to the log."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epitally").setLevel(logging.INFO)
    args.command(args)


def _daily(args: argparse.Namespace) -> None:
    """Fetch and ingest today's feeds, then append to the clean table."""
    warehouse = Warehouse(build_session(), args.work_dir)
    if args.countries and args.scope is ALL_SERIES:
        raise SystemExit("--countries and --all-series exclude each other.")
    scope = (
        FeedScope(None, tuple(args.countries), backfill=True)
        if args.countries
        else args.scope
    )
    store = PageStore(warehouse)
    job = DailyJob(warehouse, scope)
    requests = build_page_requests(
        warehouse.spark, args.run_date, args.continents, args.pages
    )
    if failed := store.fetch(
        requests, HttpSource(args.url, args.attempts), args.refetch
    ).failed:
        raise SystemExit(f"{failed} pages could not be fetched; nothing was loaded.")
    load = job.full_refresh if args.full_refresh else job.run
    try:
        load(FeedRun.of(args.run_date, store.responses(args.run_date)))
    except IncompleteFeedError as error:
        raise SystemExit(str(error)) from error


def _report(args: argparse.Namespace) -> None:
    """Show a country's counts for the latest day, a month and a date range from a clean table."""
    spark = build_session()
    if args.jdbc_url:
        daily_df = Database(args.jdbc_url).read(spark, args.table, args.split_by)
    else:
        daily_df = DailyJob(Warehouse(spark, args.work_dir), args.scope).daily.read()
    page = build_report_page(
        daily_df,
        args.country,
        args.year,
        args.month,
        args.start,
        args.end,
        args.scope.keys,
    )
    for section in fields(page):
        print(section.name.replace("_", " ").capitalize())
        getattr(page, section.name).show(
            max((args.end - args.start).days, 0) + 1, truncate=False
        )


def _send(args: argparse.Namespace) -> None:
    """Append the daily job's new per-country counts to an existing SQL table."""
    warehouse = Warehouse(build_session(), args.work_dir)
    delivery = DailyDelivery(warehouse, Database(args.jdbc_url), args.table)
    delivery.run(DailyJob(warehouse, args.scope).daily.read(), args.scope.keys)


def _sql(args: argparse.Namespace) -> None:
    """Run SQL on the daily job's tables: cases, deaths, daily, feed_quarantine and load_log."""
    warehouse = Warehouse(build_session(), args.work_dir)
    DailyJob(warehouse, args.scope)
    read_load_log(warehouse)
    session = warehouse.spark.newSession()
    session.catalog.setCurrentDatabase(warehouse.schema)
    _write_or_show(run_sql(session, args.statement), args)


def _list(_: argparse.Namespace) -> None:
    """List the batch jobs."""
    for group, jobs in GROUPS.items():
        print(group)
        for job in jobs:
            print(f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a batch job on the input tables."""
    job = JOBS[args.job]
    if args.work_dir and "work_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} keeps nothing in a work folder.")
    options = {"work_dir": args.work_dir} if args.work_dir else {}
    _write_or_show(job(build_session(), args.data_dir, **options), args)


def _import(args: argparse.Namespace) -> None:
    """Append headerless CSV batches of cases (date, total, country, area) to a table."""
    _write_or_show(
        import_case_batches(Warehouse(build_session(), args.work_dir), args.batches),
        args,
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job until its backlog is processed, or indefinitely on a trigger interval."""
    job = _create_stream_job(build_session(), args)
    if args.every:
        job.start(
            args.inbox, args.batch_size, processingTime=args.every
        ).awaitTermination()
    else:
        job.catch_up(args.inbox, args.batch_size)
    _write_or_show(job.read(), args)


def _create_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_class = _STREAMS[args.job]
    if job_class is not IncidenceAlertStream:
        return job_class(Warehouse(spark, args.work_dir))
    if not args.data_dir:
        raise SystemExit("Alerts need --data-dir for the register of areas.")
    return job_class(
        Warehouse(spark, args.work_dir), read_input(spark, args.data_dir, "areas")
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    work_opts, scope_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    work_opts.add_argument(
        "--work-dir", required=True, help="shared folder for tables and state"
    )
    scope_opts.add_argument(
        "--all-series",
        dest="scope",
        action="store_const",
        const=ALL_SERIES,
        default=TRACKED,
        help="every country and area instead of the tracked countries' national series",
    )
    output_opts.add_argument(
        "--output", help="new folder for the result; default: show the first rows"
    )

    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=list(parents)
        )
        subparser.set_defaults(command=handler)
        return subparser

    daily = add_command("daily", _daily, work_opts, scope_opts)
    daily.add_argument(
        "--url", required=True, help="may use {continent}, {metric} and {page_no}"
    )
    daily.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    daily.add_argument("--continents", nargs="+", default=[TRACKED_CONTINENT])
    daily.add_argument(
        "--countries", nargs="+", help="track these; new ones get their history"
    )
    daily.add_argument(
        "--pages", type=int, default=1, help="pages per continent and metric"
    )
    daily.add_argument("--attempts", type=int, default=HttpSource.max_attempts)
    daily.add_argument(
        "--refetch", action="store_true", help="also fetch pages already landed"
    )
    daily.add_argument(
        "--full-refresh", action="store_true", help="reset and rebuild the tables"
    )

    report = add_command("report", _report, scope_opts)
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--work-dir", help="the daily job's folder")
    source.add_argument("--jdbc-url", help="a SQL database that holds the clean table")
    report.add_argument(
        "--table", default="daily_counts", help="its name in that database"
    )
    report.add_argument(
        "--split-by", help="a number or date column, to read it in parallel"
    )
    report.add_argument("country")
    report.add_argument("year", type=int)
    report.add_argument("month", type=str.title, choices=MONTH_NAMES)
    report.add_argument("--start", type=date.fromisoformat, default=DEFAULT_START)
    report.add_argument("--end", type=date.fromisoformat, default=DEFAULT_END)

    send = add_command("send", _send, work_opts, scope_opts)
    send.add_argument("--jdbc-url", required=True, help="the SQL database")
    send.add_argument(
        "--table", required=True, help="its table, which is never altered"
    )

    add_command("sql", _sql, work_opts, scope_opts, output_opts).add_argument(
        "statement"
    )
    add_command("list", _list)

    run = add_command("run", _run, output_opts)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data-dir", required=True, help="folder of the input tables")
    run.add_argument(
        "--work-dir", help="shared folder for tables and state; default: a new one"
    )

    add_command("import", _import, work_opts, output_opts).add_argument(
        "batches", help="folder of CSV files"
    )

    stream = add_command("stream", _stream, work_opts, output_opts)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder of <delivery>/<table>/ folders"
    )
    stream.add_argument("--data-dir", help="folder of the input tables, for alerts")
    stream.add_argument(
        "--every", help='keep running with this interval, such as "5 minutes"'
    )
    stream.add_argument(
        "--batch-size", type=int, help="deliveries, or files, per micro-batch"
    )
    return parser
