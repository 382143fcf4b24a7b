"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wickwork import schema
from wickwork.features.standard import MA_WINDOWS, MINUTE_BARS_PER_DAY, MOMENTUM_WINDOWS
from wickwork.jobs.audit import audit_folders
from wickwork.jobs.backfill import backfill_symbols
from wickwork.jobs.compaction import compact_store
from wickwork.jobs.daily import run_daily
from wickwork.jobs.features import FeatureJobs
from wickwork.jobs.feed_features import FeedFeatureJob
from wickwork.jobs.transfer import export_candles, import_archive
from wickwork.operators.versions import current_candles
from wickwork.plans.registry import all_queries
from wickwork.session import build_session
from wickwork.sources.archive import write_archive
from wickwork.sources.feeds import DEFAULT_ZONE
from wickwork.sources.history import PageSource, RecordedPages
from wickwork.sources.history_service import PaginatedHistoryClient, make_http_fetcher
from wickwork.sources.raw_store import RawStore
from wickwork.streaming.candles import (
    ClosedCandleLog,
    HourlyCandles,
    LiveIngest,
    LatestPriceJob,
)
from wickwork.streaming.features import LiveFeatures
from wickwork.streaming.health import FeedMonitor, GapAlerts, UptimeSessions
from wickwork.streaming.job import DEFAULT_INTERVAL
from wickwork.streaming.source import read_message_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

LIVE_JOBS = {
    "ingest": LiveIngest,
    "log": ClosedCandleLog,
    "board": LatestPriceJob,
    "hourly": HourlyCandles,
    "features": LiveFeatures,
    "gaps": GapAlerts,
    "monitor": FeedMonitor,
    "sessions": UptimeSessions,
}

HISTORY_START = date(2017, 1, 1)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in ``argv`` and show or write its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query against a directory containing the five input tables."""
    return all_queries()[args.name](spark, args.tables)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the days missing from the raw store for the given symbols."""
    request_args = args.symbols, args.interval, args.start, args.end
    return backfill_symbols(
        spark,
        *request_args,
        args.raw,
        _build_page_source(spark, args),
        args.type,
        args.zone
    ).days


def _features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute features for pending days, yesterday, or both."""
    jobs = FeatureJobs(
        spark,
        args.raw,
        args.features,
        args.ma_windows,
        args.momentum_windows,
        args.bars_per_day,
    )
    if args.task == "catch-up":
        return jobs.catch_up(_read_listing(spark, args))
    if args.task == "yesterday":
        return jobs.refresh_yesterday(args.today)
    return jobs.run_nightly(args.today, _read_listing(spark, args))


def _feed_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute features using each feed's configured windows and a lookback based on its interval."""
    job = FeedFeatureJob(_read_feeds(spark, args), args.raw, args.features)
    job.compute_days(job.raw.versions(args.days))


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit the raw store and feature table files, reporting pending days and problem files."""
    return audit_folders(
        _read_feeds(spark, args), args.raw, args.features, args.report
    ).days.filter("pending <> 'none'")


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill all feeds, then bring the features up to date."""
    feeds = _read_feeds(spark, args)
    window_options = {
        name: getattr(args, name)
        for name in ("ma_windows", "momentum_windows", "bars_per_day")
    }
    source = _build_page_source(spark, args)
    listing = _read_listing(spark, args)
    return run_daily(
        feeds, source, args.today, args.raw, args.features, listing, **window_options
    ).computed_days


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Stream live messages from a landing directory."""
    job = LIVE_JOBS[args.job](spark, args.root)
    messages = read_message_stream(spark, args.messages, args.files_per_batch)
    if args.compact:
        job.compact()
    if args.drain:
        return job.drain(messages)
    job.start(messages, args.every).awaitTermination()
    return None


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the raw store: drop superseded rows, move rows to their correct partition and merge live candles."""
    return compact_store(RawStore(spark, args.raw)).filter("changed")


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load an archive with one file per symbol and day into the raw store."""
    return import_archive(args.archive, RawStore(spark, args.raw), args.type)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the raw store to a day-partitioned table, or to an archive with one file per symbol and day."""
    raw_df = RawStore(spark, args.raw).read()
    if args.day_files:
        write_archive(raw_df, args.target, args.type)
    else:
        export_candles(current_candles(raw_df), args.target, args.type)


def _read_feeds(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schema.FEEDS_SCHEMA).parquet(args.feeds)


def _build_page_source(spark: SparkSession, args: argparse.Namespace) -> PageSource:
    if args.pages:
        return RecordedPages(
            spark.read.schema(schema.HISTORY_PAGES_SCHEMA).parquet(args.pages)
        )
    return PaginatedHistoryClient(make_http_fetcher(args.url), args.connections)


def _read_listing(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return (
        spark.read.schema(schema.STORED_FILES_SCHEMA).parquet(args.listing)
        if args.listing
        else None
    )


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(UTC).date()
    raw, features, feeds, file_type, fetch, compute = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    features.add_argument("--features", required=True, help="root of the feature table")
    feeds.add_argument("--feeds", required=True, help="table of feeds")
    raw.add_argument("--raw", required=True, help="root of the raw store")
    file_type.add_argument(
        "--type", choices=schema.FILE_TYPES, default="parquet", help="file type"
    )

    source_group = fetch.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help="candle endpoint of the history service")
    source_group.add_argument(
        "--pages", help="table of recorded attempts to answer from instead"
    )
    fetch.add_argument(
        "--connections", type=int, default=4, help="most calls at a time"
    )

    compute.add_argument("--today", type=date.fromisoformat, default=today)
    compute.add_argument(
        "--listing",
        help="table of day files to find pending days by, instead of fingerprints",
    )
    compute.add_argument("--ma-windows", type=int, nargs="+", default=MA_WINDOWS)
    compute.add_argument(
        "--momentum-windows", type=int, nargs="+", default=MOMENTUM_WINDOWS
    )
    compute.add_argument(
        "--bars-per-day",
        type=int,
        default=MINUTE_BARS_PER_DAY,
        help="sizes the lookback",
    )

    parser = argparse.ArgumentParser(
        prog="wickwork", description="Collect, check and analyse market candles."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result; without it, the first rows are shown",
        )
        subparser.set_defaults(command=command)
        return subparser

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("tables", help="folder of the five tables")

    backfill = add_command("backfill", _backfill, raw, file_type, fetch)
    backfill.add_argument("symbols", nargs="+")
    backfill.add_argument("--interval", default="1m")
    backfill.add_argument("--start", type=date.fromisoformat, default=HISTORY_START)
    backfill.add_argument("--end", type=date.fromisoformat, default=today)
    backfill.add_argument(
        "--zone", default=DEFAULT_ZONE, help="time zone of the store's days"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=LIVE_JOBS)
    stream.add_argument(
        "--messages",
        required=True,
        help="folder in which messages land as Parquet files",
    )
    stream.add_argument(
        "--root",
        required=True,
        help="folder of the job's tables; for ingest, the raw store",
    )
    stream.add_argument(
        "--every", default=DEFAULT_INTERVAL, help="time between batches"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--drain", action="store_true", help="stop once all landed messages are read"
    )
    stream.add_argument(
        "--compact",
        action="store_true",
        help="first merge the files that earlier batches appended",
    )

    tasks = ["catch-up", "yesterday", "nightly"]
    add_command("features", _features, raw, features, compute).add_argument(
        "task", choices=tasks
    )
    feed_features = add_command("feed-features", _feed_features, raw, features, feeds)
    feed_features.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs="+",
        help="days to compute; by default all",
    )
    add_command("daily", _daily, raw, features, feeds, fetch, compute)
    add_command("audit", _audit, raw, features, feeds).add_argument(
        "--report", required=True, help="table of problem files"
    )
    add_command("compact", _compact, raw)
    add_command("import", _import, raw, file_type).add_argument(
        "archive", help="folder with one subfolder per year"
    )
    export = add_command("export", _export, raw, file_type)
    export.add_argument("target")
    export.add_argument(
        "--day-files", action="store_true", help="write one file per symbol and day"
    )
    return parser
