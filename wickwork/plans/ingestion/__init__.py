"""Queries for historical backfills and payload decoding."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.folders import materialize, create_scratch_folder
from wickwork.functions.times import utc_day
from wickwork.jobs.worklists import (
    summarize_backlog,
    find_days_to_fetch,
    list_expected_days,
)
from wickwork.operators.versions import current_candles
from wickwork.quality.rejects import quarantine_rejects
from wickwork.quality.service import (
    summarize_delivery_latency,
    summarize_fetch_failures,
)
from wickwork.schema import CANDLE_FIELDS, SYMBOL_DAY
from wickwork.sources.feeds import validate_feeds
from wickwork.sources.messages import decode_messages
from wickwork.sources.raw_store import RawStore
from wickwork.sources.tables import ParquetTableFolder


def feed_config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's normalized config, validation flags, bar duration and lookback."""
    return validate_feeds(ParquetTableFolder(spark, folder).feeds).select(
        "symbol",
        "bar_interval",
        "interval_ok",
        "step_ms",
        "bars_per_day",
        "file_type",
        "file_type_ok",
        "windows_ok",
        "lookback_days",
    )


def day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """List the expected days for each runnable feed, with file path, time bounds and expected bar count."""
    days = list_expected_days(
        ParquetTableFolder(spark, folder).feeds
    ).withColumnRenamed("bars_per_day", "expected")
    return days.select(*SYMBOL_DAY, "file_path", "start_time", "end_time", "expected")


def backfill_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the days to backfill, with the reason and time bounds of each request."""
    tables = ParquetTableFolder(spark, folder)
    pending_days = find_days_to_fetch(tables.feeds, tables.stored_files)
    return pending_days.select(
        *SYMBOL_DAY, "file_path", "reason", "size_bytes", "start_time", "end_time"
    )


def backlog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the count and age of days awaiting a fetch or feature computation, per symbol."""
    tables = ParquetTableFolder(spark, folder)
    return summarize_backlog(tables.feeds, tables.stored_files)


def live_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode well-formed messages for open and closed candles into typed, deduplicated rows."""
    decoded = decode_messages(ParquetTableFolder(spark, folder).live_messages).filter(
        "is_closed IS NOT NULL"
    )
    return decoded.select(
        "msg_seq", "symbol", "is_closed", "sent_time", *CANDLE_FIELDS
    ).distinct()


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid pages, page rows and messages, and return them with their rejection reasons."""
    tables = ParquetTableFolder(spark, folder)
    root = create_scratch_folder(spark, "rejects")
    return quarantine_rejects(
        tables.history_pages, tables.live_messages, root / "quarantine"
    ).drop("original_text")


def fetch_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize history service failures, rate limiting and exhausted retries per symbol."""
    return summarize_fetch_failures(ParquetTableFolder(spark, folder).history_pages)


def delivery_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily delivery latency quantiles for closed candles."""
    return summarize_delivery_latency(ParquetTableFolder(spark, folder).live_messages)
