"""Queries that replay recorded live messages through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.folders import create_scratch_folder
from wickwork.jobs.collection import run_concurrent_ingestion
from wickwork.sources.raw_store import RawStore
from wickwork.sources.tables import ParquetTableFolder
from wickwork.streaming.candles import (
    ClosedCandleLog,
    HourlyCandles,
    LiveIngest,
    LatestPriceJob,
)
from wickwork.streaming.features import LiveFeatures
from wickwork.streaming.health import FeedMonitor, GapAlerts, UptimeSessions
from wickwork.streaming.job import LiveJob
from wickwork.streaming.source import replay_messages


def live_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert closed live candles into a store seeded with the deduplicated candles."""
    tables = ParquetTableFolder(spark, folder)
    job = LiveIngest(spark, create_scratch_folder(spark, "live") / "raw")
    job.store.load_current(tables.candles)
    return job.drain(replay_messages(tables.live_messages))


def stream_closed_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Log all delivered versions of each closed candle, without duplicates."""
    return _run_on_replay(ClosedCandleLog, spark, folder)


def stream_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of the latest price per symbol."""
    return _run_on_replay(LatestPriceJob, spark, folder)


def stream_hourly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly candles, updating them when a late or corrected candle arrives."""
    return _run_on_replay(HourlyCandles, spark, folder)


def stream_features(spark: SparkSession, folder: str) -> DataFrame:
    """Update indicators as candles close, recomputing them when historical data changes."""
    return _run_on_replay(LiveFeatures, spark, folder)


def stream_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of gaps in the live feed."""
    return _run_on_replay(GapAlerts, spark, folder)


def stream_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count live messages by symbol, hour and message type."""
    return _run_on_replay(FeedMonitor, spark, folder)


def stream_uptime_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Track the sessions during which each subscription received messages."""
    return _run_on_replay(UptimeSessions, spark, folder)


def _run_on_replay(job: type[LiveJob], spark: SparkSession, folder: str) -> DataFrame:
    return job(spark, create_scratch_folder(spark, "live").path).drain(
        replay_messages(ParquetTableFolder(spark, folder).live_messages)
    )
