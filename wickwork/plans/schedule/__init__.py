"""Queries that run the scheduled feature jobs or report their pending work."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.features.standard import MA_WINDOWS, MOMENTUM_WINDOWS, lookback_days
from wickwork.folders import create_scratch_folder
from wickwork.jobs.audit import audit_folders
from wickwork.jobs.feed_features import FeedFeatureJob
from wickwork.jobs.worklists import (
    find_missing_or_stale_days,
    number_pending_days,
    build_lookback_report,
    find_outdated_features,
)
from wickwork.operators.versions import keep_latest_version
from wickwork.plans import TODAY
from wickwork.schema import SYMBOL_DAY
from wickwork.sources.catalog import day_files
from wickwork.sources.raw_store import CandleTable, RawStore
from wickwork.sources.tables import ParquetTableFolder


def feature_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the days of raw data whose feature files are missing or undersized, in processing order."""
    pending_days = number_pending_days(
        find_missing_or_stale_days(ParquetTableFolder(spark, folder).stored_files)
    )
    return pending_days.select(
        *SYMBOL_DAY, "file_name", "reason", "raw_bytes", "feature_bytes", "work_order"
    )


def outdated_feature_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose features are stale after a data repair, or orphaned because the raw data is missing."""
    return find_outdated_features(ParquetTableFolder(spark, folder).stored_files)


def lookback_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each symbol-day's lookback period has enough rows to warm up its longest window."""
    tables = ParquetTableFolder(spark, folder)
    return build_lookback_report(tables.feeds, tables.candles)


def interval_lookback_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store each day's features using per-feed windows and lookback, and return the individual values."""
    tables = ParquetTableFolder(spark, folder)
    job = FeedFeatureJob(
        tables.feeds, tables.candles, create_scratch_folder(spark, "features").path
    )
    job.compute_days()
    return job.read()
