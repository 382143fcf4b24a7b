"""Queries that check the completeness and validity of stored candles."""

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from wickwork.folders import create_scratch_folder
from wickwork.plans import TODAY
from wickwork.quality import gaps, prices, rules, versions
from wickwork.schema import CANDLE_KEY
from wickwork.sources.report_table import report_problems, save_report
from wickwork.sources.tables import ParquetTableFolder

log = logging.getLogger(__name__)

NIGHTLY_RUN_TIME = time(0, 5, tzinfo=UTC)


def candle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each symbol's history as time ranges to refetch."""
    tables = ParquetTableFolder(spark, folder)
    return gaps.find_missing_ranges(tables.feeds, tables.candles)


def gap_filled_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return candles on a regular time grid, with intraday gaps forward-filled."""
    tables = ParquetTableFolder(spark, folder)
    return gaps.fill_gaps(tables.feeds, tables.candles)


def market_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which nearly all active symbols have no data."""
    tables = ParquetTableFolder(spark, folder)
    return gaps.find_outage_hours(tables.feeds, tables.candles)


def candle_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Split the deduplicated candles into clean and quarantine tables, and return one row per rule violation."""
    tables = ParquetTableFolder(spark, folder)
    root = create_scratch_folder(spark, "rules")
    result = rules.split_by_rules(
        tables.feeds, tables.candles, root / "clean", root / "quarantine"
    )
    return result.quarantined.select(
        *CANDLE_KEY, explode("broken_rules").alias("rule_name"), "write_seq"
    )


def candle_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find candles with multiple stored versions and report which fields changed."""
    return versions.find_revised_candles(ParquetTableFolder(spark, folder).candles)


def live_store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile live feed candles against stored candles by day."""
    tables = ParquetTableFolder(spark, folder)
    return versions.reconcile_live_candles(tables.live_messages, tables.candles)


def flatline_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of constant prices, which indicate a trading halt or a stale feed."""
    return prices.find_flat_runs(ParquetTableFolder(spark, folder).candles)


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect closing prices that are local outliers and likely bad ticks."""
    return prices.detect_spikes(ParquetTableFolder(spark, folder).candles)
