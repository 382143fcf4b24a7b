"""Queries that write, read and maintain the candle store."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from wickwork.folders import create_scratch_folder
from wickwork.functions.times import day_label
from wickwork.jobs.compaction import compact_store
from wickwork.jobs.transfer import (
    export_candles,
    import_archive,
    read_series,
    write_resampled,
)
from wickwork.operators.lookup import lookup_by_day
from wickwork.operators.versions import current_candles
from wickwork.plans import TODAY
from wickwork.schema import CANDLE_FIELDS, CANDLE_KEY
from wickwork.sources.archive import write_archive
from wickwork.sources.catalog import classify_files
from wickwork.sources.raw_store import RawStore
from wickwork.sources.tables import ParquetTableFolder


def build_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each listed file as daily data (with its symbol and day), temporary or unrecognized."""
    return classify_files(ParquetTableFolder(spark, folder).stored_files).drop(
        "modified_at"
    )


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate candles, keeping the most recently written version of each."""
    return current_candles(ParquetTableFolder(spark, folder).candles)


def import_day_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Export the candles as one file per symbol and day, import that archive, and return a per-file report."""
    root = create_scratch_folder(spark, "archive")
    write_archive(
        ParquetTableFolder(spark, folder).candles.withColumnRenamed("file_day", "day"),
        root / "archive",
    )
    return import_archive(root / "archive", RawStore(spark, root / "raw"))


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the deduplicated candles to daily CSV files and read them back."""
    exported = export_candles(
        current_candles(ParquetTableFolder(spark, folder).candles),
        create_scratch_folder(spark, "export") / "csv",
    )
    labels = year("day").alias("day_year"), day_label("symbol", "day").alias(
        "day_label"
    )
    return exported.read().select("symbol", *labels, *CANDLE_FIELDS)


def scan_candle_range(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Store all rows partitioned by day, and read the three days before ``today`` as one indexed series per symbol."""
    store = _create_temp_store(spark)
    store.load(ParquetTableFolder(spark, folder).candles)
    series = read_series(store, today - timedelta(3), today - timedelta(1))
    return series.select("symbol", "series_pos", "day", "write_seq", *CANDLE_FIELDS)


def store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Store all rows partitioned by ``file_day``, compact the store, and report the changes per symbol-day."""
    store = _create_temp_store(spark)
    store.load(ParquetTableFolder(spark, folder).candles, day=col("file_day"))
    return compact_store(store)


def resample_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the deduplicated candles into hourly and daily tables."""
    resampled = write_resampled(
        current_candles(ParquetTableFolder(spark, folder).candles),
        create_scratch_folder(spark, "resampled").path,
    )
    return resampled.select(
        "symbol", "width", *resampled.drop("symbol", "width").columns
    )


def _create_temp_store(spark: SparkSession) -> RawStore:
    return RawStore(spark, create_scratch_folder(spark, "store") / "raw")
