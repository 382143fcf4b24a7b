"""Import candles into the store and export them from it."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    substring_index,
)

from wickwork.folders import COMPACT_OPTIONS, materialize, scratch_scope
from wickwork.functions.times import DAY_MS, HOUR_MS, utc_day
from wickwork.operators.numbering import number_rows
from wickwork.operators.resampling import resample
from wickwork.schema import SYMBOL_DAY
from wickwork.sources.archive import read_archive
from wickwork.sources.catalog import parse_file_name, is_day_file_name, list_files
from wickwork.sources.day_table import DayTable, days_between, overwrite_day_table
from wickwork.sources.raw_store import UNVERSIONED_CANDLES_SCHEMA, RawStore

DEFAULT_RESAMPLE_WIDTHS = {"1h": HOUR_MS, "1d": DAY_MS}


def export_candles(candles: DataFrame, root: str, file_type: str = "csv") -> DayTable:
    """Write candles partitioned by UTC day as CSV with headers, or as Parquet, overwriting matching symbol-days."""
    table = DayTable(candles.sparkSession, root, UNVERSIONED_CANDLES_SCHEMA, file_type)
    table.replace(candles.withColumn("day", utc_day("open_time")))
    return table


def import_archive(
    archive_root: str, store: RawStore, file_type: str = "parquet"
) -> DataFrame:
    """Load an archive of day files into the store, assigning each row to the day in its file name.

    Returns one row per file, with statistics for its symbol-day in the store after the import.
    """
    spark = store.parquet.spark
    with scratch_scope():
        # Loading may take several passes, so materialize the archive to avoid reopening every file.
        archive_df = materialize(
            read_archive(spark, archive_root, file_type),
            "archive-rows",
            **COMPACT_OPTIONS,
        )
        store.load(archive_df, day=col("day"))

    file_name = substring_index("file_path", "/", -1)
    listing = list_files(spark, archive_root).filter(
        is_day_file_name(file_name) & file_name.endswith(file_type)
    )
    files = listing.select(
        file_name.alias("file_name"),
        "size_bytes",
        inline(array(parse_file_name(file_name))),
    )
    day_stats = (
        store.parquet.read()
        .groupBy(*SYMBOL_DAY)
        .agg(
            count("*").alias("row_count"),
            F.min("open_time").alias("first_open_time"),
            F.max("open_time").alias("last_open_time"),
            count_if(utc_day("open_time") != col("day")).alias("outside_rows"),
        )
    )
    report = files.join(day_stats, SYMBOL_DAY, "left")
    report = report.select(
        "file_name", *day_stats.columns, (col("size_bytes") > 0).alias("has_bytes")
    )
    return report.fillna(0, ["row_count", "outside_rows"])


def read_series(store: RawStore, start_date: date, end_date: date) -> DataFrame:
    """Read the rows in a date range, including duplicates and revisions, numbered per symbol in ``series_pos``."""
    # The last sort key breaks ties between duplicates, so a heavily duplicated row is spread over several tasks.
    df = store.read(days_between(start_date, end_date)).withColumn(
        "copy", monotonically_increasing_id()
    )
    return number_rows(
        df, ["symbol"], ["open_time", "write_seq", "copy"], "series_pos"
    ).drop("copy")


def write_resampled(
    candles: DataFrame, root: str, widths: Mapping[str, int] = DEFAULT_RESAMPLE_WIDTHS
) -> DataFrame:
    """Write a resampled candle table to ``<root>/<width>`` for each width, and return their union.

    Each width is rolled up from the largest earlier width that divides it, so the input is usually scanned only once.
    """
    candles_by_width: dict[int, DataFrame] = {1: candles}
    labelled_dfs = []
    for label, width_ms in sorted(widths.items(), key=lambda item: item[1]):
        source = candles_by_width[
            max(
                source_ms for source_ms in candles_by_width if width_ms % source_ms == 0
            )
        ]
        candles_by_width[width_ms] = overwrite_day_table(
            resample(source, width_ms), f"{root}/{label}"
        )
        labelled_dfs.append(candles_by_width[width_ms].withColumn("width", lit(label)))
    return reduce(DataFrame.unionByName, labelled_dfs)
