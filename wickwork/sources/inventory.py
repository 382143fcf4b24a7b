"""Incremental inventory of a store by symbol and day, which avoids a nightly full scan."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from wickwork.folders import materialize, limit_listing_parallelism, scratch_scope
from wickwork.operators.versions import keep_latest_version
from wickwork.schema import CANDLE_FIELDS, LONG, SYMBOL_DAY, make_schema
from wickwork.sources.day_table import DayTable
from wickwork.sources.report_table import ReportTable


def candle_hash() -> Column:
    """Hash the twelve candle fields. Summing the hashes gives a fingerprint of a set of candles."""
    return F.hash(xxhash64(*CANDLE_FIELDS)).cast("long")


def count_candles(df: DataFrame) -> DataFrame:
    """Return the count (``candles``) and ``fingerprint`` of the latest candle versions per symbol and day."""
    hashed = df.select(
        *SYMBOL_DAY, "open_time", "write_seq", candle_hash().alias("hash")
    )
    latest = keep_latest_version(hashed, [*SYMBOL_DAY, "open_time"], "write_seq")
    return latest.groupBy(*SYMBOL_DAY).agg(
        count("*").alias("candles"), F.sum("hash").alias("fingerprint")
    )


def build_inventory(
    tables: Sequence[DayTable],
    summarize: Callable[[Collection[date]], DataFrame],
    cache_root: str,
) -> DataFrame:
    """Return the output of ``summarize`` for all days in ``tables``, recomputing only days whose files changed.

    Every write generates new file names, so a hash of a day's file paths shows whether the rows cached at
    ``cache_root`` are still valid. Losing the cache only costs one full scan.
    """
    empty_summary = summarize([])
    existing_tables = [table for table in tables if table.exists()]
    if not existing_tables:
        return empty_summary

    cache = ReportTable(
        empty_summary.sparkSession,
        cache_root,
        StructType([*empty_summary.schema, *make_schema(files=LONG)]),
    )
    with scratch_scope():
        fingerprints = materialize(
            _fingerprint_files_by_day(existing_tables), "files-by-day"
        )
        cached_fingerprints = cache.read().select(*fingerprints.columns).distinct()
        changed_days = [
            row.day
            for row in fingerprints.join(
                cached_fingerprints, fingerprints.columns, "left_anti"
            ).collect()
        ]
        unchanged_rows = cache.read().join(
            fingerprints, fingerprints.columns, "left_semi"
        )
        cache.replace(
            unchanged_rows.unionByName(
                summarize(changed_days).join(fingerprints, "day")
            )
        )
    return cache.read().drop("files")


def _fingerprint_files_by_day(tables: Sequence[DayTable]) -> DataFrame:
    spark = tables[0].spark
    with limit_listing_parallelism(spark):
        files = spark.read.load(
            [table.folder.path for table in tables],
            "binaryFile",
            recursiveFileLookup=True,
        )
    day = regexp_extract("path", ".*/day=([^/]+)/", 1).try_cast("date")
    return (
        files.groupBy(day.alias("day"))
        .agg(bit_xor(xxhash64("path")).alias("files"))
        .dropna()
    )
