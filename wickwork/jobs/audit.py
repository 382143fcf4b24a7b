"""Read-only audit of a raw store and its feature table, based on the files actually in storage."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    when,
    zeroifnull,
)

from wickwork.folders import Folder, materialize, resolve_arrow_path
from wickwork.schema import LONG, STRING, SYMBOL_DAY, make_schema
from wickwork.sources.catalog import list_files
from wickwork.sources.day_table import DayTable, Partition
from wickwork.sources.feeds import build_feed_calendar
from wickwork.sources.raw_store import RawStore
from wickwork.sources.report_table import report_problems

log = logging.getLogger(__name__)

# Patterns for the paths that the jobs write, relative to the root of a raw store or feature table.
_PARTITION_PATTERN = r"year=\d+/day=[\d-]{10}/(?:bucket=\d+/)?"
_DATA_FILE_PATTERNS = {
    "raw": rf"(?:parquet|live)/{_PARTITION_PATTERN}part-[^/]+\.parquet|csv/{_PARTITION_PATTERN}part-[^/]+\.csv",
    "feature": rf"{_PARTITION_PATTERN}part-[^/]+\.parquet",
}
_TEMP_FILE_PATTERN = (
    r"(?:.*/)?(?:_temporary|_stage-[^/]+|\.spark-staging-[^/]+)/.*|.*\.tmp"
)
_METADATA_FILE_PATTERN = (
    r"(?:checkpoint|_?inventory|_?rejected_feeds|last_backfill|backfill_runs)/.*"
    r"|(?:.*/)?(?:_SUCCESS|_local-days|_buckets-\d+|_columns-\w+|\.[^/]+\.crc)"
)

# Expected trailing bytes of a complete file, by format.
_FILE_TRAILERS = {"parquet": b"PAR1", "csv": b"\n"}


@dataclass(frozen=True, eq=False)
class AuditResult:
    """Row counts, sizes and ``pending`` work per symbol-day, plus the temporary, stray and damaged files."""

    days: DataFrame
    problem_files: DataFrame

    def worklist(self, pending: str) -> DataFrame:
        """Return the symbol-days pending ``fetch`` or ``features``, in the format that those two jobs accept."""
        return self.days.filter(col("pending") == pending).select(*SYMBOL_DAY)

    def damaged_partitions(self, table: DayTable) -> list[Partition]:
        """Return the partitions with damaged files, to ``clear`` before their days are refetched or recomputed."""
        damaged_files = self.problem_files.filter("kind = 'damaged'").filter(
            col("path").startswith(table.folder / "year=")
        )
        day, bucket = (
            regexp_extract("path", rf".*/{name}=([^/]+)/", 1)
            for name in Partition._fields
        )
        partitions = damaged_files.select(
            day.cast("date"), zeroifnull(bucket.try_cast("int"))
        ).distinct()
        return [Partition(*row) for row in partitions.collect()]


def audit_folders(
    feeds: DataFrame, raw_root: str, feature_root: str, report_root: str
) -> AuditResult:
    """Report raw and feature row counts, byte sizes and pending work for every stored or expected symbol-day.

    A partition with an empty or truncated file is treated as empty. Problem files are listed at ``report_root``.
    """
    spark = feeds.sparkSession
    tables = {
        "raw": RawStore(spark, raw_root).tables,
        "feature": [
            DayTable(spark, feature_root, make_schema(symbol=STRING, open_time=LONG))
        ],
    }
    files = _classify_files(spark, raw_root, "raw").union(
        _classify_files(spark, feature_root, "feature")
    )
    files = materialize(files, "files")
    problem_files = files.filter(col("kind").isin("temporary", "stray", "damaged"))
    problem_files = report_problems(
        log, "Temporary, stray and damaged files", problem_files, report_root
    )

    damaged_dirs = files.filter("kind = 'damaged'").select(_parent_path())
    valid_files = (
        files.filter("kind = 'data'")
        .select("path", "size_bytes", _parent_path())
        .join(damaged_dirs, "parent", "left_anti")
    )

    def summarize_layer(layer: str) -> DataFrame:
        file_stats = reduce(
            DataFrame.union, map(_count_rows_by_file, tables[layer])
        ).join(valid_files, "path")
        totals = F.sum("count").alias(f"{layer}_rows"), F.sum("size_bytes").alias(
            f"{layer}_bytes"
        )
        return file_stats.groupBy(*SYMBOL_DAY).agg(*totals)

    day_stats = summarize_layer("raw").join(
        build_feed_calendar(feeds).select(*SYMBOL_DAY), SYMBOL_DAY, "full"
    )
    day_stats = day_stats.join(summarize_layer("feature"), SYMBOL_DAY, "left").fillna(0)
    pending = (
        when(col("raw_rows") == 0, "fetch")
        .when(col("feature_rows") == 0, "features")
        .otherwise("none")
    )
    size_cols = ("raw_rows", "feature_rows", "raw_bytes", "feature_bytes")
    return AuditResult(
        materialize(
            day_stats.select(*SYMBOL_DAY, *size_cols, pending.alias("pending")), "audit"
        ),
        problem_files,
    )


def _classify_files(spark: SparkSession, root: str, layer: str) -> DataFrame:
    root_uri = Folder(spark, root).path

    @arrow_udf("boolean")
    def is_file_complete(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_arrow_path(root_uri)

        def has_valid_trailer(path: str) -> bool:
            trailer = _FILE_TRAILERS[path.rpartition(".")[2]]
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                return (
                    file.size() > len(trailer)
                    and file.read_at(len(trailer), file.size() - len(trailer))
                    == trailer
                )

        for paths in batches:
            yield pa.array(
                [path and has_valid_trailer(path) for path in paths.to_pylist()],
                pa.bool_(),
            )

    def path_matches(pattern: str) -> Column:
        return col("file_path").rlike(rf"\A(?:{pattern})\z")

    is_complete = is_file_complete(
        when(path_matches(_DATA_FILE_PATTERNS[layer]), col("file_path"))
    )
    kind = (
        when(col("whole"), "data")
        .when(~col("whole"), "damaged")
        .when(path_matches(_TEMP_FILE_PATTERN), "temporary")
        .when(path_matches(_METADATA_FILE_PATTERN), "bookkeeping")
        .otherwise("stray")
    )
    path = concat(lit(f"{root_uri}/"), "file_path")
    files = list_files(spark, root).withColumn("whole", is_complete)
    return files.select(path.alias("path"), kind.alias("kind"), "size_bytes")


def _count_rows_by_file(table: DayTable) -> DataFrame:
    counts = table.read_by_file().groupBy(*SYMBOL_DAY, "_metadata.file_path").count()
    relative_path = regexp_extract("file_path", ".*(/year=.*)", 1)
    return counts.withColumn("path", concat(lit(table.folder.path), relative_path))


def _parent_path() -> Column:
    return regexp_replace("path", "/[^/]*$", "").alias("parent")
