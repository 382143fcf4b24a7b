"""A multi-symbol table stored as plain Parquet or CSV and partitioned as ``year=YYYY/day=YYYY-MM-DD``.

Files hold multiple symbols, sorted by symbol and time: most symbols have few rows, so one file per symbol-day would
create too many small files. Large tables also hash-partition each day by symbol into ``bucket=N`` folders, so that
updating a few symbols rewrites only their buckets.

Partitions are replaced with Spark's dynamic partition overwrite, which moves completed folders into place. A table
must have only one writer at a time.
"""

import logging
import math
import zlib
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lit,
    regexp_extract,
    year,
)
from pyspark.sql.types import IntegerType, StructType

from wickwork.folders import (
    COMPACT_OPTIONS,
    PARQUET_OPTIONS,
    Folder,
    ManagedFolder,
    estimate_input_bytes,
    materialize,
    limit_listing_parallelism,
)
from wickwork.functions.times import epoch_day, floor_to, range_pushdown_filter, utc_day
from wickwork.operators.lookup import lookup, lookup_by_day
from wickwork.schema import (
    DATE,
    FILE_TYPES,
    STRING,
    SYMBOL_DAY,
    create_empty_df,
    make_schema,
)
from wickwork.settings import BUCKET_BYTES, STORE_BUCKETS, overridden
from wickwork.validation import require_choice

log = logging.getLogger(__name__)

_FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS | COMPACT_OPTIONS,
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    },
}

# Bounds on the target size of a write task, in shuffle bytes.
_MIN_TASK_BYTES = 2 * 2**20
_MAX_TASK_BYTES = 32 * 2**20

# Input bytes per initial shuffle partition. AQE then coalesces the small partitions.
_INPUT_BYTES_PER_PARTITION = 4 * 2**20

# A split is a set of symbols within one partition, sized for a single task to compute and write.
SPLIT_COLUMN = "_share"
_MIN_SPLIT_ROWS = 10_000
_MAX_SPLIT_ROWS = 250_000
_SPLITS_PER_CORE = 8

# Empty marker files whose names record the table layout and the status of a staged write.
_BUCKETS_MARKER_PREFIX = "_buckets-"
_COLUMNS_MARKER_PREFIX = "_columns-"
_STAGING_DIR = "_stage"
_STAGE_READY = "ready"
_STAGE_RECOVERED = "recovered"

# By default, date filters are pushed down to the Parquet reader in Java's legacy calendar, which lacks some days.
_EXACT_DATE_FILTER_OPTIONS = {"spark.sql.datetime.java8API.enabled": "true"}

_MAX_CONCURRENT_DELETES = 8
_SMALL_FILES_PER_PARTITION = 3

# All files from the same write have the same UUID in their names.
_WRITE_ID_PATTERN = r"/part-\d+-([0-9a-f-]{36})[^/]*$"


class Partition(NamedTuple):
    """A (day, bucket) partition, the unit in which a day table is rewritten."""

    day: date
    bucket: int


def days_between(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


class DayTable:
    """A day-partitioned table. Rows have ``day`` plus ``columns``, which include ``symbol`` and the ``time`` column."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: StructType,
        file_type: str = "parquet",
        time: str = "open_time",
    ):
        require_choice("file_type", file_type, FILE_TYPES)
        self.spark = spark
        self.folder = Folder(spark, root)
        self.columns = columns
        self.file_type = file_type
        self.time = time
        self.schema = StructType([*make_schema(day=DATE), *columns])

    @cached_property
    def buckets(self) -> int:
        """The number of symbol buckets per day. It is fixed when the table is first written."""
        markers = self.folder.names(f"{_BUCKETS_MARKER_PREFIX}*")
        return (
            int(markers[0].removeprefix(_BUCKETS_MARKER_PREFIX))
            if markers
            else STORE_BUCKETS.get(self.spark)
        )

    def exists(self) -> bool:
        return bool(self.folder.names("year=*"))

    def days(self) -> set[date]:
        """Return the days that have a partition folder."""
        return {
            date.fromisoformat(name.removeprefix("day="))
            for name in self.folder.names("year=*/day=????-??-??")
        }

    def partitions(self, days: Collection[date] | None = None) -> set[Partition]:
        """List existing partitions, optionally limited to ``days``. Makes one file system call per day."""
        if self.buckets == 1:
            stored = (
                self.days()
                if days is None
                else [day for day in days if self.folder.has(_day_partition_path(day))]
            )
            return {Partition(day, 0) for day in stored}
        return {
            Partition(day, int(name.removeprefix("bucket=")))
            for day in (self.days() if days is None else days)
            for name in self.folder.names(f"{_day_partition_path(day)}/bucket=*")
        }

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table or only ``days``. Other days are pruned before listing, and missing days are skipped."""
        return self._scan(days, lit(True))

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        days = {partition.day for partition in partitions}
        covers_all_buckets = len(partitions) == len(days) * self.buckets
        return (
            self.read(days)
            if covers_all_buckets
            else self._scan(days, self._among(partitions, "bucket"))
        )

    def read_symbol_days(self, symbol_days: DataFrame) -> DataFrame:
        """Read the rows for the given symbol-days, joined with the other columns of ``symbol_days``."""
        return lookup(
            self.read_partitions(self.partitions_of(symbol_days)),
            symbol_days,
            SYMBOL_DAY,
        )

    def read_periods(self, periods: DataFrame, length_ms: int) -> DataFrame:
        """Read the rows in the given time ranges, each identified by ``symbol``, ``day`` and start time ``period``.

        The ranges are pushed down to the Parquet reader, so it skips files that were appended for other times.
        """
        ranges = (
            periods.select("day", expr(self._symbol_bucket), "period")
            .distinct()
            .collect()
        )
        df = self.read_partitions({Partition(day, bucket) for day, bucket, _ in ranges})
        pruned_df = df.filter(
            range_pushdown_filter(
                self.time, {(row.period, row.period + length_ms) for row in ranges}
            )
        )
        keys = periods.select("symbol", "period")
        return lookup(
            pruned_df.withColumn("period", floor_to(self.time, length_ms)),
            keys,
            keys.columns,
            "left_semi",
        )

    def read_by_file(self) -> DataFrame:
        """Return the ``symbol``, ``day`` and file ``_metadata`` of every readable row, tolerating corrupt files."""
        if not self.exists():
            return create_empty_df(
                self.spark,
                make_schema(
                    symbol=STRING, day=DATE, _metadata=make_schema(file_path=STRING)
                ),
            )
        df = self._load(
            [self.folder / "year=*/day=*"], ignoreCorruptFiles=True, mode="PERMISSIVE"
        )
        return df.select(*SYMBOL_DAY, "_metadata")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions for the symbol-days in ``df``. Collects at most days * buckets rows for any input."""
        return {
            Partition(*row)
            for row in df.select("day", expr(self._symbol_bucket)).distinct().collect()
        }

    def lies_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows whose symbol and day belong to one of ``partitions``."""
        return self._among(partitions, self._symbol_bucket)

    def with_shares(
        self, df: DataFrame, day: str = "day", tally: DataFrame | None = None
    ) -> DataFrame:
        """Add ``SPLIT_COLUMN`` to the input that the table's rows are computed from, based on the target ``day``.

        Work partitioned by that day and the split produces co-located (``gathered``) results, which can be written
        without another shuffle. This takes one scan of the two key columns, which also sizes a new table's buckets.
        If ``tally`` provides ``_rows`` counts per symbol and target day, it is scanned instead.
        """
        sizes = (
            _collect_day_sizes(df, day)
            if tally is None
            else _collect_day_sizes(tally, day, weight="_rows")
        )
        self._choose_buckets(df, sizes)
        split_rows = sum(size.rows for size in sizes) // (
            _SPLITS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        day_limit = self.buckets * min(
            max(split_rows, _MIN_SPLIT_ROWS), _MAX_SPLIT_ROWS
        )
        large_days = [
            {day: size.day, SPLIT_COLUMN: math.ceil(size.rows / day_limit)}
            for size in sizes
            if size.rows > day_limit
        ]
        if not large_days:
            return df.withColumn(SPLIT_COLUMN, expr(self._symbol_bucket))
        joined_df = df.join(
            broadcast(self.spark.createDataFrame(pa.Table.from_pylist(large_days))),
            day,
            "left",
        )
        return joined_df.withColumn(
            SPLIT_COLUMN,
            expr(f"int(pmod(hash(symbol), {self.buckets} * nvl({SPLIT_COLUMN}, 1)))"),
        )

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._choose_buckets(df)
        self._write(self._balanced(df), "append")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        if self.exists():
            self.recover()
            self.rewrite(df, self.partitions())
        else:
            self.replace(df)

    def replace(
        self,
        df: DataFrame,
        keys: DataFrame | None = None,
        gathered: bool = False,
        tally: DataFrame | None = None,
        may_be_hot: bool = True,
    ) -> None:
        """Upsert ``df``, replacing the existing rows that match ``keys`` and keeping all others.

        ``keys`` holds distinct values of ``symbol``, ``day`` and any other key columns, and must cover all of ``df``.
        It defaults to the symbol-days in ``df``. For ``gathered``, see ``with_shares``; for ``may_be_hot``, which
        refers to key skew in the existing rows, see ``lookup_by_day``.

        ``tally`` lists every symbol-day in ``keys`` with a lower bound on its new row count (``_rows``, possibly 0).
        Passing it avoids the scans that determine which partitions are affected and which end up empty.
        """
        self.recover()
        affected, new_row_counts = set(), {}
        if self.exists():
            keys = (
                materialize(df.select(*SYMBOL_DAY).distinct(), "keys")
                if keys is None
                else keys
            )
            if tally is None:
                affected = self.partitions_of(keys)
            else:
                new_row_counts = self._rows_by_partition(tally)
                affected = set(new_row_counts)
            affected &= self.partitions({partition.day for partition in affected})
        if not affected:
            if not gathered:
                self._choose_buckets(df)
            self._write(
                self._placed(df) if gathered else self._balanced(df), "overwrite"
            )
            return
        existing_df = self.read_partitions(affected)
        if self.time in keys.columns:
            retained_df = lookup_by_day(
                existing_df, keys, keys.columns, "left_anti", self.time, may_be_hot
            )
        else:
            retained_df = lookup(existing_df, keys, keys.columns, "left_anti")
        maybe_empty = {
            partition for partition in affected if not new_row_counts.get(partition)
        }
        if _needs_compaction(existing_df, len(affected)):
            self.rewrite(
                retained_df.unionByName(df.select(*self.schema.names)), maybe_empty
            )
        else:
            self._rewrite(
                self._placed(retained_df).union(
                    self._placed(df) if gathered else self._balanced(df)
                ),
                maybe_empty,
            )

    def rewrite(self, df: DataFrame, partitions: Collection[Partition] = ()) -> None:
        """Overwrite every partition that has rows in ``df``, and truncate the remaining ``partitions``.

        ``df`` may be derived from this table, provided the table was read after ``recover``.
        """
        self._rewrite(self._balanced(df), partitions)

    def _rewrite(
        self, bucketed_df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Stage and commit the rows. Staged rows are clustered by partition, so the commit needs no shuffle."""
        staging_dir = ManagedFolder(self.spark, self.folder.path, _STAGING_DIR)
        try:
            sorted_df = bucketed_df.sortWithinPartitions(
                "day", "bucket", "symbol", self.time
            )
            with overridden(
                bucketed_df.sparkSession, _get_rebalance_options(bucketed_df)
            ):
                sorted_df.write.options(**_FORMAT_OPTIONS["parquet"]).parquet(
                    staging_dir / "rows"
                )
            if partitions and (
                empty_partitions := self._absent_from(staging_dir, partitions)
            ):
                partition_keys = pa.Table.from_pylist(
                    [partition._asdict() for partition in empty_partitions]
                )
                self.spark.createDataFrame(partition_keys).write.parquet(
                    staging_dir / "emptied"
                )
        except Exception:
            staging_dir.delete()
            raise
        self._publish(staging_dir)

    def compact(self, filter_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Compact each partition that has files from multiple writes, keeping the rows returned by ``filter_rows``."""
        self.recover()
        write_count = count_distinct(
            regexp_extract("_metadata.file_path", _WRITE_ID_PATTERN, 1)
        ).alias("writes")
        counts_df = (
            self.read_by_file()
            .groupBy("day", expr(self._symbol_bucket))
            .agg(write_count)
        )
        if fragmented := {
            Partition(day, bucket)
            for day, bucket, _ in counts_df.filter("writes > 1").collect()
        }:
            self.rewrite(filter_rows(self.read_partitions(fragmented)), fragmented)

    def clear(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions, leaving a single zero-row file in each."""
        empty_df = create_empty_df(self.spark, self.columns)

        def truncate_partition(partition: Partition) -> None:
            path = _day_partition_path(partition.day) + (
                f"/bucket={partition.bucket}" if self.buckets > 1 else ""
            )
            empty_df.write.save(
                self.folder / path,
                self.file_type,
                "overwrite",
                **_FORMAT_OPTIONS[self.file_type],
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_DELETES) as pool:
            list(pool.map(truncate_partition, partitions))

    def require_settled(self) -> None:
        """Raise if a commit is in progress or was interrupted, since a reader could then miss entire days."""
        if self._pending_stages():
            raise RuntimeError(
                f"a write to {self.folder.path} is unfinished; wait for its job, or run that again"
            )

    def recover(self) -> None:
        """Complete any interrupted commit. Writers call this before reading the table."""
        if set(self.folder.names(f"{_COLUMNS_MARKER_PREFIX}*")) - {self._columns_mark}:
            # Retained rows are rewritten too, and would silently lose any columns missing from this schema.
            raise ValueError(
                f"{self.folder.path} holds other columns or another file type; write to a new folder"
            )
        for staging_dir in self._pending_stages():
            self._swap_in(staging_dir)
            staging_dir.touch(_STAGE_RECOVERED)

    def _pending_stages(self) -> list[Folder]:
        staging_dirs = (
            Folder(self.spark, self.folder / name)
            for name in self.folder.names(f"{_STAGING_DIR}-*")
        )
        return [
            folder
            for folder in staging_dirs
            if folder.has(_STAGE_READY) and not folder.has(_STAGE_RECOVERED)
        ]

    def _choose_buckets(self, df: DataFrame, sizes: list[Row] | None = None) -> None:
        """Choose a new table's bucket count from the fraction of the input that falls on the largest day."""
        total_buckets = estimate_input_bytes(df) / BUCKET_BYTES.get(self.spark)
        if (
            total_buckets > self.buckets
            and not self.folder.names(f"{_BUCKETS_MARKER_PREFIX}*")
            and (sizes := sizes or _collect_day_sizes(df))
        ):
            fraction = max(day.rows for day in sizes) / sum(day.rows for day in sizes)
            self.buckets = max(
                self.buckets,
                min(
                    math.ceil(total_buckets * fraction),
                    max(day.symbols for day in sizes),
                ),
            )

    @property
    def _columns_mark(self) -> str:
        signature = ",".join(
            [self.file_type, *sorted(field.simpleString() for field in self.columns)]
        )
        return f"{_COLUMNS_MARKER_PREFIX}{zlib.crc32(signature.encode()):08x}"

    @property
    def _partition_columns(self) -> list[str]:
        return ["year", "day", "bucket"] if self.buckets > 1 else ["year", "day"]

    @property
    def _placed_schema(self) -> StructType:
        return StructType([*self.schema, *make_schema(bucket=IntegerType())])

    @property
    def _symbol_bucket(self) -> str:
        return f"pmod(hash(symbol), {self.buckets})"

    def _among(self, partitions: Collection[Partition], bucket_expr: str) -> Column:
        ids = ",".join(
            str(epoch_day(partition.day) * self.buckets + partition.bucket)
            for partition in partitions
        )
        return expr(
            f"bigint(unix_date(day)) * {self.buckets} + {bucket_expr} IN ({ids})"
        )

    def _rows_by_partition(self, tally: DataFrame) -> dict[Partition, int]:
        counts_df = tally.groupBy("day", expr(self._symbol_bucket)).agg(F.sum("_rows"))
        return {
            Partition(day, bucket): row_count
            for day, bucket, row_count in counts_df.collect()
        }

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, expr(self._symbol_bucket).alias("bucket"))

    def _balanced(self, df: DataFrame) -> DataFrame:
        return self._placed(df).hint("rebalance", "day", "bucket")

    def _scan(self, days: Collection[date] | None, predicate: Column) -> DataFrame:
        names = (
            self.folder.names("year=*")
            if days is None
            else map(_day_partition_path, sorted(days))
        )
        paths = [self.folder / name for name in names if self.folder.has(name)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self._load(paths).filter(predicate).select(*self.schema.names)

    def _load(self, paths: list[str], **options: object) -> DataFrame:
        read_schema = StructType(
            [*self.columns, *make_schema(year=IntegerType(), day=DATE)]
        )
        options = {
            "basePath": self.folder.path,
            **_FORMAT_OPTIONS[self.file_type],
            **options,
        }
        file_glob = f"part-*.{self.file_type}"
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.load(
                paths, self.file_type, read_schema, pathGlobFilter=file_glob, **options
            )
        # The CSV reader parses empty strings as null.
        return df.fillna({"symbol": ""}) if self.file_type == "csv" else df

    def _write(self, bucketed_df: DataFrame, mode: str) -> None:
        self.folder.touch(f"{_BUCKETS_MARKER_PREFIX}{self.buckets}")
        self.folder.touch(self._columns_mark)
        partition_columns = self._partition_columns
        sorted_df = (
            bucketed_df.withColumn("year", year("day"))
            .select(*self.columns.names, *partition_columns)
            .sortWithinPartitions(*partition_columns, "symbol", self.time)
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            **_FORMAT_OPTIONS[self.file_type],
        }
        with overridden(bucketed_df.sparkSession, _get_rebalance_options(bucketed_df)):
            sorted_df.write.options(**options).save(
                self.folder.path, self.file_type, mode, partition_columns
            )
        for path in filter(
            self.folder.has, map(_day_partition_path, (date.min, date.max))
        ):
            log.warning(
                "%s holds rows whose time is outside the calendar; is it in milliseconds?",
                self.folder / path,
            )

    def _read_stage(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self._placed_schema).parquet(staging_dir / "rows")

    def _absent_from(
        self, staging_dir: Folder, partitions: Collection[Partition]
    ) -> set[Partition]:
        """Return the ``partitions`` with no staged rows. Staged data is sorted by day, so the scan skips other days."""
        date_literals = ",".join(
            sorted({f"DATE '{partition.day}'" for partition in partitions})
        )
        with overridden(self.spark, _EXACT_DATE_FILTER_OPTIONS):
            return set(partitions) - self.partitions_of(
                self._read_stage(staging_dir).filter(f"day IN ({date_literals})")
            )

    def _publish(self, staging_dir: ManagedFolder) -> None:
        """Commit staged partitions. An overwrite deletes before it moves, so staged data is kept until all are done."""
        staging_dir.touch(_STAGE_READY)
        self._swap_in(staging_dir)
        staging_dir.delete(first=_STAGE_READY)

    def _swap_in(self, staging_dir: Folder) -> None:
        self._write(self._read_stage(staging_dir), "overwrite")
        if staging_dir.has("emptied"):
            self.clear(
                [
                    Partition(*row)
                    for row in self.spark.read.parquet(
                        staging_dir / "emptied"
                    ).collect()
                ]
            )


def overwrite_day_table(candles: DataFrame, root: str) -> DataFrame:
    """Overwrite the day table at ``root`` with ``candles``, partitioned by UTC day, and return the written rows."""
    table = DayTable(
        candles.sparkSession,
        root,
        make_schema(**{field.name: field.dataType for field in candles.schema}),
    )
    table.replace_all(candles.withColumn("day", utc_day("open_time")))
    return table.read().drop("day")


def _day_partition_path(day: date) -> str:
    return f"year={day.year}/day={day}"


def _collect_day_sizes(
    df: DataFrame, day: str = "day", weight: str | None = None
) -> list[Row]:
    aggs = (F.sum(weight) if weight else count("*")).alias("rows"), count_distinct(
        "symbol"
    ).alias("symbols")
    return df.groupBy(col(day).alias("day")).agg(*aggs).collect()


def _needs_compaction(df: DataFrame, num_partitions: int) -> bool:
    """Check whether copying the retained rows file by file would leave the partitions with too many small files."""
    num_full_files = estimate_input_bytes(df) // _MIN_TASK_BYTES
    return (
        not num_full_files
        or len(df.inputFiles())
        > num_full_files + _SMALL_FILES_PER_PARTITION * num_partitions
    )


def _get_rebalance_options(df: DataFrame) -> dict[str, str]:
    """Return options that make a rebalance split large days across all cores, with a cap on the target file size.

    The cost of small days depends on file count rather than bytes, so they must not all be coalesced into one task.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    task_bytes = min(
        max(input_bytes // spark.sparkContext.defaultParallelism, _MIN_TASK_BYTES),
        _MAX_TASK_BYTES,
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        input_bytes // _INPUT_BYTES_PER_PARTITION,
    )
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.files.maxPartitionBytes": str(_MAX_TASK_BYTES),
        "spark.sql.files.openCostInBytes": str(_MIN_TASK_BYTES // 4),
    }
