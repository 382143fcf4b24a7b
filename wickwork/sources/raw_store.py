"""Raw candle store for all feeds, exposing three day-partitioned tables as one.

``parquet`` and ``csv`` hold candles imported or fetched by batch jobs. The stream only appends to ``live``, so the cost
of a micro-batch depends only on its own size, and batch and streaming writers can run concurrently. On read, the live
version of a candle takes precedence over all others; compaction persists that result.
"""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from wickwork.folders import COMPACT_OPTIONS, materialize
from wickwork.functions.times import DAY_MS, epoch_ms, range_pushdown_filter, utc_day
from wickwork.operators.lookup import lookup_by_day
from wickwork.operators.versions import current_candles, keep_latest_version
from wickwork.schema import (
    CANDLE_FIELDS,
    CANDLE_KEY,
    CANDLE_TYPES,
    FILE_TYPES,
    LONG,
    STRING,
    SYMBOL_DAY,
    make_schema,
)
from wickwork.sources.day_table import SPLIT_COLUMN, DayTable
from wickwork.sources.inventory import count_candles, build_inventory
from wickwork.validation import require_columns

UNVERSIONED_CANDLES_SCHEMA = make_schema(symbol=STRING, **CANDLE_TYPES)

# Imported rows keep their write_seq and live rows their msg_seq. Fetched rows have neither. An upsert over a
# live row has both, so it takes precedence over that message but not over later ones.
_VERSIONED_CANDLES_SCHEMA = make_schema(
    symbol=STRING, **CANDLE_TYPES, write_seq=LONG, msg_seq=LONG
)

_MAX_WRITE_SEQ = 2**63 - 1

_LOCAL_DAYS_MARKER = "_local-days"

DayRanges = Sequence[tuple[date, date]]


def version_order() -> list[Column]:
    """Return sort keys for candle versions in ascending precedence: imported (by ``write_seq``), fetched, live."""
    return [col("msg_seq"), _write_order(), col("write_seq")]


def is_live() -> Column:
    """Return a predicate for whether a row read from the store came from the live feed."""
    return col("write_seq") == _MAX_WRITE_SEQ


def _write_order() -> Column:
    return when(
        col("msg_seq").isNull(), coalesce("write_seq", lit(_MAX_WRITE_SEQ - 1))
    ).otherwise(_MAX_WRITE_SEQ)


def to_store_schema(candles: DataFrame, day: Column | None = None) -> DataFrame:
    """Project candles to the store schema. The ``day`` partition defaults to the UTC date of ``open_time``."""
    missing_version_cols = {
        name: lit(None).cast(LONG)
        for name in ("write_seq", "msg_seq")
        if name not in candles.columns
    }
    with_day = candles.withColumns(
        {"day": utc_day("open_time") if day is None else day, **missing_version_cols}
    )
    return with_day.select("day", *_VERSIONED_CANDLES_SCHEMA.names)


def materialize_day_stats(candles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Materialize row counts by ``file_type``, plus any ``extra_aggs``, for each symbol-day."""
    counts = (
        count_if(col("file_type") == name).alias(f"{name}_rows") for name in FILE_TYPES
    )
    return materialize(
        candles.groupBy(*SYMBOL_DAY).agg(*counts, *extra_aggs), "day-tally"
    )


class RawStore:
    """Raw candle tables under ``root``. Supports one batch writer and one streaming writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("the raw store needs a root folder")
        self.root = str(root)
        self.parquet = DayTable(spark, f"{root}/parquet", _VERSIONED_CANDLES_SCHEMA)
        self.csv = DayTable(spark, f"{root}/csv", UNVERSIONED_CANDLES_SCHEMA, "csv")
        self.live = DayTable(spark, f"{root}/live", _VERSIONED_CANDLES_SCHEMA)
        self.batch_tables = (self.parquet, self.csv)
        self.tables = (*self.batch_tables, self.live)

    def read(
        self, days: Collection[date] | None = None, measured: bool = False
    ) -> DataFrame:
        """Read the given days (default: all), keeping imported duplicates and revisions, versioned by ``write_seq``.

        With ``measured``, live candles are deduplicated and counted eagerly, so they are computed only once and only
        their symbol-days are shuffled.
        """
        if not self.live.exists():
            return self.versions(days)
        df = union_store_tables(table.read(days) for table in self.tables)
        is_live_day = col("day").isin(
            [row.day for row in self.live.read(days).select("day").distinct().collect()]
        )
        latest_live = _get_latest_messages(df.filter(is_live_day))
        batch_candles = df.filter(is_live_day & col("msg_seq").isNull())
        if measured:
            latest_live = materialize(latest_live, "live-candles", **COMPACT_OPTIONS)
            batch_only = lookup_by_day(
                batch_candles, latest_live.select(*CANDLE_KEY), CANDLE_KEY, "left_anti"
            )
        else:
            batch_only = batch_candles.join(latest_live, CANDLE_KEY, "left_anti")
        return _with_write_order(
            union_store_tables([df.filter(~is_live_day), latest_live, batch_only])
        )

    def versions(self, days: Collection[date] | None = None) -> DataFrame:
        """Like ``read``, but cheaper, for callers that deduplicate candles by highest ``write_seq`` themselves."""
        return self._with_one_message(
            union_store_tables(table.read(days) for table in self._in_use())
        )

    def versions_around(self, symbol_days: DataFrame) -> DataFrame:
        """Return ``versions`` from the partitions containing ``symbol_days``, including any other symbols in them."""
        return self._with_one_message(self.rows_around(symbol_days))

    def versions_within(self, ranges: DayRanges) -> DataFrame:
        """Return ``versions`` for the days in any of the inclusive date ranges."""
        stored_days = {day for table in self.tables for day in table.days()}
        return self.versions(
            [
                day
                for day in stored_days
                if any(first <= day <= last for first, last in ranges)
            ]
        )

    def rows_around(self, symbol_days: DataFrame) -> DataFrame:
        """Read all rows in the partitions containing ``symbol_days``, with their stored columns and ``file_type``."""
        return union_store_tables(
            table.read_partitions(table.partitions_of(symbol_days)).withColumn(
                "file_type", lit(table.file_type)
            )
            for table in self._in_use()
        )

    def inventory(self, cache_root: str) -> DataFrame:
        """Return ``count_candles`` for the whole store, reusing the cache at ``cache_root`` for unchanged days."""
        return build_inventory(
            self.tables, lambda days: count_candles(self.versions(days)), cache_root
        )

    def recover(self) -> None:
        for table in self.batch_tables:
            table.recover()

    def require_settled(self) -> None:
        for table in self.batch_tables:
            table.require_settled()

    def use_days(self, local: bool) -> None:
        """Raise unless the store is partitioned as requested: by each feed's local date or by UTC date."""
        folder = self.parquet.folder
        if local and not any(table.exists() for table in self.tables):
            folder.touch(_LOCAL_DAYS_MARKER)
        if folder.has(_LOCAL_DAYS_MARKER) != local:
            raise ValueError(
                f"{self.root} holds {'UTC' if local else 'local'} days; write to another store"
            )

    def load(self, candles: DataFrame, day: Column | None = None) -> None:
        """Write candles to Parquet as is, overwriting existing batch data for their symbol-days."""
        self.use_days(local=False)
        stored = to_store_schema(candles, day)
        self.parquet.replace(stored)
        self._drop_csv_days(stored)

    def load_current(self, candles: DataFrame) -> None:
        """Load only the ``current_candles``, using a single shuffle to both deduplicate and partition by day."""
        self.use_days(local=False)
        with_splits = self.parquet.with_shares(to_store_schema(candles))
        partition_cols = ["day", SPLIT_COLUMN]
        current = current_candles(
            with_splits.repartition(*partition_cols), within=partition_cols
        )
        self.parquet.replace(to_store_schema(current, col("day")), gathered=True)
        self._drop_csv_days(to_store_schema(candles))

    def replace(
        self,
        candles: DataFrame,
        keys: DataFrame,
        tally: DataFrame | None = None,
        may_be_hot: bool = True,
    ) -> None:
        """Replace the rows matching ``keys`` with ``candles``, routing each by its ``day`` and ``file_type``.

        Passing a ``tally`` from ``materialize_day_stats`` avoids extra scans. It must cover every symbol-day in
        ``keys``. For ``may_be_hot``, see ``DayTable.replace``.
        """
        for table in self.batch_tables:
            table_rows = to_store_schema(
                candles.filter(col("file_type") == table.file_type), col("day")
            )
            table_stats = (
                None
                if tally is None
                else tally.withColumnRenamed(f"{table.file_type}_rows", "_rows")
            )
            table.replace(table_rows, keys, tally=table_stats, may_be_hot=may_be_hot)

    def replace_fetched(
        self, candles: DataFrame, tally: DataFrame | None = None
    ) -> None:
        """Overwrite every symbol-day in ``candles``, preserving live rows that compaction has merged in."""
        tally = materialize_day_stats(candles) if tally is None else tally
        symbol_days = tally.select(*SYMBOL_DAY)
        if self.live.exists():
            compacted_live = self.parquet.read_symbol_days(symbol_days).filter(
                "msg_seq IS NOT NULL"
            )
            candles = union_store_tables(
                [
                    candles,
                    compacted_live.withColumn("file_type", lit(self.parquet.file_type)),
                ]
            )
        self.replace(candles, symbol_days, tally)

    def _drop_csv_days(self, stored: DataFrame) -> None:
        if self.csv.exists():
            self.csv.replace(stored.limit(0), stored.select(*SYMBOL_DAY).distinct())

    def _in_use(self) -> list[DayTable]:
        return [
            table for table in self.tables if table is self.parquet or table.exists()
        ]

    def _with_one_message(self, df: DataFrame) -> DataFrame:
        if self.live.exists():
            df = df.filter(col("msg_seq").isNull()).unionByName(
                _get_latest_messages(df)
            )
        return _with_write_order(df)


class CandleTable:
    """Adapts an unpartitioned candle table with a ``write_seq`` column to the ``RawStore`` read interface."""

    def __init__(self, candles: DataFrame):
        require_columns(
            candles.columns,
            ["symbol", "write_seq", *CANDLE_FIELDS],
            "a table of raw candles",
        )
        self._rows = candles.select(
            "symbol", utc_day("open_time").alias("day"), "write_seq", *CANDLE_FIELDS
        )

    def versions(self, days: Collection[date] | None = None) -> DataFrame:
        if days is None:
            return self._rows
        return self.versions_within([(day, day) for day in days]).filter(
            col("day").isin(list(days))
        )

    def versions_around(self, symbol_days: DataFrame) -> DataFrame:
        return self.versions_within(
            [
                (row.day, row.day)
                for row in symbol_days.select("day").distinct().collect()
            ]
        )

    def versions_within(self, ranges: DayRanges) -> DataFrame:
        # Time ranges can be pushed down to the Parquet reader; a filter on the derived day column can't.
        time_ranges = [
            (epoch_ms(first), epoch_ms(last) + DAY_MS) for first, last in ranges
        ]
        return self._rows.filter(range_pushdown_filter("open_time", time_ranges))

    def inventory(self, cache_root: str) -> DataFrame:
        return count_candles(self._rows)

    def require_settled(self) -> None:
        """No-op: a plain table has no staged writes."""


def open_raw(spark: SparkSession, raw: str | DataFrame) -> RawStore | CandleTable:
    """Return a ``RawStore`` for a root path, or a ``CandleTable`` for a DataFrame."""
    return CandleTable(raw) if isinstance(raw, DataFrame) else RawStore(spark, raw)


def union_store_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the store's tables by column name. CSV rows get nulls for the version columns."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_latest_messages(df: DataFrame) -> DataFrame:
    return keep_latest_version(
        df.filter(col("msg_seq").isNotNull()), CANDLE_KEY, "msg_seq", "write_seq"
    )


def _with_write_order(df: DataFrame) -> DataFrame:
    return df.select("symbol", "day", _write_order().alias("write_seq"), *CANDLE_FIELDS)
