"""Streaming jobs for live candles: raw ingestion, an append-only log, hourly aggregates and latest prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from wickwork.functions.times import HOUR_MS, utc_day
from wickwork.jobs.compaction import compact_store
from wickwork.operators.resampling import resample
from wickwork.operators.versions import keep_latest_version
from wickwork.schema import CANDLE_KEY, CANDLE_TYPES, DOUBLE, LONG, STRING, make_schema
from wickwork.settings import overridden
from wickwork.sources.messages import get_closed_candle_versions, decode_messages
from wickwork.sources.raw_store import RawStore, to_store_schema
from wickwork.sources.report_table import ReportTable
from wickwork.streaming.job import (
    DEFAULT_INTERVAL,
    JournaledJob,
    LiveJob,
    get_affected_periods,
)

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class LiveIngest(LiveJob):
    """Upserts closed candles into the raw store at ``root``, partitioned by the UTC date of ``open_time``.

    A live candle supersedes any other version. It is appended with its ``msg_seq``, so the latest message takes
    precedence regardless of batch order, and existing rows are never read or rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.store = RawStore(spark, root)

    def prepare(self, messages: DataFrame) -> DataFrame:
        self.store.use_days(local=False)
        return to_store_schema(get_closed_candle_versions(messages))

    def absorb(self, batch: DataFrame) -> None:
        self.store.live.append(batch)

    def read(self) -> DataFrame:
        return self.store.read().drop("write_seq")

    def compact(self) -> None:
        compact_store(self.store)


class ClosedCandleLog(LiveJob):
    """Append-only log that records each delivered version of a closed candle exactly once."""

    _COLUMNS = make_schema(msg_seq=LONG, symbol=STRING, sent_time=LONG, **CANDLE_TYPES)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = self.day_table("log", self._COLUMNS)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return get_closed_candle_versions(messages).select(
            utc_day("open_time").alias("day"), *self._COLUMNS.names
        )

    def absorb(self, batch: DataFrame) -> None:
        # Duplicates share the original's open_time, so only the affected hours need to be checked.
        existing = self.log.read_periods(
            get_affected_periods(batch, "open_time", HOUR_MS), HOUR_MS
        )
        self.log.append(batch.distinct().join(existing, "msg_seq", "left_anti"))

    def read(self) -> DataFrame:
        return self.log.read().drop("day")

    def compact(self) -> None:
        self.log.compact(lambda df: df)


class LatestPriceJob(LiveJob):
    """Tracks each symbol's latest bar, closed or not, using one row per symbol in Spark's state store."""

    output_mode = "complete"
    _COLUMNS = make_schema(
        symbol=STRING,
        open_time=LONG,
        price=DOUBLE,
        volume=DOUBLE,
        is_closed=BooleanType(),
        msg_seq=LONG,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.board = ReportTable(spark, f"{root}/board", self._COLUMNS)

    def prepare(self, messages: DataFrame) -> DataFrame:
        updates = decode_messages(messages).filter(col("is_closed").isNotNull())
        latest_bar = F.max(
            struct(
                "open_time",
                "is_closed",
                "msg_seq",
                col("close").alias("price"),
                "volume",
            )
        )
        return (
            updates.groupBy("symbol")
            .agg(latest_bar.alias("newest"))
            .select("symbol", "newest.*")
        )

    def start(
        self, messages: DataFrame, every: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        # Each state partition commits a file per batch and the state is small, so use one partition per core.
        with overridden(
            messages.sparkSession,
            {_STATE_PARTITIONS_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return super().start(messages, every)

    def absorb(self, batch: DataFrame) -> None:
        self.board.replace(batch)

    def read(self) -> DataFrame:
        return self.board.read()


class HourlyCandles(JournaledJob):
    """Resamples bars to hourly candles. A correction can lower the high, so affected hours are fully recomputed."""

    journal_columns = make_schema(symbol=STRING, msg_seq=LONG, **CANDLE_TYPES)
    journal_time = "open_time"
    summary_columns = make_schema(
        symbol=STRING,
        hour_start=LONG,
        **dict.fromkeys(
            ("open", "high", "low", "close", "volume", "quote_volume"), DOUBLE
        ),
        num_trades=LONG,
        source_bars=LONG,
    )
    summary_time = "hour_start"
    period_ms = HOUR_MS

    def wanted(self) -> Column:
        return col("is_closed")

    def summarize(self, journal: DataFrame) -> DataFrame:
        return resample(
            keep_latest_version(journal, CANDLE_KEY, "msg_seq"), HOUR_MS
        ).withColumnRenamed("open_time", "hour_start")
