"""Streaming jobs that monitor live feed health: message traffic, missing candles and uptime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    try_add,
    try_subtract,
    when,
)
from pyspark.sql.types import BooleanType

from wickwork.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to
from wickwork.schema import LONG, STRING, SYMBOL_DAY, make_schema
from wickwork.streaming.day_index import DayIndex
from wickwork.streaming.job import JournaledJob

LATE_AFTER_MS = MINUTE_MS
SESSION_GAP_MS = 5 * MINUTE_MS

_BOOLEAN = BooleanType()


class FeedMonitor(JournaledJob):
    """Reports message counts by type, late closed candles and maximum delay per symbol and arrival hour."""

    journal_columns = make_schema(
        symbol=STRING,
        msg_seq=LONG,
        received_time=LONG,
        is_closed=_BOOLEAN,
        delay_ms=LONG,
    )
    journal_time = "received_time"
    summary_columns = make_schema(
        symbol=STRING,
        hour_start=LONG,
        messages=LONG,
        closed_count=LONG,
        unfinished_count=LONG,
        other_count=LONG,
        late_count=LONG,
        max_delay_ms=LONG,
    )
    summary_time = "hour_start"
    period_ms = HOUR_MS

    def wanted(self) -> Column:
        return lit(True)

    def summarize(self, journal: DataFrame) -> DataFrame:
        is_closed = col("is_closed")
        delay = when(is_closed, col("delay_ms"))
        by_hour = journal.distinct().groupBy(
            "symbol", floor_to("received_time", HOUR_MS).alias("hour_start")
        )
        return by_hour.agg(
            count("*").alias("messages"),
            count_if(is_closed).alias("closed_count"),
            count_if(~is_closed).alias("unfinished_count"),
            count_if(is_closed.isNull()).alias("other_count"),
            count_if(delay > LATE_AFTER_MS).alias("late_count"),
            F.max(delay).alias("max_delay_ms"),
        )


class UptimeSessions(JournaledJob):
    """Sessionizes each subscription's messages, splitting on inactivity gaps longer than ``SESSION_GAP_MS``.

    The summary holds each day's sessions, at most a few hundred per symbol. A second table holds sessions merged
    across days, as of the end of each day, so a batch only has to look back to the last unaffected day.
    """

    journal_columns = make_schema(symbol=STRING, msg_seq=LONG, received_time=LONG)
    journal_time = "received_time"
    summary_columns = make_schema(
        symbol=STRING, start_time=LONG, end_time=LONG, messages=LONG
    )
    summary_time = "start_time"
    period_ms = DAY_MS
    _SO_FAR = make_schema(
        symbol=STRING, start_time=LONG, end_time=LONG, messages=LONG, goes_on=_BOOLEAN
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sessions = self.day_table("sessions", self._SO_FAR, "end_time")
        self._index = DayIndex(spark, f"{root}/day_index", reach=1)

    def wanted(self) -> Column:
        return lit(True)

    def summarize(self, journal: DataFrame) -> DataFrame:
        # A bucket of this width can't contain a session gap, so pre-aggregate each to one row before windowing.
        buckets = (
            journal.distinct()
            .groupBy(*SYMBOL_DAY, floor_to("received_time", SESSION_GAP_MS))
            .agg(
                F.min("received_time").alias("start_time"),
                F.max("received_time").alias("end_time"),
                count("*").alias("messages"),
            )
        )
        return _merge_session_fragments(buckets, SYMBOL_DAY).filter("NOT goes_on")

    def absorb(self, batch: DataFrame) -> None:
        super().absorb(batch)
        days = self._index.days_to_load(batch)
        changed_sessions = self.summary.read_symbol_days(days.filter("NOT settled"))
        self._index.note(changed_sessions, count("*"))
        fragments = (
            self.sessions.read_symbol_days(days.filter("settled"))
            .drop("goes_on")
            .unionByName(changed_sessions)
        )
        self.sessions.replace(
            _merge_session_fragments(fragments, ["symbol"]), days.select(*SYMBOL_DAY)
        )

    def read(self) -> DataFrame:
        return (
            self.sessions.read()
            .filter("NOT goes_on")
            .select(*self.summary_columns.names)
        )


class GapAlerts(JournaledJob):
    """Tracks unresolved gaps between closed candles. A late-arriving candle shrinks, splits or resolves its gap.

    The summary holds each day's gap candidates (candles with no adjacent predecessor that day) and the state carried
    over to the next day. Gaps across days are then detected from the summary, starting at the last unaffected day
    with a closed candle. Gaps are partitioned by the day on which they end.
    """

    journal_columns = make_schema(
        symbol=STRING, msg_seq=LONG, open_time=LONG, close_time=LONG, is_closed=_BOOLEAN
    )
    journal_time = "open_time"
    summary_columns = make_schema(
        symbol=STRING,
        open_time=LONG,
        close_time=LONG,
        update_time=LONG,
        earlier_close_time=LONG,
        earlier_update_time=LONG,
        ends_day=_BOOLEAN,
    )
    summary_time = "open_time"
    period_ms = DAY_MS
    _GAPS = make_schema(
        symbol=STRING, gap_end=LONG, gap_start=LONG, gap_ms=LONG, had_update=_BOOLEAN
    )
    _HANDED_ON = ("close_time", "update_time")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.gaps = self.day_table("gaps", self._GAPS, "gap_end")
        self._index = DayIndex(spark, f"{root}/day_index", reach=1)

    def wanted(self) -> Column:
        return col("is_closed").isNotNull()

    def summarize(self, journal: DataFrame) -> DataFrame:
        is_closed = col("is_closed")
        bars = journal.groupBy(*SYMBOL_DAY, "open_time").agg(
            max_by("close_time", when(is_closed, col("msg_seq"))).alias("close_time"),
            F.max(when(~is_closed, col("open_time"))).alias("update_time"),
        )
        day_window = Window.partitionBy(*SYMBOL_DAY).orderBy("open_time")
        preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
        with_previous = bars.withColumns(
            {
                f"earlier_{name}": last(name, ignorenulls=True).over(preceding_window)
                for name in self._HANDED_ON
            }
            | {"ends_day": lead("open_time").over(day_window).isNull()}
        )
        is_gap_candidate = col("close_time").isNotNull() & coalesce(
            col("open_time") > _gap_start(), lit(True)
        )
        return with_previous.filter(is_gap_candidate | col("ends_day"))

    def absorb(self, batch: DataFrame) -> None:
        super().absorb(batch)
        days = self._index.days_to_load(batch)
        summary = self.summary.read_symbol_days(days)
        self._index.note(summary, count("close_time"))
        self.gaps.replace(
            self._open_gaps(summary), days.filter("NOT settled").select(*SYMBOL_DAY)
        )

    def read(self) -> DataFrame:
        return self.gaps.read().drop("day")

    def _open_gaps(self, summary: DataFrame) -> DataFrame:
        prior_days_window = (
            Window.partitionBy("symbol")
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = summary.filter("ends_day").select(
            *SYMBOL_DAY,
            *(
                last(coalesce(name, f"earlier_{name}"), ignorenulls=True)
                .over(prior_days_window)
                .alias(f"handed_{name}")
                for name in self._HANDED_ON
            ),
        )
        candidates = (
            summary.filter(col("close_time").isNotNull())
            .join(carryover, SYMBOL_DAY)
            .withColumns(
                {
                    f"earlier_{name}": coalesce(f"earlier_{name}", f"handed_{name}")
                    for name in self._HANDED_ON
                }
            )
        )
        start, end = _gap_start(), col("open_time")
        return candidates.filter((end > start) & ~col("settled")).select(
            *SYMBOL_DAY,
            end.alias("gap_end"),
            start.alias("gap_start"),
            try_subtract(end, start).alias("gap_ms"),
            coalesce(col("earlier_update_time") >= start, lit(False)).alias(
                "had_update"
            ),
        )


def _gap_start() -> Column:
    return try_add(col("earlier_close_time"), lit(1))


def _merge_session_fragments(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend each non-overlapping fragment back to its session start, with a running message count.

    ``goes_on`` is true if the session continues in the next fragment.
    """
    time_window = Window.partitionBy(*keys).orderBy("end_time")
    sessionized = fragments.withColumns(
        {
            "begins": col("start_time") - lag("end_time").over(time_window)
            > SESSION_GAP_MS,
            "goes_on": lead("start_time").over(time_window) - col("end_time")
            <= SESSION_GAP_MS,
        }
    ).withColumn("session", count_if("begins").over(time_window))
    session_window = Window.partitionBy(*keys, "session").orderBy("end_time")
    running_aggs = {
        "start_time": F.min("start_time").over(session_window),
        "messages": F.sum("messages").over(session_window),
    }
    return sessionized.withColumns(running_aggs).fillna(False, ["goes_on"])
