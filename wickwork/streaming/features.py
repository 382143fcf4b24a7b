"""Technical indicators computed incrementally from the live feed."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lead, lit, struct

from wickwork.features import (
    Macd,
    Momentum,
    SimpleAverage,
    SmoothedFeature,
    with_features,
)
from wickwork.functions.times import utc_day
from wickwork.operators.lookup import lookup
from wickwork.operators.recurrence import Bars
from wickwork.operators.series import Series
from wickwork.operators.smoothing import Smoother, span_weight
from wickwork.operators.versions import keep_latest_version
from wickwork.schema import CANDLE_KEY, DOUBLE, LONG, STRING, make_schema
from wickwork.sources.messages import get_closed_candle_versions
from wickwork.streaming.day_index import DayIndex
from wickwork.streaming.job import LiveJob


class _IncrementalAverages(SmoothedFeature):
    """EMA and MACD seeded from the ``stored_`` values of the last ``settled`` row."""

    passes = 2

    def __init__(self, window: int):
        self.window, self.macd = window, Macd()
        self.levels = [
            f"EMA_{window}",
            "fast_level",
            "slow_level",
            self.macd.signal_name,
        ]
        self.inputs = [
            "close",
            "settled",
            "resume_here",
            *(f"stored_{name}" for name in self.levels),
        ]
        self.outputs = [*self.levels, self.macd.line_name]

    def smoothed(self, bars: Bars, smooth: Smoother) -> Mapping[str, np.ndarray]:
        is_settled = bars["settled"] == 1
        is_seed_row = bars["resume_here"] == 1

        def resume_ema(name: str, values: np.ndarray, span: int) -> np.ndarray:
            # Smoothing initializes from its first value, so seeding it with the stored level resumes it exactly.
            seed = np.where(is_seed_row, bars[f"stored_{name}"], np.nan)
            return smooth(np.where(is_settled, seed, values), span_weight(span))

        spans = (self.window, self.macd.fast, self.macd.slow)
        ema, fast, slow = (
            resume_ema(name, bars["close"], span)
            for name, span in zip(self.levels, spans)
        )
        signal = resume_ema(self.macd.signal_name, fast - slow, self.macd.signal)
        return dict(zip(self.outputs, [ema, fast, slow, signal, fast - slow]))


class LiveFeatures(LiveJob):
    """Computes moving averages, momentum and MACD for closed live candles.

    For each symbol, only rows from the batch's earliest candle onward are recomputed and appended as a new revision.
    Earlier rows are unchanged (``settled``); the last few provide the window lookback and the EMA seed values.
    """

    def __init__(self, spark: SparkSession, root: str, window: int = 20):
        super().__init__(spark, root)
        self.window = window
        self._averages = _IncrementalAverages(window)
        self._features = (SimpleAverage(window), Momentum(window), self._averages)
        value_types = dict.fromkeys(
            [
                "close",
                *(name for feature in self._features for name in feature.outputs),
            ],
            DOUBLE,
        )
        schema = make_schema(
            symbol=STRING, open_time=LONG, msg_seq=LONG, revision=LONG, **value_types
        )
        self.table = self.day_table("features", schema)
        self._index = DayIndex(spark, f"{root}/day_index", reach=window)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return get_closed_candle_versions(messages).select(
            utc_day("open_time").alias("day"), *CANDLE_KEY, "msg_seq", "close"
        )

    def absorb(self, batch: DataFrame) -> None:
        def flag_seed_row(window: WindowSpec) -> Mapping[str, Column]:
            return {
                "resume_here": col("settled")
                & ~lead("settled", default=True).over(window)
            }

        loaded = self.table.read_symbol_days(self._index.days_to_load(batch))
        stored_level_cols = (
            col(name).alias(f"stored_{name}") for name in self._averages.levels
        )
        stored = loaded.select(
            *batch.columns, "revision", "settled", "indexed", *stored_level_cols
        )
        versions = stored.unionByName(
            batch.withColumn("settled", lit(False)), allowMissingColumns=True
        )
        self._index.note(versions, count_distinct("open_time"))

        min_open_times = batch.groupBy("symbol").agg(
            F.min("open_time").alias("earliest")
        )
        versions = lookup(versions, min_open_times, ["symbol"]).withColumns(
            {
                "settled": col("open_time") < col("earliest"),
                "version": struct("msg_seq", "revision"),
            }
        )
        series = Series.of(versions, version="version").windowed(flag_seed_row, after=1)
        recomputed = (
            with_features(series, *self._features).to_frame().filter("NOT settled")
        )
        revision = loaded.selectExpr("nvl(max(revision), 0) + 1").first()[0]
        self.table.append(recomputed.withColumn("revision", lit(revision).cast(LONG)))

    def read(self) -> DataFrame:
        indicator_cols = [
            f"{indicator}_{self.window}" for indicator in ("SMA", "EMA", "MMT")
        ]
        return _get_latest_revisions(self.table.read()).select(
            *CANDLE_KEY, "close", *indicator_cols, *self._averages.macd.outputs
        )

    def compact(self) -> None:
        self.table.compact(_get_latest_revisions)


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return keep_latest_version(rows, CANDLE_KEY, "revision")
