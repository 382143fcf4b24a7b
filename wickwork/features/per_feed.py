"""Moving averages and momentum with per-symbol window sizes.

The offset of a window expression is fixed in the query plan, so the window sizes are passed as columns and all three
indicators are computed in one recurrence.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, posexplode, size, when
from pyspark.sql.types import ArrayType

from wickwork.features.base import RecurrentFeature
from wickwork.operators.recurrence import Bars
from wickwork.operators.series import candle_series
from wickwork.operators.smoothing import (
    Levels,
    Smoother,
    SegmentSummary,
    advance_levels,
    span_weight,
)
from wickwork.schema import CANDLE_KEY, DOUBLE
from wickwork.sources.feeds import get_feeds_with_valid_windows

WINDOW_LISTS = ("ma_windows", "momentum_windows")


class _LookbackState(NamedTuple):
    """State carried over from earlier blocks: the closes within the lookback and the EMA levels."""

    closes: np.ndarray = np.empty(0)
    levels: Levels | None = None


class _BlockSummary(NamedTuple):
    reach: int
    last_closes: np.ndarray
    stretches: list[SegmentSummary | None]


class FeedWindowIndicators(RecurrentFeature):
    """Computes one array per row: the SMA, EMA and momentum values, each in the order of its window list."""

    inputs = ("close", *WINDOW_LISTS)
    outputs = ("values",)
    yields = {"values": ArrayType(DOUBLE)}

    def run(self, bars: Bars, state: _LookbackState | None) -> Mapping[str, pa.Array]:
        history = state or _LookbackState()
        closes = bars["close"]
        spans = bars.first("ma_windows")
        all_closes = np.concatenate([history.closes, closes])
        current_block = slice(len(history.closes), None)
        smoother = Smoother(levels=history.levels)
        columns = [
            *(_rolling_mean(all_closes, span)[current_block] for span in spans),
            *(smoother(closes, span_weight(span)) for span in spans),
            *(
                _lagged_difference(all_closes, lag)[current_block]
                for lag in bars.first("momentum_windows")
            ),
        ]
        values = pa.array(np.column_stack(columns).ravel(), from_pandas=True)
        return {
            "values": pa.ListArray.from_arrays(
                np.arange(len(bars) + 1) * len(columns), values
            )
        }

    def summarize(self, bars: Bars, state: _LookbackState | None) -> _BlockSummary:
        closes = bars["close"]
        spans = bars.first("ma_windows")
        smoother = Smoother()
        for span in spans:
            smoother(closes, span_weight(span))
        lookback = max(spans + bars.first("momentum_windows"))
        return _BlockSummary(lookback, closes[-lookback:], smoother.stretches)

    def advance(
        self, state: _LookbackState | None, summary: _BlockSummary
    ) -> _LookbackState:
        history = state or _LookbackState()
        closes = np.concatenate([history.closes, summary.last_closes])[-summary.reach :]
        return _LookbackState(closes, advance_levels(history.levels, summary.stretches))


def compute_per_feed_features(feeds: DataFrame, candles: DataFrame) -> DataFrame:
    """Return one row per current candle and indicator configured in its feed, skipping feeds with invalid windows."""
    series = candle_series(candles, "close").with_attributes(
        get_feeds_with_valid_windows(feeds).select("symbol", *WINDOW_LISTS)
    )
    indicators_df = series.scan([FeedWindowIndicators()], drop=["close"]).to_frame()
    exploded_df = indicators_df.select(
        *CANDLE_KEY, *WINDOW_LISTS, posexplode("values").alias("place", "feature_value")
    )
    return exploded_df.select(
        *CANDLE_KEY, indicator_name_at(col("place")).alias("feature"), "feature_value"
    )


def indicator_name_at(index: Column) -> Column:
    """Return the name of the indicator at ``index`` in the ``values`` array of ``FeedWindowIndicators``."""
    ma_count = size("ma_windows")
    prefix = (
        when(index < ma_count, "SMA_")
        .when(index < 2 * ma_count, "EMA_")
        .otherwise("MMT_")
    )
    window_size = coalesce(
        get("momentum_windows", index - 2 * ma_count),
        get("ma_windows", index % ma_count),
    )
    return concat(prefix, window_size.cast("string"))


def _lagged_difference(values: np.ndarray, lag: int) -> np.ndarray:
    """Return each value minus the value ``lag`` rows earlier."""
    result = np.full(len(values), np.nan)
    result[lag:] = values[lag:] - values[:-lag]
    return result


def _rolling_mean(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the rolling mean by adding a suffix sum of one window-sized chunk to a prefix sum of the next."""
    result = np.full(len(values), np.nan)
    if window_size <= len(values):
        scale = 2.0 ** window_size.bit_length()
        chunks = np.append(
            values / scale, np.zeros(-len(values) % window_size)
        ).reshape(-1, window_size)
        sums = chunks.cumsum(axis=1)
        sums[1:, :-1] += chunks[:-1, :0:-1].cumsum(axis=1)[:, ::-1]
        result[window_size - 1 :] = sums.ravel()[window_size - 1 : len(values)] / (
            window_size / scale
        )
    return result
