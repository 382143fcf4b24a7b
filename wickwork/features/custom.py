"""Indicators outside the production set. They use only the public feature classes and serve as extension examples."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    expr,
    lag,
    size,
    try_divide,
    when,
)

from wickwork.features.base import Feature, SmoothedFeature, percent
from wickwork.functions.rolling import array_sum, trailing_values
from wickwork.functions.times import utc_day
from wickwork.operators.recurrence import Bars
from wickwork.operators.series import RunningAggregate, Series
from wickwork.operators.smoothing import Smoother
from wickwork.validation import require_positive_int


class RelativeStrength(SmoothedFeature):
    """``RSI_<window>``: the smoothed gains as a percentage of the smoothed gains and losses."""

    def __init__(self, window: int = 14, source: str = "close", prefix: str = ""):
        require_positive_int("window", window)
        self.window, self.source = window, source
        self.inputs, self.rows_before = [source], 1
        self.outputs = [
            prefix + name for name in ("avg_gain", "avg_loss", f"RSI_{window}")
        ]
        self._change = f"_{source}_change"

    @property
    def reads(self) -> list[str]:
        return [self._change]

    def columns(self, window: WindowSpec) -> Mapping[str, Column]:
        return {self._change: col(self.source) - lag(self.source).over(window)}

    def smoothed(self, bars: Bars, smooth: Smoother) -> Mapping[str, np.ndarray]:
        change = bars[self._change]
        avg_gain = smooth(np.maximum(change, 0.0), 1 / self.window)
        avg_loss = smooth(np.maximum(0.0 - change, 0.0), 1 / self.window)
        return dict(
            zip(
                self.outputs,
                [avg_gain, avg_loss, percent(avg_gain, avg_gain + avg_loss)],
            )
        )


class VolatilityBands(Feature):
    """Bollinger Bands at ``width`` standard deviations from the mean close, and the Donchian (high-low) channel."""

    inputs = ("high", "low", "close")

    def __init__(self, window: int = 20, width: float = 2.0, prefix: str = ""):
        require_positive_int("window", window)
        self.window, self.width = window, width
        names = (
            f"SMA_{window}",
            "upper_band",
            "lower_band",
            "channel_high",
            "channel_low",
        )
        self.outputs = [prefix + name for name in names]

    def compute(self, series: Series) -> Series:
        def when_window_full(name: str, value: Column) -> Column:
            return when(size(f"_{name}") == self.window, value)

        # Center on the latest close to avoid precision loss and give constant prices a variance of exactly 0.
        moments = {"_offset": "({0} - close)", "_square": "pow({0} - close, 2)"}
        with_moments = series.windowed(
            lambda window: {
                f"_{name}": trailing_values(name, self.window, window)
                for name in self.inputs
            },
            before=self.window - 1,
        ).with_columns(
            {
                name: array_sum("_close", self.window, term) / self.window
                for name, term in moments.items()
            }
        )
        mean = when_window_full("close", col("close") + col("_offset"))
        band_offset = self.width * expr("sqrt(_square - _offset * _offset)")
        channel = when_window_full("high", array_max("_high")), when_window_full(
            "low", array_min("_low")
        )
        values = [mean, mean + band_offset, mean - band_offset, *channel]
        return with_moments.with_columns(dict(zip(self.outputs, values))).select(
            *series.columns, *self.outputs
        )


class IntradayVwap(Feature):
    """Cumulative volume, volume-weighted average price (VWAP) and taker buy share of volume, reset each UTC day."""

    inputs = ("volume", "quote_volume", "taker_buy_base")
    outputs = ("day_volume", "vwap", "buy_share")

    def compute(self, series: Series) -> Series:
        is_valid = (
            (col("volume") > 0)
            & col("quote_volume").isNotNull()
            & col("taker_buy_base").isNotNull()
        )
        amounts = {
            f"_earlier_{name}": when(is_valid, col(name)).otherwise(0.0)
            for name in self.inputs
        }
        with_totals = series.with_columns({"_day": utc_day(series.order)}).running(
            {name: RunningAggregate.sum(amount) for name, amount in amounts.items()},
            within=["_day"],
        )
        volume, quote_volume, buy_volume = (
            col(name) + amount for name, amount in amounts.items()
        )
        values = [
            volume,
            try_divide(quote_volume, volume),
            try_divide(buy_volume, volume),
        ]
        return with_totals.with_columns(dict(zip(self.outputs, values))).select(
            *series.columns, *self.outputs
        )
