"""Indicators in the production feature set. Windows are row-based, not time-based, and span missing bars."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, when

from wickwork.features.base import SmoothedFeature, WindowFeature, percent
from wickwork.functions.rolling import rolling_mean
from wickwork.operators.recurrence import Bars
from wickwork.operators.smoothing import Smoother, span_weight
from wickwork.validation import require_choice, require_positive_int


class SimpleAverage(WindowFeature):
    """``SMA_<window>``: the mean of the last ``window`` values, or null if any are missing."""

    def __init__(
        self, window: int = 20, source: str = "close", name: str | None = None
    ):
        require_positive_int("window", window)
        self.window = window
        self.source = source
        self.name = name or f"SMA_{window}"
        self.inputs, self.outputs, self.rows_before = [source], [self.name], window - 1
        self.averaged = [source]

    def columns(self, window: WindowSpec) -> Mapping[str, Column]:
        return {self.name: rolling_mean(self.source, self.window, window)}


class ExponentialAverage(SmoothedFeature):
    """``EMA_<window>``: an exponential moving average seeded with the first value, with alpha ``2 / (window + 1)``."""

    def __init__(
        self, window: int = 20, source: str = "close", name: str | None = None
    ):
        require_positive_int("window", window)
        self.window = window
        self.source = source
        self.name = name or f"EMA_{window}"
        self.inputs, self.outputs = [source], [self.name]

    def smoothed(self, bars: Bars, smooth: Smoother) -> Mapping[str, np.ndarray]:
        return {self.name: smooth(bars[self.source], span_weight(self.window))}


_MOVING_AVERAGE_TYPES = {"simple": SimpleAverage, "exponential": ExponentialAverage}


def moving_average(
    window: int = 20,
    kind: str = "simple",
    source: str = "close",
    name: str | None = None,
) -> WindowFeature:
    """Create a moving average of the configured ``kind``: ``simple`` or ``exponential``."""
    require_choice("kind", kind, _MOVING_AVERAGE_TYPES)
    return _MOVING_AVERAGE_TYPES[kind](window, source, name)


class Momentum(WindowFeature):
    """``MMT_<window>``: the current value minus the value ``window`` rows earlier."""

    def __init__(
        self, window: int = 20, source: str = "close", name: str | None = None
    ):
        require_positive_int("window", window)
        self.source = source
        self.name = name or f"MMT_{window}"
        self.inputs, self.outputs, self.rows_before = [source], [self.name], window

    def columns(self, window: WindowSpec) -> Mapping[str, Column]:
        return {
            self.name: col(self.source)
            - lag(self.source, self.rows_before).over(window)
        }


class Macd(SmoothedFeature):
    """``MACD_<fast><slow>``: the fast EMA minus the slow EMA. The signal line is an EMA of that difference."""

    passes = 2

    def __init__(
        self,
        fast: int = 12,
        slow: int = 26,
        signal: int = 9,
        source: str = "close",
        name: str | None = None,
    ):
        for param_name, span in {"fast": fast, "slow": slow, "signal": signal}.items():
            require_positive_int(param_name, span)
        self.fast = fast
        self.slow = slow
        self.signal = signal
        self.source = source
        self.line_name = name or f"MACD_{fast}{slow}"
        self.signal_name = f"ema{signal}_{self.line_name}"
        self.inputs, self.outputs = [source], [self.line_name, self.signal_name]

    def smoothed(self, bars: Bars, smooth: Smoother) -> Mapping[str, np.ndarray]:
        values = bars[self.source]
        macd_line = smooth(values, span_weight(self.fast)) - smooth(
            values, span_weight(self.slow)
        )
        return {
            self.line_name: macd_line,
            self.signal_name: smooth(macd_line, span_weight(self.signal)),
        }


class Dmi(SmoothedFeature):
    """Directional movement (``plus_DM`` and ``minus_DM``) and trend strength (``ADX``).

    By default the down move is the *increase* in the low, matching the production feature tables. With
    ``textbook`` it is the decrease in the low, as in Wilder's definition and in charting tools. ``all_stages`` also
    outputs the true range, average true range, directional indicators and directional index. Division by zero
    returns null, so ``ADX`` is null until prices have moved.
    """

    rows_before = 1
    passes = 2
    _ALL_STAGES = (
        "TR",
        "ATR",
        "plus_DM",
        "minus_DM",
        "plus_DI",
        "minus_DI",
        "DX",
        "ADX",
    )
    _MAIN_STAGES = ("plus_DM", "minus_DM", "ADX")

    def __init__(
        self,
        window: int = 14,
        high: str = "high",
        low: str = "low",
        close: str = "close",
        *,
        textbook: bool = False,
        all_stages: bool = False,
        prefix: str = "",
    ):
        require_positive_int("window", window)
        self.window = window
        self.textbook = textbook
        self.prefix = prefix
        self.inputs = [high, low, close]
        self.outputs = [
            prefix + name
            for name in (self._ALL_STAGES if all_stages else self._MAIN_STAGES)
        ]
        self._true_range = f"{prefix}TR" if all_stages else f"_{prefix}TR"

    @property
    def reads(self) -> list[str]:
        return [self._true_range, f"{self.prefix}plus_DM", f"{self.prefix}minus_DM"]

    def columns(self, window: WindowSpec) -> Mapping[str, Column]:
        high, low, close = (col(name).cast("double") for name in self.inputs)
        prev_high, prev_low, prev_close = (
            lag(price).over(window) for price in (high, low, close)
        )
        true_range = greatest(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        )
        up = high - prev_high
        down = prev_low - low if self.textbook else low - prev_low

        def keep_if_dominant(move: Column, opposite_move: Column) -> Column:
            return when((move > opposite_move) & (move > 0), move).otherwise(0.0)

        return dict(
            zip(
                self.reads,
                [true_range, keep_if_dominant(up, down), keep_if_dominant(down, up)],
            )
        )

    def smoothed(self, bars: Bars, smooth: Smoother) -> Mapping[str, np.ndarray]:
        alpha = 1 / self.window
        atr, avg_plus_dm, avg_minus_dm = (
            smooth(bars[name], alpha) for name in self.reads
        )
        plus_di = percent(avg_plus_dm, atr)
        minus_di = percent(avg_minus_dm, atr)
        dx = percent(np.abs(plus_di - minus_di), plus_di + minus_di)
        outputs = {
            "ATR": atr,
            "plus_DI": plus_di,
            "minus_DI": minus_di,
            "DX": dx,
            "ADX": smooth(dx, alpha),
        }
        return {self.prefix + name: values for name, values in outputs.items()}
