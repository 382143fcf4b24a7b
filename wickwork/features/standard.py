"""The production feature set and its warm-up lookback."""

from collections.abc import Sequence

from wickwork.features.indicators import (
    Dmi,
    ExponentialAverage,
    Macd,
    Momentum,
    SimpleAverage,
)
from wickwork.features.pipeline import FeaturePipeline

# Production window sizes, in rows.
MA_WINDOWS = (5, 10, 20, 50, 200)
MOMENTUM_WINDOWS = (20, 50, 100, 200)

# The slow span of MACD, which is always included regardless of the configured windows.
LONGEST_FIXED_WINDOW = 26

# Lookbacks assume one-minute bars by default.
MINUTE_BARS_PER_DAY = 1440


def standard_pipeline(
    ma_windows: Sequence[int] = MA_WINDOWS,
    momentum_windows: Sequence[int] = MOMENTUM_WINDOWS,
) -> FeaturePipeline:
    """Build a pipeline of SMA, EMA and momentum for each window, followed by MACD and DMI."""
    averages = [
        ma_cls(window)
        for ma_cls in (SimpleAverage, ExponentialAverage)
        for window in dict.fromkeys(ma_windows)
    ]
    return FeaturePipeline(
        [*averages, *map(Momentum, dict.fromkeys(momentum_windows)), Macd(), Dmi()]
    )


def lookback_days(
    ma_windows: Sequence[int],
    momentum_windows: Sequence[int],
    bars_per_day: int = MINUTE_BARS_PER_DAY,
) -> int:
    """Return the number of prior days to load so that the longest window is full from a day's first bar."""
    return (
        max([*ma_windows, *momentum_windows, LONGEST_FIXED_WINDOW]) // bars_per_day + 1
    )
