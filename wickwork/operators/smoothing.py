"""Exponential smoothing: seed with the first value, then apply ``(1 - weight) * previous + weight * value``.

A missing value produces a missing result and leaves the state unchanged.

A series can be split into segments that are smoothed independently. If a segment of ``n`` values is seeded with its
own first value, adding ``(1 - weight) ** n * (level - first value)`` corrects its last result for the prior level.

Over a long run of zeros a level decays into the subnormal range, where the sequential recurrence stalls just
above 0. Indicators take ratios of these levels, so the subnormal range is always computed iteratively.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

# Minimum series length that justifies a separate pandas call. Shorter series are smoothed in one vectorized batch.
_SEPARATE_SMOOTHING_ROWS = 1024

_MIN_NORMAL_FLOAT = sys.float_info.min

Levels = Sequence[float | None]


class SegmentSummary(NamedTuple):
    """Summary of an independently smoothed segment. Trailing zeros are excluded and counted in ``zeros``."""

    first_value: float
    last_result: float
    decay: float
    zeros: int
    weight: float


def span_weight(span: int) -> float:
    """Return the smoothing factor (alpha) of an exponential moving average with the given span."""
    return 2 / (span + 1)


def advance_levels(
    levels: Levels | None, segments: Sequence[SegmentSummary | None]
) -> Levels:
    """Return the smoothing levels after applying the corresponding segment summary to each."""
    new_levels = list(levels or [None] * len(segments))
    for index, (level, segment) in enumerate(zip(new_levels, segments)):
        if segment is not None:
            correction = (
                0.0 if level is None else segment.decay * (level - segment.first_value)
            )
            new_levels[index] = _decay_level(
                segment.last_result + correction, segment.weight, segment.zeros
            )
    return new_levels


class Smoother:
    """Applies exponential smoothing to the columns of one batch: ``smoother(values, weight)``.

    A batch holds either complete series beginning at ``start_indices``, or one block of a long series. For a block,
    the n-th call resumes from ``levels[n]`` and stores its segment summary in ``stretches[n]``.
    """

    def __init__(
        self, start_indices: Sequence[int] = (0,), levels: Levels | None = None
    ):
        self._starts = np.asarray(start_indices)
        self._levels = levels
        self.stretches: list[SegmentSummary | None] = []

    def __call__(self, values: np.ndarray, weight: float) -> np.ndarray:
        level = self._levels[len(self.stretches)] if self._levels else None
        valid_indices = np.flatnonzero(~np.isnan(values))
        result = np.full(len(values), np.nan)
        if not len(valid_indices):
            self.stretches.append(None)
            return result
        valid_values = values[valid_indices]
        if level is None:
            seed = valid_values[0]
            smoothed = _smooth(
                valid_values, weight, np.searchsorted(valid_indices, self._starts)
            )
        else:
            seed = level
            smoothed = _smooth(
                np.append(level, valid_values), weight, np.zeros(1, int)
            )[1:]
        self.stretches.append(_summarize_segment(valid_values, smoothed, seed, weight))
        result[valid_indices] = smoothed
        return result


def _summarize_segment(
    values: np.ndarray, smoothed: np.ndarray, seed: float, weight: float
) -> SegmentSummary:
    if not values.any():
        return SegmentSummary(0.0, 0.0, 1.0, len(values), weight)
    num_zeros = int(np.argmax(values[::-1] != 0))
    return SegmentSummary(
        seed,
        smoothed[-num_zeros - 1],
        (1 - weight) ** (len(values) - num_zeros),
        num_zeros,
        weight,
    )


def _decay_level(level: float, weight: float, num_zeros: int) -> float:
    """Return the level after smoothing ``num_zeros`` consecutive zeros."""
    if weight < 1 and _MIN_NORMAL_FLOAT < abs(level) < math.inf:
        normal_steps = min(
            num_zeros,
            int(
                (math.log(_MIN_NORMAL_FLOAT) - math.log(abs(level)))
                / math.log1p(-weight)
            ),
        )
        sqrt_decay = (1 - weight) ** (normal_steps / 2)
        level = level * sqrt_decay * sqrt_decay
        num_zeros = num_zeros - normal_steps
    return _decay_path(level, weight, num_zeros)[-1]


def _decay_path(level: float, weight: float, num_zeros: int) -> list[float]:
    """Return the initial level and its value after each zero, stopping early once it no longer decays."""
    path, period = [float(level)], 1 / weight
    while len(path) <= num_zeros and abs(
        next_level := (period - 1) * path[-1] / period
    ) < abs(path[-1]):
        path.append(next_level)
    return path


def _smooth(values: np.ndarray, weight: float, start_indices: np.ndarray) -> np.ndarray:
    lengths = np.diff(start_indices, append=len(values))
    is_long = lengths >= _SEPARATE_SMOOTHING_ROWS
    result = np.empty_like(values)
    for start, length in zip(start_indices[is_long], lengths[is_long]):
        rows = slice(start, start + length)
        result[rows] = (
            pd.Series(values[rows]).ewm(alpha=weight, adjust=False).mean().to_numpy()
        )
    short_mask = np.repeat(~is_long, lengths)
    result[short_mask] = _smooth_vectorized(
        values[short_mask], weight, lengths[~is_long]
    )
    if weight < 1:
        _recompute_underflow_runs(result, values, weight, start_indices)
    return result


def _recompute_underflow_runs(
    result: np.ndarray, values: np.ndarray, weight: float, start_indices: np.ndarray
) -> None:
    underflow_mask = (values == 0) & (np.abs(result) < _MIN_NORMAL_FLOAT)
    underflow_mask[start_indices[start_indices < len(values)]] = False
    runs = np.flatnonzero(np.diff(underflow_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    for start, end in runs[result[runs[:, 0] - 1] != 0]:
        path = _decay_path(result[start - 1], weight, end - start)
        result[start:end] = path[-1]
        result[start - 1 : start - 1 + len(path)] = path


def _smooth_vectorized(
    values: np.ndarray, weight: float, lengths: np.ndarray
) -> np.ndarray:
    """Smooth multiple series with a prefix scan. Each iteration doubles the number of values a result covers."""
    positions = np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    result = values.copy()
    stride = 1
    while stride < lengths.max(initial=0):
        correction = (1 - weight) ** stride * (
            result[:-stride] - values[1 : len(values) - stride + 1]
        )
        result[stride:] += np.where(positions[stride:] >= stride, correction, 0.0)
        stride *= 2
    return result
