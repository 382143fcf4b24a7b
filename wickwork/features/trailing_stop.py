"""A path-dependent trailing stop: the trend flips when the close retraces from its running extreme."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType

from wickwork.features.base import RecurrentFeature
from wickwork.operators.recurrence import Bars, Values
from wickwork.schema import DOUBLE, LONG, STRING

# Whether the trend is up, its extreme, and the number of flips so far.
State = tuple[bool, float, int]

# Per direction: the index of the next flip for a trend starting at each row, or the row count if it never flips.
NextFlips = Mapping[bool, np.ndarray]


class _BlockTransitions(NamedTuple):
    """A block's possible end states for an incoming trend with any extreme.

    The first flip resets the extreme, and it can only occur at a close that is the block's worst so far, or at the
    first close that retraces far enough from the block's own best. Those few cases therefore describe the whole block.
    """

    worst_closes: np.ndarray
    end_after_worst_close: list[State]
    end_after_own_flip: State | None
    best_close: float


class TrailingStop(RecurrentFeature):
    """Computes the ``trend``, its ``extreme``, the ``stop_level`` that would flip it, and a running count of ``flips``.

    Rows with a null or non-positive close produce nulls and leave the state unchanged.
    """

    inputs = ("close",)
    outputs = ("trend", "extreme", "stop_level", "flips")

    def __init__(self, retreat: float = 0.01):
        if not 0 < retreat < 1:
            raise ValueError(f"retreat must lie between 0 and 1, got {retreat!r}")
        self.below, self.above = 1 - retreat, 1 + retreat

    @property
    def yields(self) -> Mapping[str, DataType]:
        return dict(zip(self.outputs, [STRING, DOUBLE, DOUBLE, LONG]))

    def run(self, bars: Bars, state: State | None) -> Mapping[str, Values]:
        is_up, extreme, flips = state or _INITIAL_STATE
        valid_mask = bars["close"] > 0
        # Prepend the previous extreme as a synthetic first row of the incoming trend.
        closes = np.append(extreme, bars["close"][valid_mask])
        flip_flags = np.zeros(len(closes), int)
        flip_flags[
            [
                index
                for index, _ in _iter_flips_after(0, is_up, self._next_flips(closes))
            ]
        ] = 1
        trend_ids = np.cumsum(flip_flags)
        up_mask = (trend_ids % 2 == 0) == is_up
        extremes = (
            pd.Series(np.where(up_mask, closes, -closes))
            .groupby(trend_ids)
            .cummax()
            .abs()
            .to_numpy()
        )
        columns = [
            pc.if_else(up_mask, "up", "down"),
            extremes,
            np.where(up_mask, self.below, self.above) * extremes,
        ]
        indices = pa.array(np.cumsum(valid_mask), mask=~valid_mask)
        return {
            name: pc.take(column, indices)
            for name, column in zip(self.outputs, [*columns, flips + trend_ids])
        }

    def summarize(
        self, bars: Bars, state: State | None
    ) -> dict[bool, _BlockTransitions]:
        closes = bars["close"][bars["close"] > 0]
        next_flips = self._next_flips(closes)
        return {
            is_up: self._exits(closes, is_up, next_flips)
            for is_up in (True, False)
            if len(closes)
        }

    def advance(
        self, state: State | None, summary: dict[bool, _BlockTransitions]
    ) -> State:
        is_up, extreme, flips = state or _INITIAL_STATE
        if not summary:
            return is_up, extreme, flips
        transitions = summary[is_up]
        stop_hits = np.flatnonzero(
            self._stops(transitions.worst_closes, extreme, is_up)
        )
        end_state = (
            transitions.end_after_worst_close[stop_hits[0]]
            if len(stop_hits)
            else transitions.end_after_own_flip
        )
        if end_state is None:
            return (
                is_up,
                (max if is_up else min)(extreme, transitions.best_close),
                flips,
            )
        return end_state[0], end_state[1], flips + 1 + end_state[2]

    def _next_flips(self, closes: np.ndarray) -> NextFlips:
        """Find each trend's next flip: the first close to retrace far enough from any close since the trend began."""
        stop_hits = {
            True: _find_next_below(closes, self.below * closes),
            False: _find_next_below(-closes, -self.above * closes),
        }
        return {
            is_up: np.minimum.accumulate(indices[::-1])[::-1]
            for is_up, indices in stop_hits.items()
        }

    def _stops(
        self, closes: np.ndarray, extreme: np.ndarray | float, is_up: bool
    ) -> np.ndarray:
        return closes < self.below * extreme if is_up else closes > self.above * extreme

    def _exits(
        self, closes: np.ndarray, is_up: bool, next_flips: NextFlips
    ) -> _BlockTransitions:
        suffix_best = {
            True: np.maximum.accumulate(closes[::-1])[::-1],
            False: np.minimum.accumulate(closes[::-1])[::-1],
        }
        cache: dict[tuple[int, bool], State] = {}

        def resolve_end_state(flip_index: int) -> State:
            """Return the block's end state, counting only later flips. Memoized, as paths merge at a shared flip."""
            path = [(flip_index, not is_up)]
            for flip in _iter_flips_after(flip_index, not is_up, next_flips):
                path.append(flip)
                if flip in cache:
                    break
            last_index, last_up = path[-1]
            end_up, extreme, flips = cache.get(
                path[-1], (last_up, float(suffix_best[last_up][last_index]), 0)
            )
            cache.update(
                {
                    flip: (end_up, extreme, flips + offset)
                    for offset, flip in enumerate(reversed(path))
                }
            )
            return cache[path[0]]

        local_flip = int(next_flips[is_up][0])
        running_worst = (np.minimum if is_up else np.maximum).accumulate(
            closes[:local_flip]
        )
        worst_indices = np.flatnonzero(np.diff(running_worst, prepend=np.nan))
        return _BlockTransitions(
            closes[worst_indices],
            [resolve_end_state(index) for index in worst_indices.tolist()],
            resolve_end_state(local_flip) if local_flip < len(closes) else None,
            float(suffix_best[is_up][0]),
        )


def _iter_flips_after(
    index: int, is_up: bool, next_flips: NextFlips
) -> Iterator[tuple[int, bool]]:
    """Yield the index and new direction of every subsequent flip for a trend starting at ``index``."""
    while (index := next_flips[is_up].item(index)) < len(next_flips[is_up]):
        is_up = not is_up
        yield index, is_up


def _find_next_below(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each row, return the index of the next value below its threshold, or the row count if there is none."""
    range_mins = [np.append(values, -np.inf)]
    while (width := 2 ** (len(range_mins) - 1)) * 2 <= len(values):
        range_mins.append(
            np.minimum(
                range_mins[-1],
                np.append(range_mins[-1][width:], np.full(width, -np.inf)),
            )
        )
    indices = np.arange(1, len(values) + 1)
    for level in reversed(range(len(range_mins))):
        indices += (range_mins[level][indices] >= thresholds) * 2**level
    return indices


# Any positive close is a new high for this state, so a series starts in an uptrend at its first close.
_INITIAL_STATE: State = (True, 0.0, 0)
