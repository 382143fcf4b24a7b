"""The four base classes shared by built-in and user-defined features."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql.types import DataType

from wickwork.functions.rolling import WindowStep, partial_mean_steps
from wickwork.operators.recurrence import Bars, Recurrence
from wickwork.operators.series import Series
from wickwork.operators.smoothing import Levels, Smoother, advance_levels
from wickwork.schema import DOUBLE


class Feature:
    """A transformation that adds the ``outputs`` columns to a series with the ``inputs`` columns, keeping every row."""

    inputs: Sequence[str] = ()
    outputs: Sequence[str] = ()

    def compute(self, series: Series) -> Series:
        raise NotImplementedError(
            f"{type(self).__name__} defines no computation: implement compute()"
        )

    def check_definition(self) -> None:
        """Raise NotImplementedError on the driver, rather than in a task, if the required method isn't overridden."""
        self._require_own(Feature.compute)

    def _require_own(self, method: Callable) -> None:
        if getattr(type(self), method.__name__) is method:
            raise NotImplementedError(
                f"{type(self).__name__} defines no computation: implement {method.__name__}()"
            )


class WindowFeature(Feature):
    """A feature defined by window expressions with a lookback of at most ``rows_before`` rows."""

    rows_before = 0

    # Input columns that the feature passes to ``rolling_mean``.
    averaged: Sequence[str] = ()

    def columns(self, window: WindowSpec) -> Mapping[str, Column]:
        raise NotImplementedError

    def check_definition(self) -> None:
        self._require_own(WindowFeature.columns)

    def compute(self, series: Series) -> Series:
        return compute_feature_stage(series, [self])


class RecurrentFeature(WindowFeature, Recurrence):
    """A feature that carries state between rows. Override ``columns`` to prepare inputs for the recurrence."""

    @property
    def reads(self) -> Sequence[str]:
        return self.inputs

    @property
    def yields(self) -> Mapping[str, DataType]:
        return {name: DOUBLE for name in self.outputs if name not in self.reads}

    def columns(self, window: WindowSpec) -> Mapping[str, Column]:
        return {}

    def check_definition(self) -> None:
        self._require_own(Recurrence.run)


class SmoothedFeature(RecurrentFeature):
    """A feature whose only state comes from exponential smoothing.

    Set ``passes`` to the length of the longest chain of smoothing steps, where each reads the previous step's output.
    """

    def smoothed(self, bars: Bars, smooth: Smoother) -> Mapping[str, np.ndarray]:
        """Compute the output columns using only element-wise arithmetic and a fixed sequence of ``smooth`` calls."""
        raise NotImplementedError

    def check_definition(self) -> None:
        self._require_own(SmoothedFeature.smoothed)

    def run(self, bars: Bars, state: Levels | None) -> Mapping[str, np.ndarray]:
        return self.smoothed(bars, Smoother(levels=state))

    def run_many(self, bars: Bars, starts: np.ndarray) -> Mapping[str, np.ndarray]:
        return self.smoothed(bars, Smoother(starts))

    def summarize(self, bars: Bars, state: Levels | None) -> Any:
        smoother = Smoother(levels=state)
        self.smoothed(bars, smoother)
        return smoother.stretches

    def advance(self, state: Levels | None, summary: Any) -> Levels:
        return advance_levels(state, summary)


def compute_feature_stage(series: Series, features: Sequence[WindowFeature]) -> Series:
    """Compute features with one shuffle and at most one Arrow stage.

    No feature may depend on the output of a recurrence in the same stage.
    """
    lookbacks: dict[str, int] = {}
    for feature in features:
        input_lookback = max(
            (lookbacks.get(name, 0) for name in feature.inputs), default=0
        )
        lookbacks.update(
            dict.fromkeys(feature.outputs, input_lookback + feature.rows_before)
        )
    output_columns = [*series.columns, *lookbacks]

    series = series.windowed(
        *_build_window_steps(features), before=max(lookbacks.values(), default=0)
    )
    recurrences = [feature for feature in features if isinstance(feature, Recurrence)]
    if recurrences:
        series = series.scan(
            recurrences,
            drop=[name for name in series.columns if name not in output_columns],
        )
    return series.select(*output_columns)


def split_into_stages(
    features: Iterable[Feature], can_share_stage: Callable[[Feature, Feature], bool]
) -> list[list]:
    """Group features in order, starting a new stage when a feature conflicts with any member of the current one."""
    stages: list[list] = []
    for feature in features:
        if stages and all(can_share_stage(earlier, feature) for earlier in stages[-1]):
            stages[-1].append(feature)
        else:
            stages.append([feature])
    return stages


def percent(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Return ``100 * numerator / denominator``, or NaN where ``denominator`` is zero or NaN."""
    return np.divide(
        100 * numerator,
        denominator,
        out=np.full(len(denominator), np.nan),
        where=denominator != 0,
    )


def _build_window_steps(features: Sequence[WindowFeature]) -> Iterator[WindowStep]:
    """Yield the window steps for ``features``, sharing steps between consecutive independent features."""
    for stage in split_into_stages(
        features, lambda earlier, later: set(earlier.outputs).isdisjoint(later.inputs)
    ):
        if averaged_columns := dict.fromkeys(
            name for feature in stage for name in feature.averaged
        ):
            max_window = (
                max(feature.rows_before for feature in stage if feature.averaged) + 1
            )
            yield from partial_mean_steps(*averaged_columns, longest=max_window)
        yield partial(_all_columns, stage)


def _all_columns(
    features: Sequence[WindowFeature], window: WindowSpec
) -> Mapping[str, Column]:
    return {
        name: column
        for feature in features
        for name, column in feature.columns(window).items()
    }
