"""A pipeline that applies features in order."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wickwork.features.base import (
    Feature,
    RecurrentFeature,
    WindowFeature,
    compute_feature_stage,
    split_into_stages,
)
from wickwork.operators.series import Series
from wickwork.validation import require_columns


class FeaturePipeline:
    """Applies features in order. A feature may read the outputs of earlier ones but must not overwrite a column.

    Consecutive features share one shuffle and one Arrow stage until one of them reads the result of a recurrence.
    """

    def __init__(self, features: Iterable[Feature]):
        self.features = tuple(features)

    @property
    def outputs(self) -> list[str]:
        return [name for feature in self.features for name in feature.outputs]

    def check(self, columns: Sequence[str]) -> None:
        """Raise KeyError if a feature's input column is missing, or ValueError if its output column already exists."""
        available_columns = list(columns)
        for feature in self.features:
            feature.check_definition()
            require_columns(available_columns, feature.inputs, type(feature).__name__)
            for name in feature.outputs:
                if name.lower() in map(str.lower, available_columns):
                    raise ValueError(
                        f"{type(feature).__name__} would replace the column {name}; name it otherwise"
                    )
                available_columns.append(name)

    def apply(self, series: Series) -> Series:
        self.check(series.columns)
        for stage in split_into_stages(self.features, _can_share_stage):
            series = (
                stage[0].compute(series)
                if len(stage) == 1
                else compute_feature_stage(series, stage)
            )
        return series

    def transform(
        self, df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "open_time"
    ) -> DataFrame:
        """Append the feature columns to ``df``, whose rows must be unique by ``keys`` and ``order``."""
        if not self.features:
            return df
        self.check(df.columns)
        return self.apply(Series.of(df, keys, order)).to_frame()


def with_features(series: Series, *features: Feature) -> Series:
    """Apply the given features, in order, to an existing ``Series``."""
    return FeaturePipeline(features).apply(series)


def _can_share_stage(earlier: Feature, later: Feature) -> bool:
    """Return whether ``later`` can be computed in the same stage as ``earlier``."""
    if not (isinstance(earlier, WindowFeature) and isinstance(later, WindowFeature)):
        return False
    return not (
        isinstance(earlier, RecurrentFeature)
        and set(earlier.yields) & set(later.inputs)
    )
