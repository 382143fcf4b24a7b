"""Technical indicators and base classes for custom features."""

from wickwork.features.base import (
    Feature,
    RecurrentFeature,
    SmoothedFeature,
    WindowFeature,
)
from wickwork.features.custom import IntradayVwap, RelativeStrength, VolatilityBands
from wickwork.features.indicators import (
    Dmi,
    ExponentialAverage,
    Macd,
    Momentum,
    SimpleAverage,
    moving_average,
)
from wickwork.features.pipeline import FeaturePipeline, with_features
from wickwork.features.standard import standard_pipeline
from wickwork.features.trailing_stop import TrailingStop

__all__ = [
    "Dmi",
    "ExponentialAverage",
    "Feature",
    "FeaturePipeline",
    "IntradayVwap",
    "Macd",
    "Momentum",
    "RecurrentFeature",
    "RelativeStrength",
    "SimpleAverage",
    "SmoothedFeature",
    "TrailingStop",
    "VolatilityBands",
    "WindowFeature",
    "moving_average",
    "standard_pipeline",
    "with_features",
]
