"""Queries that compute indicators over each symbol's full history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wickwork.features import (
    Dmi,
    ExponentialAverage,
    Feature,
    FeaturePipeline,
    IntradayVwap,
    Macd,
    Momentum,
    RelativeStrength,
    SimpleAverage,
    TrailingStop,
    VolatilityBands,
    moving_average,
    standard_pipeline,
    with_features,
)
from wickwork.features.per_feed import compute_per_feed_features
from wickwork.folders import create_scratch_folder
from wickwork.operators.series import candle_series, priced_series
from wickwork.schema import CANDLE_FIELDS, CANDLE_KEY
from wickwork.sources.feeds import get_feeds_with_invalid_windows
from wickwork.sources.report_table import report_problems
from wickwork.sources.tables import ParquetTableFolder

log = logging.getLogger(__name__)


def standard_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated candles with the nineteen production indicators."""
    return (
        standard_pipeline()
        .apply(candle_series(ParquetTableFolder(spark, folder).candles, *CANDLE_FIELDS))
        .to_frame()
    )


def simple_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 20-bar and 1440-bar (one day of minute bars) SMAs of the close, and a 20-bar SMA of volume."""
    volume_sma = moving_average(20, "simple", "volume", "volume_SMA_20")
    return _compute_indicators(
        spark,
        folder,
        moving_average(20, "simple"),
        moving_average(1440, "simple"),
        volume_sma,
    )


def exponential_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 20-bar and 1000-bar EMAs of the close, and a 20-bar EMA of volume."""
    volume_ema = ExponentialAverage(20, "volume", "volume_EMA_20")
    return _compute_indicators(
        spark, folder, ExponentialAverage(20), ExponentialAverage(1000), volume_ema
    )


def price_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute close momentum over 1, 20 and 1440 bars (one day of minute bars), and 20-bar volume momentum."""
    volume_momentum = Momentum(20, "volume", "volume_MMT_20")
    return _compute_indicators(
        spark, folder, Momentum(1), Momentum(20), Momentum(1440), volume_momentum
    )


def macd_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MACD and its signal line for the default spans and the wider 5/35 pair."""
    return _compute_indicators(spark, folder, Macd(), Macd(5, 35))


def dmi_adx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all DMI stages using the sign convention of the production tables."""
    return _compute_indicators(spark, folder, Dmi(all_stages=True))


def dmi_textbook(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all DMI stages using the textbook sign convention of charting tools."""
    return _compute_indicators(spark, folder, Dmi(textbook=True, all_stages=True))


def chained_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute four chained features, each derived from the previous one: momentum, EMA, SMA, then momentum again."""
    return with_features(
        candle_series(ParquetTableFolder(spark, folder).candles, "close"),
        Momentum(10),
        ExponentialAverage(5, "MMT_10", "smooth_mmt"),
        SimpleAverage(20, "smooth_mmt", "slow_mmt"),
        Momentum(3, "slow_mmt", "mmt_change"),
    ).to_frame()


def feed_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages and momentum for each symbol using its feed's configured windows."""
    tables = ParquetTableFolder(spark, folder)
    report_path = create_scratch_folder(spark, "reports") / "unusable_windows"
    report_problems(
        log,
        "Feeds whose windows aren't usable",
        get_feeds_with_invalid_windows(tables.feeds),
        report_path,
    )
    return compute_per_feed_features(tables.feeds, tables.candles)


def custom_feature_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative strength index (RSI), a user-defined smoothed feature."""
    return _compute_indicators(spark, folder, RelativeStrength())


def volatility_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 20-bar volatility bands and the 20-bar price channel, a user-defined window feature."""
    return _compute_indicators(spark, folder, VolatilityBands())


def intraday_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative intraday VWAP and buy volume share."""
    return _compute_indicators(spark, folder, IntradayVwap())


def trailing_stop_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a trend flag that reverses whenever the close retraces 1% from the current trend's extreme."""
    return (
        with_features(
            priced_series(ParquetTableFolder(spark, folder).candles), TrailingStop()
        )
        .to_frame()
        .drop("close")
    )


def _compute_indicators(
    spark: SparkSession, folder: str, *features: Feature
) -> DataFrame:
    pipeline = FeaturePipeline(features)
    series = candle_series(
        ParquetTableFolder(spark, folder).candles,
        *(name for feature in features for name in feature.inputs)
    )
    return pipeline.apply(series).to_frame().select(*CANDLE_KEY, *pipeline.outputs)
