"""Queries that fit a model to the candles and apply it."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.folders import create_scratch_folder
from wickwork.models import (
    anomalies,
    autoregression,
    bar_range,
    components,
    direction,
    regimes,
)
from wickwork.sources.tables import ParquetTableFolder


def next_bar_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that the next close is higher, for the last 20% of each symbol's history."""
    return direction.predict_direction(
        ParquetTableFolder(spark, folder).candles,
        create_scratch_folder(spark, "direction") / "model",
    )


def bar_range_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next bar's relative range for the last 20% of each symbol's history."""
    return bar_range.forecast_ranges(
        ParquetTableFolder(spark, folder).candles,
        create_scratch_folder(spark, "bar-range") / "model",
    )


def symbol_autoregression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an autoregressive model to each symbol's returns to detect momentum or mean reversion."""
    return autoregression.fit_autoregressions(ParquetTableFolder(spark, folder).candles)


def market_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbol-days into four regimes by direction, volatility and inactivity."""
    return regimes.cluster_days(
        regimes.compute_day_shapes(ParquetTableFolder(spark, folder).candles)
    )


def indicator_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three principal components of the moving average and momentum signals to assess their redundancy."""
    return components.principal_components(ParquetTableFolder(spark, folder).candles)


def candle_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each valid candle relative to its symbol's baseline."""
    return anomalies.score_anomalies(ParquetTableFolder(spark, folder).candles)
