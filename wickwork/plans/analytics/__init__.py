"""Queries for trading signals, risk metrics, market-wide statistics and feature diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.analytics import (
    backtest,
    comovement,
    feature_checks,
    market,
    risk,
    signals,
)
from wickwork.features import standard_pipeline
from wickwork.operators.series import candle_series
from wickwork.sources.tables import ParquetTableFolder


def multi_timeframe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each candle with the point-in-time hourly trend."""
    return signals.with_higher_timeframe(ParquetTableFolder(spark, folder).candles)


def ma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find golden and death crosses of the 50-bar and 200-bar moving averages."""
    return signals.find_ma_crossovers(ParquetTableFolder(spark, folder).candles)


def macd_cross_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Find MACD signal line crossovers and their forward returns."""
    return signals.find_macd_crossovers(ParquetTableFolder(spark, folder).candles)


def trend_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a symbol's ADX stays at or above 25."""
    return signals.find_strong_trends(ParquetTableFolder(spark, folder).candles)


def latest_feature_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return all symbols with their latest indicators, ranked by relative momentum."""
    return market.screen_by_momentum(ParquetTableFolder(spark, folder).candles)


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.find_top_movers(ParquetTableFolder(spark, folder).candles)


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market breadth: symbols closing above their moving average, and those with positive momentum."""
    return market.compute_market_breadth(ParquetTableFolder(spark, folder).candles)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when the price recovered."""
    return risk.compute_max_drawdowns(ParquetTableFolder(spark, folder).candles)


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and trailing seven-day realized volatility per symbol."""
    return risk.compute_daily_volatility(ParquetTableFolder(spark, folder).candles)


def return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the tail and central quantiles of each symbol's bar returns."""
    return risk.estimate_return_quantiles(ParquetTableFolder(spark, folder).candles)


def benchmark_betas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's correlation and beta against the five most traded symbols."""
    return comovement.compute_betas(ParquetTableFolder(spark, folder).candles)


def co_movement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the 500 most traded symbols by correlation."""
    return comovement.cluster_by_correlation(ParquetTableFolder(spark, folder).candles)


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls and value range of each standard indicator per symbol."""
    series = candle_series(
        ParquetTableFolder(spark, folder).candles, "high", "low", "close"
    )
    return feature_checks.profile_features(series, standard_pipeline())


def window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation with forward returns for each configured window and symbol."""
    return feature_checks.sweep_windows(ParquetTableFolder(spark, folder).candles)


def warmup_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report where the 200-bar EMA with a one-day warm-up deviates from its full-history value."""
    return feature_checks.compute_warmup_drift(
        ParquetTableFolder(spark, folder).candles
    )


def strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a long/flat strategy on each pair of production moving averages, net of fees, against buy-and-hold."""
    return backtest.backtest_crossovers(ParquetTableFolder(spark, folder).candles)
