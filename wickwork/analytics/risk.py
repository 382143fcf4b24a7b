"""Per-symbol risk metrics: volatility, return quantiles and drawdowns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    greatest,
    lag,
    log,
    sqrt,
    struct,
    unix_date,
    when,
)

from wickwork.functions.quantiles import quantile_columns
from wickwork.functions.times import utc_day
from wickwork.operators.series import RunningAggregate, priced_series
from wickwork.schema import SYMBOL_DAY

DEFAULT_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def pair_intraday_closes(candles: DataFrame) -> DataFrame:
    """Pair each positive ``close`` with its ``previous_close`` on the same UTC ``day``, dropping rows without one."""

    def lag_close_within_day(window: WindowSpec) -> Mapping[str, Column]:
        is_same_day = lag("day").over(window) == col("day")
        return {"previous_close": when(is_same_day, lag("close").over(window))}

    series = priced_series(candles).with_columns({"day": utc_day("open_time")})
    return (
        series.windowed(lag_close_within_day, before=1)
        .to_frame()
        .filter(col("previous_close").isNotNull())
    )


def compute_daily_volatility(candles: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute daily realized volatility from intraday log returns, and its root mean square over ``trailing_days``."""
    log_return = log(col("close") / col("previous_close"))
    daily_df = (
        pair_intraday_closes(candles)
        .groupBy(*SYMBOL_DAY)
        .agg(
            count("*").alias("return_count"),
            F.sum(log_return * log_return).alias("variance"),
        )
    )
    trailing_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return daily_df.select(
        *SYMBOL_DAY,
        "return_count",
        sqrt("variance").alias("volatility"),
        sqrt(avg("variance").over(trailing_window)).alias(
            f"volatility_{trailing_days}d"
        ),
        count("*").over(trailing_window).alias(f"days_{trailing_days}d"),
    )


def estimate_return_quantiles(
    candles: DataFrame, quantiles: Mapping[str, float] = DEFAULT_QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of each symbol's bar-to-bar returns."""
    series = priced_series(candles).windowed(
        lambda window: {"bar_return": col("close") / lag("close").over(window) - 1},
        before=1,
    )
    df = series.to_frame().filter(col("bar_return").isNotNull())
    return df.groupBy("symbol").agg(
        count("*").alias("return_count"), *quantile_columns("bar_return", quantiles)
    )


def compute_max_drawdowns(candles: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown and its recovery time, breaking ties by the earliest trough."""
    close, time = col("close"), col("open_time")
    peak_candidate = struct(close, bitwise_not(time).alias("earliness"), time)
    series = priced_series(candles).running(
        {
            "earlier_peak": RunningAggregate.max(peak_candidate),
            "last_touch": RunningAggregate.max(struct(close, time)),
        }
    )
    peak = greatest("earlier_peak", peak_candidate)
    drawdown = struct(
        (1 - close / peak["close"]).alias("max_drawdown"),
        bitwise_not(time).alias("earliness"),
        peak["open_time"].alias("peak_time"),
        peak["close"].alias("peak_close"),
        time.alias("trough_time"),
    )
    # Rows that share the same most recent peak time form one drawdown period, including its recovery row.
    periods_df = (
        series.to_frame()
        .groupBy("symbol", col("last_touch.open_time").alias("spell"))
        .agg(
            F.max(drawdown).alias("fall"),
            F.max(when(close >= col("last_touch.close"), time)).alias("recovery_time"),
        )
    )
    max_drawdowns_df = periods_df.groupBy("symbol").agg(
        F.max(struct("fall", "recovery_time")).alias("worst"),
        F.min("recovery_time").alias("first_recovery"),
    )
    # If the price never falls, the trough is the first row, which is not part of any drawdown period.
    recovery_time = when(col("worst.fall.max_drawdown") > 0, col("worst.recovery_time"))
    return max_drawdowns_df.select(
        "symbol",
        "worst.fall.*",
        recovery_time.otherwise(col("first_recovery")).alias("recovery_time"),
    ).drop("earliness")
