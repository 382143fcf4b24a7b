"""Checks for valid but suspicious prices: flat runs and local outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    size,
    sort_array,
    transform,
    when,
)

from wickwork.operators.runs import group_runs
from wickwork.operators.series import candle_series
from wickwork.schema import CANDLE_KEY


def find_flat_runs(candles: DataFrame, min_rows: int = 10) -> DataFrame:
    """Find runs of consecutive candles whose high, low and close all equal the same price."""
    close = col("close")
    flat_price = when((col("high") == close) & (col("low") == close), close)
    runs = group_runs(
        candle_series(candles, "high", "low", "close", "num_trades"), flat_price
    ).agg(
        F.max("open_time").alias("end_time"),
        count("*").alias("bar_count"),
        F.max(close).alias("price"),
        count_if(col("num_trades") > 0).alias("traded_bars"),
    )
    return runs.filter(col("bar_count") >= min_rows)


def detect_spikes(
    candles: DataFrame,
    half_window: int = 10,
    mad_threshold: float = 10,
    relative_threshold: float = 0.05,
) -> DataFrame:
    """Detect outlier closes using a Hampel filter over a centered window with ``half_window`` rows on each side.

    The deviation from the window median must exceed both ``mad_threshold`` times the median absolute deviation (MAD)
    and ``relative_threshold`` times the median's absolute value.
    """

    def median(values: Column) -> Column:
        return get(sort_array(values), half_window)

    close = col("close")
    window_closes = col("around")
    median_close = col("median_close")
    series = candle_series(candles, "close", where=close.isNotNull()).windowed(
        lambda window: {
            "around": collect_list(close).over(
                window.rowsBetween(-half_window, half_window)
            )
        },
        before=half_window,
        after=half_window,
    )
    deviation = F.abs(close - median_close)
    return (
        series.to_frame()
        .filter(size(window_closes) == 2 * half_window + 1)
        .withColumn("median_close", median(window_closes))
        .filter(deviation > relative_threshold * F.abs(median_close))
        .withColumn(
            "mad",
            median(transform(window_closes, lambda price: F.abs(price - median_close))),
        )
        .filter(deviation > mad_threshold * col("mad"))
        .select(*CANDLE_KEY, close, median_close, "mad")
    )
