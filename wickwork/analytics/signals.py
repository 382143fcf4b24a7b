"""Per-symbol indicator signals: crossovers and strong trend periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from wickwork.features import (
    Dmi,
    ExponentialAverage,
    Macd,
    SimpleAverage,
    with_features,
)
from wickwork.functions.times import HOUR_MS, floor_to
from wickwork.operators.runs import group_runs, find_sign_changes
from wickwork.operators.series import (
    RunningAggregate,
    Series,
    candle_series,
    priced_series,
)
from wickwork.operators.versions import current_candles
from wickwork.schema import CANDLE_KEY

# Two lines are treated as equal if they differ by less than this fraction of the price level.
CROSSOVER_TOLERANCE = 1e-9


def find_ma_crossovers(
    candles: DataFrame, fast: int = 50, slow: int = 200
) -> DataFrame:
    """Return the candles where the fast SMA crosses above (``golden``) or below (``death``) the slow SMA."""
    smas = SimpleAverage(fast), SimpleAverage(slow)
    fast_line, slow_line = (col(sma.name) for sma in smas)
    series = with_features(candle_series(candles, "close"), *smas)
    crossovers_df = find_sign_changes(
        series, fast_line - slow_line, CROSSOVER_TOLERANCE * F.abs(slow_line)
    )
    cross_type = when(col("is_above"), "golden").otherwise("death")
    return crossovers_df.select(
        *CANDLE_KEY, cross_type.alias("cross_type"), "close", fast_line, slow_line
    )


def find_macd_crossovers(
    candles: DataFrame, horizons: Sequence[int] = (5, 20)
) -> DataFrame:
    """Return the candles where MACD crosses its signal line, with the forward return for each horizon (in rows)."""
    close, macd = col("close"), Macd()
    series = priced_series(candles).windowed(
        lambda window: {
            f"return_{horizon}": lead(close, horizon).over(window) / close - 1
            for horizon in horizons
        },
        after=max(horizons, default=0),
    )
    histogram = col(macd.line_name) - col(macd.signal_name)
    crossovers_df = find_sign_changes(
        with_features(series, macd), histogram, CROSSOVER_TOLERANCE * close
    )
    side = when(col("is_above"), "bullish").otherwise("bearish")
    return crossovers_df.select(
        *CANDLE_KEY,
        side.alias("side"),
        close,
        *(f"return_{horizon}" for horizon in horizons),
    )


def find_strong_trends(
    candles: DataFrame, min_adx: float = 25, min_rows: int = 14
) -> DataFrame:
    """Return runs of at least ``min_rows`` consecutive candles with ADX at or above ``min_adx``."""
    series = with_features(
        candle_series(candles, "high", "low", "close"), Dmi()
    ).select(*CANDLE_KEY, "close", "ADX")
    trends_df = group_runs(series, when(col("ADX") >= min_adx, True)).agg(
        F.max("open_time").alias("end_time"),
        count("*").alias("bar_count"),
        F.max("ADX").alias("peak_ADX"),
        (max_by("close", "open_time") - min_by("close", "open_time")).alias(
            "price_change"
        ),
        bool_or("is_last_row").alias("is_ongoing"),
    )
    return trends_df.filter(col("bar_count") >= min_rows)


def with_higher_timeframe(candles: DataFrame, span: int = 20) -> DataFrame:
    """Join each candle to the close and EMA of the latest hourly bar completed before the candle's own hour."""
    ema = ExponentialAverage(span, "hourly_close", f"hourly_EMA_{span}")
    bars_df = current_candles(candles).select(
        *CANDLE_KEY, "close", floor_to("open_time", HOUR_MS).alias("hour")
    )
    last_close = max_by("close", when(col("close").isNotNull(), col("open_time")))
    hourly_df = bars_df.groupBy("symbol", "hour").agg(last_close.alias("hourly_close"))

    hourly_bar = struct(col("hour").alias("hour_start"), "hourly_close", ema.name)
    hourly_series = with_features(
        Series.bounded(hourly_df, ["symbol"], "hour"), ema
    ).running(
        {
            "known": RunningAggregate.max(
                when(col("hourly_close").isNotNull(), hourly_bar)
            )
        }
    )
    return bars_df.join(hourly_series.to_frame(), ["symbol", "hour"]).select(
        *CANDLE_KEY, "close", "known.*"
    )
