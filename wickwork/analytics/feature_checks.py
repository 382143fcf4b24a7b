"""Feature diagnostics: completeness, warm-up drift and predictive power."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    get,
    lag,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    stddev_pop,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from wickwork.features import ExponentialAverage, FeaturePipeline, with_features
from wickwork.features.standard import MA_WINDOWS, MOMENTUM_WINDOWS
from wickwork.functions.rolling import partial_mean_steps, rolling_mean
from wickwork.functions.times import utc_day
from wickwork.operators.series import (
    RunningAggregate,
    Series,
    candle_series,
    priced_series,
)
from wickwork.operators.smoothing import span_weight
from wickwork.schema import SYMBOL_DAY

# A signal or outcome with a standard deviation below this threshold is treated as constant.
_MIN_STDDEV = 1e-9


def profile_features(series: Series, pipeline: FeaturePipeline) -> DataFrame:
    """Profile each pipeline output per series: null count, first non-null time, nulls after warm-up, min and max."""
    features_df = pipeline.apply(
        series.running({"earlier_rows": RunningAggregate.sum(lit(1))})
    ).to_frame()
    values = posexplode(array(*pipeline.outputs)).alias("place", "value")
    has_value = col("value").isNotNull()
    null_count = count_if(~has_value)
    stats_df = (
        features_df.select(*series.keys, series.order, "earlier_rows", values)
        .groupBy(*series.keys, "place")
        .agg(
            get(lit(pipeline.outputs), "place").alias("feature"),
            count("*").alias("row_count"),
            null_count.alias("null_count"),
            F.min(when(has_value, col(series.order))).alias("first_ready_time"),
            zeroifnull(null_count - F.min(when(has_value, col("earlier_rows")))).alias(
                "nulls_after_ready"
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return stats_df.drop("place")


def relative_signals(
    window: WindowSpec,
    ma_windows: Sequence[int] = MA_WINDOWS,
    momentum_windows: Sequence[int] = MOMENTUM_WINDOWS,
) -> dict[str, Column]:
    """Return the close relative to each SMA and lagged close, so that signals are comparable across symbols.

    Requires ``partial_mean_steps`` to be applied to the close first.
    """
    close = col("close")
    baselines = {
        f"SMA_{period}": rolling_mean("close", period, window) for period in ma_windows
    }
    baselines |= {
        f"MMT_{period}": lag(close, period).over(window) for period in momentum_windows
    }
    return {
        name: try_divide(close, baseline) - 1 for name, baseline in baselines.items()
    }


def sweep_windows(
    candles: DataFrame,
    ma_windows: Sequence[int] = MA_WINDOWS,
    momentum_windows: Sequence[int] = MOMENTUM_WINDOWS,
    horizon: int = 5,
    min_pairs: int = 30,
) -> DataFrame:
    """Correlate each indicator's relative signal with the forward return over ``horizon`` rows, per symbol."""
    close = col("close")

    def build_signals_and_outcome(window: WindowSpec) -> Mapping[str, Column]:
        forward_return = lead(close, horizon).over(window) / close - 1
        return {
            **relative_signals(window, ma_windows, momentum_windows),
            "outcome": forward_return,
        }

    series = priced_series(candles).windowed(
        *partial_mean_steps("close", longest=max(ma_windows, default=1)),
        build_signals_and_outcome,
        before=max([*ma_windows, *momentum_windows]),
        after=horizon,
    )
    emas = [ExponentialAverage(span) for span in ma_windows]
    signals = {
        name: col(name) for name in series.columns if name.startswith(("SMA_", "MMT_"))
    }
    signals |= {ema.name: try_divide(close, col(ema.name)) - 1 for ema in emas}

    df = with_features(series, *emas).to_frame()
    pairs_df = df.select(
        "symbol",
        "outcome",
        posexplode(array(*signals.values())).alias("place", "signal"),
    ).dropna()
    stddevs = stddev_pop("signal"), stddev_pop("outcome")
    correlation = covar_pop("signal", "outcome") / (stddevs[0] * stddevs[1])
    correlations_df = pairs_df.groupBy("symbol", "place").agg(
        get(lit(list(signals)), "place").alias("feature"),
        count("*").alias("pair_count"),
        when(least(*stddevs) >= _MIN_STDDEV, correlation).alias("correlation"),
    )
    return correlations_df.filter(col("pair_count") >= min_pairs).drop("place")


def compute_warmup_drift(
    candles: DataFrame, span: int = 200, tolerance: float = 1e-4
) -> DataFrame:
    """Compare the full-history EMA with an EMA warmed up on the previous day only, at each day's first close."""
    close, alpha = col("close"), span_weight(span)
    series = (
        candle_series(candles, "close", where=close.isNotNull())
        .with_columns({"day": utc_day("open_time")})
        .running(
            {"later_rows": RunningAggregate.sum(lit(1), backward=True)}, within=["day"]
        )
    )
    ema_df = with_features(series, ExponentialAverage(span, name="full_ema")).to_frame()

    # For an EMA seeded with a day's first close, the end-of-day value is a weighted sum of that day's closes.
    first_close = min_by(close, "open_time")
    final_ema = (
        F.sum(alpha * F.pow(1 - alpha, "later_rows") * close)
        + F.pow(1 - alpha, count("*")) * first_close
    )
    daily_df = ema_df.groupBy(*SYMBOL_DAY).agg(
        F.min("open_time").alias("open_time"),
        count("*").alias("rows"),
        first_close.alias("close"),
        min_by("full_ema", "open_time").alias("full_ema"),
        final_ema.alias("last_level"),
    )
    prev_day_window = (
        Window.partitionBy("symbol").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    restarted_ema = coalesce(
        (1 - alpha) * F.max("last_level").over(prev_day_window) + alpha * close, close
    )
    comparison_df = daily_df.select(
        *SYMBOL_DAY,
        "open_time",
        zeroifnull(F.max("rows").over(prev_day_window)).alias("warmup_rows"),
        "full_ema",
        restarted_ema.alias("restarted_ema"),
    )
    drift = F.abs(col("restarted_ema") - col("full_ema"))
    return comparison_df.withColumn("drifted", drift > tolerance * F.abs("full_ema"))
