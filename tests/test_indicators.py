"""Test indicators against hand-computed values, and test the feature interface."""

from statistics import pstdev

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lag

from tests.compare import assert_same_rows, collect_rows
from tests.expected import features as expected
from tests.helpers import make_candles_df
from tests.odd_tables import make_candle
from wickwork.features import (
    Dmi,
    ExponentialAverage,
    Feature,
    FeaturePipeline,
    IntradayVwap,
    Macd,
    Momentum,
    RecurrentFeature,
    RelativeStrength,
    SimpleAverage,
    SmoothedFeature,
    TrailingStop,
    VolatilityBands,
    WindowFeature,
    moving_average,
    standard_pipeline,
)
from wickwork.features.standard import lookback_days

HIGH_LOW_CLOSE = [
    (11, 9, 10),
    (13, 10, 12),
    (14, 12, 13),
    (13, 8, 9),
    (15, 10, 14),
    (15, 11, 12),
]

# Computed with exact fractions and rounded to six decimal places.
EXPECTED_VALUES = {
    "SMA_3": [None, None, 11.666667, 11.333333, 12, 11.666667],
    "EMA_3": [10, 11, 12, 10.5, 12.25, 12.125],
    "MMT_2": [None, None, 3, -3, 1, 3],
    "MACD_1226": [0, 0.159544, 0.362497, 0.198286, 0.466232, 0.511304],
    "ema9_MACD_1226": [0, 0.031909, 0.098026, 0.118078, 0.187709, 0.252428],
    "TR": [2, 3, 2, 5, 6, 4],
    "ATR": [2, 2.071429, 2.066327, 2.275875, 2.541884, 2.646035],
    "plus_DM": [0, 2, 0, 0, 0, 0],
    "minus_DM": [0, 0, 2, 0, 0, 1],
    "DX": [None, 100, 3.703704, 3.703704, 3.703704, 27.258141],
    "ADX": [None, 100, 93.121693, 86.734694, 80.803909, 76.979211],
    "book_minus_DM": [0, 0, 0, 4, 0, 0],
    "book_ADX": [None, 100, 100, 94.303243, 88.22174, 82.574631],
}


@pytest.fixture(scope="module")
def six_bars(spark):
    bars = [
        make_candle(time, close, high=high, low=low)
        for time, (high, low, close) in enumerate(HIGH_LOW_CLOSE)
    ]
    return make_candles_df(spark, A=bars)


def collect_feature_columns(df, *features):
    return (
        FeaturePipeline(features)
        .transform(df)
        .orderBy("open_time")
        .toArrow()
        .to_pydict()
    )


def closes(spark, values):
    return make_candles_df(
        spark,
        A=[make_candle(time) | {"close": value} for time, value in enumerate(values)],
    )


def test_indicators_match_hand_computed_values(six_bars):
    dmi_variants = Dmi(all_stages=True), Dmi(textbook=True, prefix="book_")
    result = collect_feature_columns(
        six_bars,
        moving_average(3),
        moving_average(3, "exponential"),
        Momentum(2),
        Macd(),
        *dmi_variants
    )
    for name, values in EXPECTED_VALUES.items():
        assert result[name] == pytest.approx(values, abs=1e-6), name


def test_constant_prices_give_exact_values(spark):
    constant_df = make_candles_df(
        spark, A=[make_candle(time, 0.1, high=0.1, low=0.1) for time in range(60)]
    )
    result = collect_feature_columns(
        constant_df,
        ExponentialAverage(),
        Macd(),
        Dmi(),
        RelativeStrength(),
        VolatilityBands(),
    )
    assert (
        set(result["EMA_20"])
        == set(result["upper_band"][19:])
        == set(result["lower_band"][19:])
        == {0.1}
    )
    assert set(result["MACD_1226"]) == {0.0}
    assert set(result["ADX"]) == set(result["RSI_14"]) == {None}


def test_sma_keeps_precision_after_large_value(spark):
    means = collect_feature_columns(
        closes(spark, [0.3, 1e18, 0.1, 0.2, 0.6, 0.0, 0.0, 0.0]), SimpleAverage(3)
    )["SMA_3"]
    assert means[4] == pytest.approx(0.3, rel=1e-14)
    assert means[7] == 0


def test_volatility_bands_with_large_window(spark):
    values = [float(time * time % 17) for time in range(70)]
    result = collect_feature_columns(
        closes(spark, values), VolatilityBands(50, width=1)
    )
    band_offsets = expected.subtract_series(result["upper_band"], result["SMA_50"])
    assert result["SMA_50"] == pytest.approx(expected.sma(values, 50))
    assert band_offsets == pytest.approx(expected.rolling_aggregate(values, 50, pstdev))


def test_integer_source_columns_are_supported(six_bars):
    result = collect_feature_columns(
        six_bars, SimpleAverage(2, "num_trades"), ExponentialAverage(1, "num_trades")
    )
    assert (result["SMA_2"][:2], result["EMA_1"][:2]) == ([None, 3.0], [3.0, 3.0])


class EmaRatio(WindowFeature):
    inputs, outputs, rows_before = ["EMA_3"], ["stretch"], 1

    def columns(self, window):
        return {"stretch": col("EMA_3") / lag("EMA_3").over(window)}


class DoubleSmoothed(SmoothedFeature):
    inputs, outputs, passes = ["stretch"], ["twice"], 2

    def smoothed(self, bars, smooth):
        return {"twice": smooth(smooth(bars["stretch"], 0.01), 0.02)}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_custom_features_compose_with_builtin_features(request, session):
    values = [100.0 + time * time % 23 for time in range(200)]
    features = (
        ExponentialAverage(3),
        EmaRatio(),
        DoubleSmoothed(),
        TrailingStop(),
        IntradayVwap(),
        Momentum(30, "twice"),
    )
    result = collect_feature_columns(
        closes(request.getfixturevalue(session), values), *features
    )

    averages = expected.ema(values, 3)
    ema_ratios = [
        previous and current / previous
        for current, previous in zip(averages, expected.lag(averages))
    ]
    double_smoothed = expected.exponential_smoothing(
        expected.exponential_smoothing(ema_ratios, 0.01), 0.02
    )
    assert result["MMT_30"] == pytest.approx(
        expected.momentum(double_smoothed, 30), abs=1e-12
    )
    assert result["flips"] == [flips for *_, flips in expected.trailing_stop(values)]
    assert result["day_volume"][-1] == 4 * len(values)


def test_block_results_are_unchanged_by_task_retries(strained):
    class FlakyMacd(Macd):
        def smoothed(self, bars, smooth):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose")
            return super().smoothed(bars, smooth)

    values = [100.0 + time * time % 23 for time in range(200)]
    result = collect_feature_columns(closes(strained, values), FlakyMacd())
    assert result["ema9_MACD_1226"] == pytest.approx(
        expected.macd(values)[1], abs=1e-12
    )


def test_empty_pipeline_returns_input(six_bars):
    assert FeaturePipeline([]).transform(six_bars) is six_bars


def test_pipeline_preserves_input_rows_and_columns(six_bars):
    result = standard_pipeline([2, 2, 3], [1]).transform(six_bars)
    feature_cols = [
        "SMA_2",
        "SMA_3",
        "EMA_2",
        "EMA_3",
        "MMT_1",
        "MACD_1226",
        "ema9_MACD_1226",
        "plus_DM",
        "minus_DM",
        "ADX",
    ]
    assert result.columns == six_bars.columns + feature_cols
    assert_same_rows(
        collect_rows(result.drop(*feature_cols)), collect_rows(six_bars), tolerance=0
    )


@pytest.mark.parametrize("window", [0, -1, 2.5, "3", None, True])
@pytest.mark.parametrize(
    "kind", [SimpleAverage, ExponentialAverage, Momentum, Macd, Dmi, RelativeStrength]
)
def test_window_must_be_positive_integer(kind, window):
    with pytest.raises(ValueError, match="positive integer"):
        kind(window)


def test_rejects_unknown_moving_average_type():
    with pytest.raises(ValueError, match="simple, exponential"):
        moving_average(5, "weighted")


def test_rejects_dependency_on_later_feature(six_bars):
    with pytest.raises(KeyError, match="MMT_3"):
        FeaturePipeline([SimpleAverage(2, "MMT_3"), Momentum(3)]).transform(six_bars)


def test_rejects_duplicate_output_column(six_bars):
    with pytest.raises(ValueError, match="SMA_20"):
        FeaturePipeline([SimpleAverage(20), SimpleAverage(20, "volume")]).transform(
            six_bars
        )


@pytest.mark.parametrize(
    "kind", [Feature, WindowFeature, RecurrentFeature, SmoothedFeature]
)
def test_unimplemented_feature_fails_before_tasks_run(six_bars, kind):
    with pytest.raises(NotImplementedError, match="Unfinished defines no computation"):
        FeaturePipeline([type("Unfinished", (kind,), {})()]).transform(six_bars)


@pytest.mark.parametrize(
    ("longest", "bars", "days"),
    [(5, 1440, 1), (1439, 1440, 1), (1440, 1440, 2), (200, 24, 9)],
)
def test_lookback_covers_longest_window(longest, bars, days):
    assert lookback_days([3], [longest], bars_per_day=bars) == days
