"""Forecast the next bar's range relative to its close with one least-absolute-deviations model for all symbols."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, expr, greatest, lead, lit, percentile_approx

from wickwork.functions.rolling import partial_mean_steps, rolling_mean
from wickwork.models.examples import split_by_time
from wickwork.models.least_absolute import LinearModel, fit_least_absolute
from wickwork.operators.series import candle_series
from wickwork.schema import CANDLE_KEY

BASELINE_ROWS = 20
SIGNALS = ("baseline", "calm_short", "calm_long")

# Errors below this fraction of the median range are treated as negligible.
_MIN_ERROR_RATIO = 0.02


def forecast_ranges(candles: DataFrame, model_path: str) -> DataFrame:
    """Fit on the earlier examples, save the model to ``model_path``, and score the later ones with the saved model."""
    training, held_out = build_range_examples(candles)
    model = LinearModel({"baseline": 1.0})
    median_range = (
        training.filter(col("next_range") > 0)
        .agg(percentile_approx("next_range", 0.5, 100))
        .first()[0]
    )
    if median_range is not None:
        model = fit_least_absolute(
            training, SIGNALS, "next_range", model, _MIN_ERROR_RATIO * median_range
        )
    model.save(candles.sparkSession, model_path)
    return score_ranges(held_out, model_path)


def score_ranges(examples: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and compute a non-negative ``forecast`` for each example."""
    forecast = greatest(
        LinearModel.load(examples.sparkSession, model_path).prediction(), lit(0.0)
    )
    return examples.select(
        *CANDLE_KEY, "next_range", "baseline", forecast.alias("forecast")
    )


def build_range_examples(candles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build training and held-out sets with the ``next_range`` label and signals; ``baseline`` is the rolling mean."""

    def build_range_columns(window: WindowSpec) -> Mapping[str, Column]:
        return {
            "next_range": lead("range").over(window),
            "baseline": rolling_mean("range", BASELINE_ROWS, window),
            # The squared mean of square roots tracks the typical range and is robust to a single outlier bar.
            "calm_short": rolling_mean("root_range", 5, window) ** 2,
            "calm_long": rolling_mean("root_range", BASELINE_ROWS, window) ** 2,
        }

    mean_steps = partial_mean_steps("range", "root_range", longest=BASELINE_ROWS)
    series = (
        candle_series(
            candles,
            "high",
            "low",
            "close",
            where=expr("close > 0 AND high >= low AND low > 0"),
        )
        .with_columns(
            {
                "range": expr("(high - low) / close"),
                "root_range": expr("sqrt((high - low) / close)"),
            }
        )
        .windowed(*mean_steps, build_range_columns, before=BASELINE_ROWS - 1, after=1)
    )
    is_example = col("baseline").isNotNull() & col("next_range").isNotNull()
    return split_by_time(series, is_example, "next_range", *SIGNALS)
