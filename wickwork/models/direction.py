"""Predict the direction of the next close with a single logistic regression across all symbols."""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    signum,
    try_divide,
    zeroifnull,
)

from wickwork.functions.rolling import partial_mean_steps, rolling_mean
from wickwork.models.examples import split_by_time
from wickwork.operators.series import priced_series
from wickwork.schema import CANDLE_KEY

log = logging.getLogger(__name__)

HISTORY_ROWS = 20

_MIN_PROBABILITY = 1e-6

# Normalized features are clipped to this magnitude so that a bad tick can't dominate the fit.
_SIGNAL_LIMIT = 3.0


def predict_direction(
    candles: DataFrame, model_path: str, max_iterations: int = 500
) -> DataFrame:
    """Train on the earlier examples, save the model to ``model_path``, and use it to score the later test set."""
    train_df, test_df = build_direction_examples(candles)
    if train_df.isEmpty():
        return test_df.select(*CANDLE_KEY, "went_up", lit(0.5).alias("p_up"))
    label = col("went_up").cast("double")
    labelled_df = train_df.select(
        array_to_vector("signals").alias("features"), label.alias("label")
    )
    model = LogisticRegression(regParam=0.003, maxIter=max_iterations, tol=1e-5).fit(
        labelled_df
    )
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The direction model did not converge in %d iterations", max_iterations
        )
    model.save(model_path)
    return score_direction(test_df, model_path)


def score_direction(examples: DataFrame, model_path: str) -> DataFrame:
    """Score each example with a saved model, returning the probability of a higher close as ``p_up``."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = model.transform(
        examples.withColumn("features", array_to_vector("signals"))
    )
    p_up = _clip(
        vector_to_array("probability")[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    return scored_df.select(*CANDLE_KEY, "went_up", p_up.alias("p_up"))


def build_direction_examples(candles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build train and test sets with scale-invariant ``signals``, excluding rows whose next close is unchanged."""
    close = col("close")

    def price_change_step(window: WindowSpec) -> Mapping[str, Column]:
        price_change = close - lag(close).over(window)
        return {
            "next_close": lead(close).over(window),
            "move": price_change,
            "move_size": F.abs(price_change),
            "momentum": close - lag(close, HISTORY_ROWS).over(window),
        }

    def rolling_mean_step(window: WindowSpec) -> Mapping[str, Column]:
        return {
            "above_short": close - rolling_mean("close", 5, window),
            "above_long": close - rolling_mean("close", HISTORY_ROWS, window),
            "usual_move": rolling_mean("move_size", HISTORY_ROWS, window),
        }

    def normalize(name: str, periods: float) -> Column:
        normalized = try_divide(col(name), col("usual_move") * periods**0.5)
        return _clip(zeroifnull(normalized), -_SIGNAL_LIMIT, _SIGNAL_LIMIT)

    features = array(
        signum("momentum"),
        signum("move"),
        normalize("move", 1),
        normalize("above_short", 2),
        normalize("above_long", HISTORY_ROWS / 2),
        normalize("momentum", HISTORY_ROWS),
    )
    series = priced_series(candles).windowed(
        price_change_step,
        *partial_mean_steps("close", "move_size", longest=HISTORY_ROWS),
        rolling_mean_step,
        before=HISTORY_ROWS,
        after=1
    )
    is_example = col("momentum").isNotNull() & (col("next_close") != close)
    return split_by_time(
        series,
        is_example,
        (col("next_close") > close).alias("went_up"),
        features.alias("signals"),
    )


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
