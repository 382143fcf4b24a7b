"""Per-symbol ridge autoregression of bar returns, solved with the normal equations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log

from wickwork.folders import materialize
from wickwork.functions.linear import solve_symmetric
from wickwork.operators.lookup import lookup
from wickwork.operators.series import priced_series

BASIS_POINTS = 10_000

# Below this ratio of residual to total sum of squares, a fit has lost too much precision and gets a second pass.
_NEAR_PERFECT_FIT_THRESHOLD = 1e-5


def fit_autoregressions(
    candles: DataFrame, lags: int = 3, penalty: float = 1.0, min_examples: int = 50
) -> DataFrame:
    """Regress each symbol's returns on their lags, and return the coefficients ``coef_<k>`` and the RMSE.

    Returns are log returns in basis points. Only their sums of products are shuffled, never a symbol's rows.
    """
    coef_cols = [f"coef_{lag}" for lag in range(1, lags + 1)]
    examples = _lagged_returns(candles, lags)
    fits = _refine_weights(
        examples.withColumns(dict.fromkeys(coef_cols, lit(0.0))), coef_cols, penalty
    )
    fits = materialize(fits.filter(col("example_count") >= min_examples), "fits")
    if not fits.filter("near_perfect").isEmpty():
        refined = _refine_weights(
            lookup(examples, fits.filter("near_perfect"), ["symbol"]),
            coef_cols,
            penalty,
        )
        fits = fits.filter("NOT near_perfect").unionByName(refined)
    return fits.selectExpr(
        "symbol",
        "example_count",
        *coef_cols,
        "sqrt(greatest(squares, 0) / example_count) AS rmse",
    )


def _lagged_returns(candles: DataFrame, lags: int) -> DataFrame:
    """Compute the return ``r0`` and its lags ``r1`` to ``r<lags>``, dropping rows with incomplete history."""
    series = priced_series(candles).windowed(
        lambda window: {
            "r0": BASIS_POINTS * log(col("close") / F.lag("close").over(window))
        },
        lambda window: {
            f"r{lag}": F.lag("r0", lag).over(window) for lag in range(1, lags + 1)
        },
        before=lags + 1,
    )
    return series.to_frame().filter(col(f"r{lags}").isNotNull())


def _refine_weights(
    examples: DataFrame, coef_cols: Sequence[str], penalty: float
) -> DataFrame:
    """Solve for each symbol's optimal weights and residual sum of ``squares`` as an update to those in ``coef_cols``."""

    def gram_entry(i: int, j: int) -> Column:
        return col(f"product_{max(i, j)}_{min(i, j)}")

    weights = {lag: col(name) for lag, name in enumerate(coef_cols, 1)}
    residuals = examples.withColumn(
        "r0", col("r0") - sum(weights[lag] * col(f"r{lag}") for lag in weights)
    )
    product_sums = (
        expr(f"sum(r{i} * r{j}) AS product_{i}_{j}")
        for i in range(len(coef_cols) + 1)
        for j in range(i + 1)
    )
    solved = solve_symmetric(
        residuals.groupBy("symbol", *coef_cols).agg(
            count("*").alias("example_count"), *product_sums
        ),
        [
            [gram_entry(i, j) + (penalty if i == j else 0.0) for j in weights]
            for i in weights
        ],
        [gram_entry(lag, 0) - penalty * weights[lag] for lag in weights],
        [f"step_{lag}" for lag in weights],
    )
    new_weights = {lag: weights[lag] + col(f"step_{lag}") for lag in weights}
    rss = gram_entry(0, 0) - sum(
        col(f"step_{lag}") * (gram_entry(lag, 0) + penalty * new_weights[lag])
        for lag in weights
    )
    return solved.select(
        "symbol",
        "example_count",
        *(weight.alias(name) for weight, name in zip(new_weights.values(), coef_cols)),
        rss.alias("squares"),
        (rss < _NEAR_PERFECT_FIT_THRESHOLD * gram_entry(0, 0)).alias("near_perfect"),
    )
