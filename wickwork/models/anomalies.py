"""Anomaly detection for candles that pass validation but are outliers for their symbol.

Each candle has four signals: price move, range, volume and trade count. A symbol's distribution is described by the
mean and covariance of those signals, and a candle's score is its Mahalanobis distance from that distribution. This also
detects unusual combinations of normal values, such as a large volume in very few trades.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lag,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from wickwork.folders import materialize
from wickwork.functions.linear import with_cholesky, with_forward_substitution
from wickwork.operators.lookup import lookup
from wickwork.operators.series import Series
from wickwork.quality.rules import has_valid_values
from wickwork.schema import CANDLE_KEY

SIGNALS = ("price_move", "bar_range", "volume", "trade_count")

# Per-symbol scale of each signal. Variances are normalized by these before pooling, since units differ across symbols.
_SCALES = (
    "pow(mean_bar_range, 2)",
    "mean_bar_range",
    "mean_volume",
    "mean_trade_count",
)

# Ridge terms added to each variance, so that a constant or duplicated signal can't make the covariance matrix singular.
_RELATIVE_RIDGE = 1e-3
_ABSOLUTE_RIDGE = 1e-10


def score_anomalies(
    candles: DataFrame, threshold: float = 6.0, full_weight_count: int = 30
) -> DataFrame:
    """Return the ``anomaly_score``, most deviant signal and anomaly flag for each candle whose latest version is valid.

    The distribution is fitted twice, the second time excluding candles flagged by the first fit, so that anomalies
    don't inflate the covariance. Symbols with fewer than ``full_weight_count`` candles are shrunk toward a prior pooled
    over all symbols, so every candle gets a score.
    """
    signals = materialize(compute_candle_signals(candles), "candle-points")
    score = col("anomaly_score")
    inliers = _with_anomaly_score(
        signals, _fit_signal_distribution(signals, full_weight_count)
    ).filter(score <= threshold)
    scored = _with_anomaly_score(
        signals, _fit_signal_distribution(inliers, full_weight_count)
    )

    abs_z_scores = (
        struct(
            F.abs(col(name) - col(f"mean_{name}")) / sqrt(f"covariance_{i}_{i}"),
            lit(name).alias("name"),
        )
        for i, name in enumerate(SIGNALS)
    )
    return scored.select(
        *CANDLE_KEY,
        score,
        when(score.isNotNull(), greatest(*abs_z_scores)["name"]).alias("main_signal"),
        coalesce(score > threshold, lit(False)).alias("is_anomaly"),
    )


def compute_candle_signals(candles: DataFrame) -> DataFrame:
    """Compute signals for candles whose latest version is valid. A symbol's first move is measured from its open."""
    fields = ("open", "high", "low", "close", "volume", "num_trades")
    validated = candles.select(
        *CANDLE_KEY, *fields, "write_seq", has_valid_values().alias("possible")
    )
    series = Series.of(validated, version="write_seq", where=col("possible")).windowed(
        lambda window: {"from_price": coalesce(lag("close").over(window), "open")},
        before=1,
    )
    # Root transforms compress heavy tails. Unlike logarithms, they handle zeros without depending on the volume unit.
    signals = (
        "ln(close / from_price)",
        "sqrt(ln(high / low))",
        "sqrt(sqrt(volume))",
        "sqrt(sqrt(num_trades))",
    )
    return (
        series.to_frame().selectExpr(*CANDLE_KEY, *signals).toDF(*CANDLE_KEY, *SIGNALS)
    )


def _fit_signal_distribution(signals: DataFrame, full_weight_count: int) -> DataFrame:
    """Estimate each symbol's means and covariance matrix, and compute the matrix's Cholesky factor."""
    indices = range(len(SIGNALS))
    covariance_indices = {
        f"covariance_{i}_{j}": (i, j) for i in indices for j in range(i + 1)
    }
    moments = signals.groupBy("symbol").agg(
        least(count("*") / full_weight_count, lit(1.0)).alias("own_share"),
        *(avg(name).alias(f"mean_{name}") for name in SIGNALS),
        *(
            covar_pop(SIGNALS[i], SIGNALS[j]).alias(name)
            for name, (i, j) in covariance_indices.items()
        ),
    )
    moments = materialize(moments, "moments")
    relative_variances = [
        f"least(try_divide(covariance_{i}_{i}, pow({_SCALES[i]}, 2)), 1)"
        for i in indices
    ]
    pooled_variances = moments.selectExpr(
        *(
            f"nvl(sum(own_share * {variance}) / sum(own_share), 1)"
            for variance in relative_variances
        )
    ).first()

    def shrink_covariance(name: str, i: int, j: int) -> Column:
        empirical = col("own_share") * col(name)
        prior = (1 - col("own_share")) * pooled_variances[i] * expr(_SCALES[i]) ** 2
        return (
            (empirical + prior) * (1 + _RELATIVE_RIDGE) + _ABSOLUTE_RIDGE
            if i == j
            else empirical
        )

    regularized = moments.withColumns(
        {
            name: shrink_covariance(name, *index)
            for name, index in covariance_indices.items()
        }
    )
    matrix = [[col(f"covariance_{i}_{j}") for j in range(i + 1)] for i in indices]
    return materialize(with_cholesky(regularized, matrix, "factor"), "usual-mix")


def _with_anomaly_score(signals: DataFrame, distribution: DataFrame) -> DataFrame:
    whitened_cols = [f"whitened_{name}" for name in SIGNALS]
    centered = [col(name) - col(f"mean_{name}") for name in SIGNALS]
    whitened = with_forward_substitution(
        lookup(signals, distribution, ["symbol"], "left"),
        "factor",
        centered,
        whitened_cols,
    )
    return whitened.withColumn(
        "anomaly_score", sqrt(sum(col(name) * col(name) for name in whitened_cols))
    )
