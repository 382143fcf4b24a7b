"""Least absolute deviations (L1) linear regression, a loss that MLlib does not provide."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

log = logging.getLogger(__name__)

_WEIGHTS_SCHEMA = "signal string, weight double"


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts a weighted sum of feature columns."""

    weights: dict[str, float]

    def prediction(self) -> Column:
        return sum(col(name) * weight for name, weight in self.weights.items())

    def save(self, spark: SparkSession, path: str) -> None:
        entries = (
            struct(lit(name), lit(weight)) for name, weight in self.weights.items()
        )
        spark.range(0, 1, 1, 1).select(
            inline(array(*entries)).alias("signal", "weight")
        ).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(dict(spark.read.json(path, _WEIGHTS_SCHEMA).collect()))


def fit_least_absolute(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    initial_model: LinearModel,
    least_error: float,
    tolerance: float = 1e-3,
    max_passes: int = 200,
) -> LinearModel:
    """Fit by iteratively reweighted least squares (IRLS), starting from ``initial_model``.

    Each iteration weights rows by the inverse of their previous absolute residual and runs one aggregation that
    collects only the normal equations. Residuals are floored at ``least_error`` to keep the row weights finite.
    The fit converges once the relative change in predictions is within ``tolerance``. A warning is logged if it
    has not converged after ``max_passes`` iterations.
    """
    equation_exprs = [
        f"array({', '.join(f'sum(_weight * `{a}` * `{b}`)' for b in [*feature_cols, target_col])})"
        for a in feature_cols
    ]
    model = initial_model
    for _ in range(max_passes):
        abs_residual = greatest(
            F.abs(col(target_col) - model.prediction()), lit(least_error)
        )
        equations = np.array(
            df.withColumn("_weight", 1 / abs_residual)
            .selectExpr(*equation_exprs)
            .first()
        )
        gram = equations[:, :-1]
        weights = np.linalg.lstsq(gram, equations[:, -1], rcond=1e-10)[0]
        step = weights - [model.weights.get(name, 0.0) for name in feature_cols]
        model = LinearModel(dict(zip(feature_cols, weights.tolist())))
        if step @ gram @ step <= tolerance**2 * (weights @ gram @ weights):
            return model
    log.warning("The fit of %s did not converge in %d passes", target_col, max_passes)
    return model
