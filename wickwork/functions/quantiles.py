"""Approximate quantiles from a mergeable sketch."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import get, percentile_approx

# The rank error of an estimate is at most the number of values divided by this accuracy.
SKETCH_ACCURACY = 2000


def quantile_columns(
    column: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one named aggregate per quantile. They share a sketch, and each result is an actual input value."""
    percentiles = percentile_approx(column, list(quantiles.values()), SKETCH_ACCURACY)
    return [get(percentiles, index).alias(name) for index, name in enumerate(quantiles)]
