"""Detect market regimes by k-means clustering on the shape features of all symbol-days."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    max_by,
    min_by,
)

from wickwork.analytics.risk import pair_intraday_closes
from wickwork.folders import materialize
from wickwork.operators.numbering import number_rows
from wickwork.schema import SYMBOL_DAY

log = logging.getLogger(__name__)

SHAPE_FEATURES = ("direction", "jumpiness", "stillness")

# Clustering has converged when at most this fraction of days would be reassigned to another centroid.
_CONVERGENCE_THRESHOLD = 0.01


def compute_day_shapes(candles: DataFrame, min_moves: int = 10) -> DataFrame:
    """Compute shape features for each symbol-day with price movement.

    The features are the net and largest moves as fractions of total absolute movement, and the fraction of zero moves.
    """
    price_change = col("close") - col("previous_close")
    daily_stats = (
        pair_intraday_closes(candles)
        .groupBy(*SYMBOL_DAY)
        .agg(
            count("*").alias("moves"),
            F.sum(F.abs(price_change)).alias("path"),
            (
                max_by("close", "open_time") - min_by("previous_close", "open_time")
            ).alias("net"),
            F.max(F.abs(price_change)).alias("largest"),
            count_if(price_change == 0).alias("still"),
        )
    )
    return daily_stats.filter(
        (col("moves") >= min_moves) & (col("path") > 0)
    ).selectExpr(
        *SYMBOL_DAY,
        "net / path AS direction",
        "largest / path AS jumpiness",
        "still / moves AS stillness",
    )


def cluster_days(
    shapes: DataFrame, num_regimes: int = 4, max_iterations: int = 500
) -> DataFrame:
    """Assign each day to a cluster in the ``regime`` column.

    Lloyd's algorithm is initialized from equal-sized buckets by direction rather than at random, so the result is
    deterministic and never fits worse than that baseline. Each iteration is one aggregation that collects only the
    centroids.
    """
    features_df = materialize(shapes, "day-shapes")
    num_days = features_df.count()
    if not num_days:
        return features_df.withColumn("regime", lit(0))

    direction_bucket = floor((col("rank") - 1) * num_regimes / num_days).cast("int")
    ranked_df = number_rows(features_df, [], ["direction", *SYMBOL_DAY], "rank")
    regime = _nearest_cluster(
        _compute_centroids(ranked_df, direction_bucket, direction_bucket)
    )
    centroids = _compute_centroids(features_df, regime, regime)
    for _ in range(max_iterations):
        next_regime = _nearest_cluster(centroids)
        centroids = _compute_centroids(features_df, next_regime, regime)
        if (
            sum(centroid.newcomers for centroid in centroids)
            <= _CONVERGENCE_THRESHOLD * num_days
        ):
            break
        regime = next_regime
    else:
        log.warning("The regimes did not converge in %d iterations", max_iterations)
    return features_df.withColumn("regime", regime)


def _compute_centroids(
    features_df: DataFrame, regime: Column, previous_regime: Column
) -> list[Row]:
    """Return each cluster's centroid and the number of days reassigned to it relative to ``previous_regime``."""
    assigned_df = features_df.withColumns(
        {"regime": regime, "previous": previous_regime}
    )
    reassigned_count = count_if(col("regime") != col("previous")).alias("newcomers")
    return (
        assigned_df.groupBy("regime")
        .agg(reassigned_count, *(avg(name).alias(name) for name in SHAPE_FEATURES))
        .collect()
    )


def _nearest_cluster(centroids: Sequence[Row]) -> Column:
    def build_distance_struct(centroid: Row) -> str:
        squared_distance = " + ".join(
            f"pow({name} - ({centroid[name]!r}D), 2)" for name in SHAPE_FEATURES
        )
        return f"struct({squared_distance} AS distance, {centroid.regime} AS regime)"

    return expr(
        f"array_min(array({', '.join(map(build_distance_struct, centroids))})).regime"
    )
