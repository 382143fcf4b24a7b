"""Measure co-movement between symbols using hourly log returns."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    covar_pop,
    desc,
    expr,
    floor,
    log,
    max_by,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wickwork.folders import materialize
from wickwork.functions.times import HOUR_MS
from wickwork.operators.versions import current_candles

MIN_HOURS = 24

# Hours per time chunk. A task multiplies matrices with this many rows and one column per selected symbol.
_HOURS_PER_MATRIX = 1024

# A variance of at most this fraction of the mean square is rounding error, so the returns are treated as constant.
_VARIANCE_TOLERANCE = 1e-12

_PAIR_SUM_COLUMNS = ("hours", "sum_a", "sum_b", "squares_a", "squares_b", "products")


def compute_hourly_returns(candles: DataFrame) -> DataFrame:
    """Compute ``trades`` and ``log_return`` per symbol and ``hour``.

    ``log_return`` is null unless both that hour and the previous one have a positive close.
    """
    valid_price_time = when(col("close") > 0, col("open_time"))
    hourly_df = (
        current_candles(candles)
        .groupBy("symbol", floor(col("open_time") / HOUR_MS).alias("hour"))
        .agg(
            max_by("close", valid_price_time).alias("close"),
            F.sum(zeroifnull("num_trades")).alias("trades"),
        )
    )
    prev_hour_window = Window.partitionBy("symbol").orderBy("hour").rangeBetween(-1, -1)
    log_return = log(col("close") / F.max("close").over(prev_hour_window))
    return hourly_df.select("symbol", "hour", "trades", log_return.alias("log_return"))


def select_most_traded(hourly_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` symbols by trade count among those with at least ``MIN_HOURS`` hourly returns."""
    symbol_stats = hourly_df.groupBy("symbol").agg(
        F.sum("trades").alias("trades"), count("log_return").alias("returns")
    )
    eligible_df = symbol_stats.filter(col("returns") >= MIN_HOURS)
    return eligible_df.orderBy(desc("trades"), "symbol").limit(top_n).select("symbol")


def compute_betas(candles: DataFrame, num_benchmarks: int = 5) -> DataFrame:
    """Compute every symbol's correlation and beta against each of the most traded symbols over overlapping hours."""
    hourly_df = materialize(compute_hourly_returns(candles), "hourly-returns")
    returns = hourly_df.filter(col("log_return").isNotNull())
    benchmark_returns = returns.join(
        broadcast(select_most_traded(hourly_df, num_benchmarks)), "symbol"
    ).select(
        "hour",
        col("symbol").alias("benchmark_symbol"),
        col("log_return").alias("benchmark_return"),
    )
    pairs = returns.join(benchmark_returns, "hour").filter(
        col("symbol") != col("benchmark_symbol")
    )
    covariance = covar_pop("log_return", "benchmark_return")
    variance = _variance_or_null("benchmark_return")
    pair_stats = pairs.groupBy("symbol", "benchmark_symbol").agg(
        count("*").alias("shared_hours"),
        try_divide(covariance, sqrt(variance * _variance_or_null("log_return"))).alias(
            "correlation"
        ),
        try_divide(covariance, variance).alias("beta"),
    )
    return pair_stats.filter(col("shared_hours") >= MIN_HOURS)


def cluster_by_correlation(
    candles: DataFrame, top_n: int = 500, min_correlation: float = 0.7
) -> DataFrame:
    """Cluster the most traded symbols into connected components, with edges between strongly correlated pairs.

    A few matrix products per time chunk yield the sums for all pairs, which avoids a self-join on hour.
    The graph has at most ``top_n`` nodes regardless of data size, so it fits in a single task.
    """
    hourly_df = materialize(compute_hourly_returns(candles), "hourly-returns")
    node_id = row_number().over(Window.orderBy("symbol")) - 1
    nodes = materialize(
        select_most_traded(hourly_df, top_n).withColumn("node", node_id.cast("long")),
        "leaders",
    )

    returns = hourly_df.filter(col("log_return").isNotNull()).join(
        broadcast(nodes), "symbol"
    )
    pair_sums = (
        returns.select(
            "node",
            "hour",
            "log_return",
            floor(col("hour") / _HOURS_PER_MATRIX).alias("stretch"),
        )
        .groupBy("stretch")
        .applyInArrow(
            _compute_pair_sums,
            "a long, b long, "
            + ", ".join(f"{name} double" for name in _PAIR_SUM_COLUMNS),
        )
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in _PAIR_SUM_COLUMNS))
    )
    edges = pair_sums.filter(
        (col("hours") >= MIN_HOURS) & (_correlation() >= min_correlation)
    ).select("a", "b")

    def find_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        adjacency = np.eye(top_n, dtype=bool)
        for batch in batches:
            adjacency[batch["a"].to_numpy(), batch["b"].to_numpy()] = True
        yield _connected_components(adjacency | adjacency.T)

    # Add a self-loop to every node so the edge list is non-empty even if no pair is correlated.
    graph = edges.union(nodes.select("node", "node")).repartition(1)
    components = graph.mapInArrow(
        find_components, "node long, least long, group_size long, link_count long"
    )
    labels = nodes.select(
        col("node").alias("least"), col("symbol").alias("group_symbol")
    )
    return (
        components.join(nodes, "node")
        .join(labels, "least")
        .select("symbol", "group_symbol", "group_size", "link_count")
    )


def _variance_or_null(col_name: str) -> Column:
    """Return the population variance, or null for a constant column, where rounding could give a nonzero value."""
    return when(F.min(col_name) < F.max(col_name), var_pop(col_name))


def _compute_pair_sums(returns: pa.Table) -> pa.Table:
    """Compute the partial sums for Pearson correlation for each node pair with overlapping hours in one time chunk."""
    nodes, col_idx = np.unique(returns["node"].to_numpy(), return_inverse=True)
    row_idx = returns["hour"].to_numpy() % _HOURS_PER_MATRIX
    values, mask = np.zeros((2, _HOURS_PER_MATRIX, len(nodes)))
    values[row_idx, col_idx], mask[row_idx, col_idx] = (
        returns["log_return"].to_numpy(),
        1,
    )
    shared_hours = mask.T @ mask
    totals = values.T @ mask
    squares = (values * values).T @ mask
    a, b = np.nonzero(np.triu(shared_hours, 1))
    sums = (
        shared_hours[a, b],
        totals[a, b],
        totals[b, a],
        squares[a, b],
        squares[b, a],
        (values.T @ values)[a, b],
    )
    return pa.table(
        {"a": nodes[a], "b": nodes[b], **dict(zip(_PAIR_SUM_COLUMNS, sums))}
    )


def _correlation() -> Column:
    def sum_squared_deviations(side: str) -> Column:
        total = col(f"sum_{side}")
        squares = col(f"squares_{side}")
        centred = squares - total * total / col("hours")
        return when(centred > _VARIANCE_TOLERANCE * squares, centred)

    return expr("products - sum_a * sum_b / hours") / sqrt(
        sum_squared_deviations("a") * sum_squared_deviations("b")
    )


def _connected_components(adjacency: np.ndarray) -> pa.RecordBatch:
    """Label each node with the smallest node ID in its connected component.

    The adjacency matrix must be symmetric with an all-true diagonal.
    """
    nodes = labels = np.arange(len(adjacency))
    while not np.array_equal(
        propagated := np.where(adjacency, labels, len(adjacency)).min(axis=1), labels
    ):
        labels = propagated[propagated]
    return pa.record_batch(
        {
            "node": nodes,
            "least": labels,
            "group_size": np.bincount(labels)[labels],
            "link_count": adjacency.sum(axis=1) - 1,
        }
    )
