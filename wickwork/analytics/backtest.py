"""Backtest a long-or-flat crossover strategy for every symbol and every pair of moving averages."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    lag,
    lit,
    log,
    max_by,
    min_by,
    struct,
)

from wickwork.features import SimpleAverage, with_features
from wickwork.features.standard import MA_WINDOWS
from wickwork.operators.series import RunningAggregate, priced_series

# The fast average must exceed the slow one by more than this relative tolerance, so that rounding error
# cannot open a position in a flat market.
_CROSSOVER_TOLERANCE = 1e-9


def backtest_crossovers(
    candles: DataFrame, windows: Sequence[int] = MA_WINDOWS, fee: float = 0.001
) -> DataFrame:
    """Backtest holding a symbol while its fast SMA is above its slow SMA, paying ``fee`` on each position change.

    Return one row per symbol and window pair with ``trade_count``, ``long_bars``, ``final_equity`` (starting from 1),
    ``worst_ratio`` (the minimum ratio of equity to its running peak) and ``hold_equity`` (the buy-and-hold baseline).
    All pairs share one shuffle and one sort.
    """
    averages = {window: SimpleAverage(window) for window in windows}
    if len(averages) < 2 or not 0 <= fee < 1:
        raise ValueError(
            "a backtest needs two different windows, and a fee of at least 0 and less than 1"
        )
    pairs = {
        f"{fast}_{slow}": (fast, slow)
        for fast, slow in combinations(sorted(averages), 2)
    }

    def build_position_columns(window: WindowSpec) -> Mapping[str, Column]:
        columns = {"log_return": log("close") - lag(log("close")).over(window)}
        for pair, (fast, slow) in pairs.items():
            is_long = expr(
                f"nvl(SMA_{fast} - SMA_{slow} > {_CROSSOVER_TOLERANCE} * SMA_{slow}, false)"
            )
            columns |= {
                f"long_{pair}": is_long,
                f"was_long_{pair}": lag(is_long, 1, False).over(window),
            }
        return columns

    # Equity is a running product, so its logarithm is a running sum.
    def net_log_return(pair: str) -> Column:
        fee_expr = f"if(long_{pair} != was_long_{pair}, {math.log1p(-fee)}D, 0)"
        return expr(f"if(was_long_{pair}, log_return, 0) + {fee_expr}")

    def aggregate_metrics(pair: str) -> Column:
        log_equity = col(f"equity_{pair}")
        return struct(
            lit(pairs[pair][0]).alias("fast_window"),
            lit(pairs[pair][1]).alias("slow_window"),
            count_if(col(f"long_{pair}") != col(f"was_long_{pair}")).alias(
                "trade_count"
            ),
            count_if(f"long_{pair}").alias("long_bars"),
            exp(max_by(log_equity, "open_time")).alias("final_equity"),
            exp(
                F.min(log_equity - greatest(f"peak_{pair}", log_equity, lit(0.0)))
            ).alias("worst_ratio"),
        )

    series = (
        with_features(priced_series(candles), *averages.values())
        .windowed(build_position_columns, before=1)
        .running(
            {
                f"earlier_{pair}": RunningAggregate.sum(net_log_return(pair))
                for pair in pairs
            }
        )
        .with_columns(
            {
                f"equity_{pair}": col(f"earlier_{pair}") + net_log_return(pair)
                for pair in pairs
            }
        )
        .running(
            {
                f"peak_{pair}": RunningAggregate.max(col(f"equity_{pair}"))
                for pair in pairs
            }
        )
    )
    hold_equity = (max_by("close", "open_time") / min_by("close", "open_time")).alias(
        "hold_equity"
    )
    metrics_df = (
        series.to_frame()
        .groupBy("symbol")
        .agg(array(*map(aggregate_metrics, pairs)).alias("results"), hold_equity)
    )
    return metrics_df.select("symbol", inline("results"), "hold_equity")
