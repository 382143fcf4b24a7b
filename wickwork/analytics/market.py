"""Cross-sectional analytics over all symbols."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    max_by,
    row_number,
    unix_date,
    when,
)

from wickwork.analytics.signals import CROSSOVER_TOLERANCE
from wickwork.features import (
    Dmi,
    ExponentialAverage,
    Momentum,
    SimpleAverage,
    with_features,
)
from wickwork.folders import materialize
from wickwork.functions.times import utc_day
from wickwork.operators.numbering import number_rows
from wickwork.operators.series import candle_series
from wickwork.operators.versions import current_candles
from wickwork.schema import SYMBOL_DAY


def screen_by_momentum(candles: DataFrame) -> DataFrame:
    """Return each symbol's indicators at its latest close, ranked by momentum relative to the starting price."""
    momentum = Momentum(20)
    series = candle_series(candles, "high", "low", "close").windowed(
        lambda window: {"base": lag("close", momentum.rows_before).over(window)},
        before=momentum.rows_before,
    )
    features_df = with_features(
        series, SimpleAverage(200), ExponentialAverage(50), momentum, Dmi()
    ).to_frame()
    momentum_ratio = when(col("base") > 0, col(momentum.name) / col("base"))
    output_columns = (
        "open_time",
        "close",
        "SMA_200",
        "EMA_50",
        momentum.name,
        "ADX",
        "momentum_ratio",
    )
    latest_df = (
        features_df.filter(col("close").isNotNull())
        .withColumn("momentum_ratio", momentum_ratio)
        .groupBy("symbol")
        .agg(*(max_by(name, "open_time").alias(name) for name in output_columns))
    )
    ranked_df = number_rows(
        materialize(latest_df, "latest"),
        [],
        [desc("momentum_ratio"), "symbol"],
        "momentum_rank",
    )
    return ranked_df.withColumn(
        "momentum_rank", when(col("momentum_ratio").isNotNull(), col("momentum_rank"))
    )


def find_top_movers(candles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers by close-to-close return."""
    priced_df = current_candles(candles).filter(col("close") > 0)
    daily_closes_df = priced_df.groupBy(
        "symbol", utc_day("open_time").alias("day")
    ).agg(max_by("close", "open_time").alias("day_close"))
    prev_day_window = (
        Window.partitionBy("symbol").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    day_return = col("day_return")
    returns_df = (
        daily_closes_df.withColumn(
            "day_return",
            col("day_close") / F.max("day_close").over(prev_day_window) - 1,
        )
        .filter(day_return != 0)
        .withColumn("side", when(day_return > 0, "gainer").otherwise("loser"))
    )
    # Spark applies the top-N limit in each task before the shuffle, so no task receives a whole day's rows.
    rank = row_number().over(
        Window.partitionBy("day", "side").orderBy(F.abs(day_return).desc(), "symbol")
    )
    ranked_df = returns_df.select(
        "day", "side", rank.alias("place"), "symbol", "day_close", day_return
    )
    return ranked_df.filter(col("place") <= top_n)


def compute_market_breadth(
    candles: DataFrame, average_window: int = 50, momentum_window: int = 20
) -> DataFrame:
    """Count symbols above their SMA, rising and falling at each day's close, and compute the advance-decline line."""
    features = SimpleAverage(average_window, name="average"), Momentum(
        momentum_window, name="momentum"
    )
    features_df = with_features(candle_series(candles, "close"), *features).to_frame()
    end_of_day_df = (
        features_df.withColumn("day", utc_day("open_time"))
        .groupBy(*SYMBOL_DAY)
        .agg(
            *(
                max_by(name, "open_time").alias(name)
                for name in ("close", "average", "momentum")
            )
        )
    )
    daily_df = end_of_day_df.groupBy("day").agg(
        count("*").alias("symbol_count"),
        count("average").alias("with_average"),
        count_if(
            col("close") - col("average") > CROSSOVER_TOLERANCE * F.abs("average")
        ).alias("above_average"),
        count_if(col("momentum") > 0).alias("rising"),
        count_if(col("momentum") < 0).alias("falling"),
    )
    # An unpartitioned window is safe here: there is one row per calendar day regardless of the symbol count.
    return daily_df.withColumn(
        "breadth_line",
        F.sum(col("rising") - col("falling")).over(Window.orderBy("day")),
    )
