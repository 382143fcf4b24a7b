"""Resample candles to longer intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, try_sum, when

from wickwork.functions.times import floor_to
from wickwork.validation import require_positive_int


def resample(candles: DataFrame, width_ms: int) -> DataFrame:
    """Aggregate to one candle per symbol and ``width_ms`` bucket. The input must be unique by symbol and time.

    Nulls are ignored. ``source_bars`` counts the original candles, even if the input was already resampled.
    """
    require_positive_int("width_ms", width_ms)

    def time_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col("open_time"))

    def sum_column(name: str) -> Column:
        return try_sum(name).alias(name)

    source_bars = (
        F.sum("source_bars") if "source_bars" in candles.columns else count("*")
    )
    buckets = candles.withColumn("bucket", floor_to("open_time", width_ms)).groupBy(
        "symbol", "bucket"
    )
    return buckets.agg(
        min_by("open", time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_if_not_null("close")).alias("close"),
        sum_column("volume"),
        (col("bucket") + (width_ms - 1)).alias("close_time"),
        sum_column("quote_volume"),
        sum_column("num_trades"),
        sum_column("taker_buy_base"),
        sum_column("taker_buy_quote"),
        source_bars.alias("source_bars"),
    ).withColumnRenamed("bucket", "open_time")
