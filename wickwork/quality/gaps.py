"""Gap detection, gap filling and market-wide outage detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from wickwork.functions.times import HOUR_MS, floor_to, utc_day
from wickwork.operators.lookup import lookup
from wickwork.operators.series import Series, candle_series
from wickwork.schema import CANDLE_KEY
from wickwork.sources.feeds import get_feed_steps

_PRICE_COLUMNS = ("open", "high", "low", "close")


def find_missing_ranges(feeds: DataFrame, candles: DataFrame) -> DataFrame:
    """Find gaps between consecutive stored bars of each runnable feed. ``gap_end`` is exclusive."""
    series = Series.of(
        candles.select(*CANDLE_KEY, lit(0).alias("version")), version="version"
    )
    lagged = series.windowed(
        lambda window: {"previous": lag("open_time").over(window)}, before=1
    )
    step = col("step_ms")
    gaps = lookup(lagged.to_frame(), get_feed_steps(feeds), ["symbol"]).withColumns(
        {
            "gap_start": floor_to("previous", step) + step,
            "gap_end": floor_to("open_time", step),
        }
    )
    return gaps.filter("gap_start < gap_end").selectExpr(
        "symbol",
        "gap_start",
        "gap_end",
        "(gap_end - gap_start) div step_ms AS missing_bars",
    )


def fill_gaps(feeds: DataFrame, candles: DataFrame) -> DataFrame:
    """Return each runnable feed's candles on its time grid, forward-filling intraday gaps with the previous close."""
    step = col("step_ms")
    open_time = col("open_time")
    is_valid = col("close").isNotNull() & (open_time % step == 0)
    series = candle_series(
        lookup(candles, get_feed_steps(feeds), ["symbol"]),
        *_PRICE_COLUMNS,
        "volume",
        "step_ms",
        where=is_valid,
    )
    bars = series.windowed(
        lambda window: {"next": lead(open_time).over(window)}, after=1
    ).to_frame()

    fill_end = when(
        utc_day("next") == utc_day(open_time), col("next") - step
    ).otherwise(open_time)
    time_grid = bars.withColumn("slot", explode(sequence(open_time, fill_end, step)))
    is_filled = col("slot") > open_time
    return time_grid.select(
        "symbol",
        col("slot").alias("open_time"),
        *(
            when(is_filled, col("close")).otherwise(col(name)).alias(name)
            for name in _PRICE_COLUMNS
        ),
        when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
        is_filled.alias("is_filled"),
    )


def find_outage_hours(
    feeds: DataFrame, candles: DataFrame, min_active: int = 3, min_missing_pct: int = 80
) -> DataFrame:
    """Find hours in which nearly all active symbols have no data, labelled with the outage's start hour.

    Only symbols with a bar interval of at most one hour are counted, each active from its first bar to its last.
    Symbols are aggregated to hourly counts first, so the unpartitioned windows process at most one row per hour.
    """
    hour = col("hour")
    eligible_feeds = get_feed_steps(feeds).filter(col("step_ms") <= HOUR_MS)
    symbol_hours = candles.select(
        "symbol", floor_to("open_time", HOUR_MS).alias("hour")
    ).distinct()
    symbol_hours = symbol_hours.join(eligible_feeds, "symbol", "left_semi")
    symbol_window = Window.partitionBy("symbol")
    hourly_counts = (
        symbol_hours.withColumns(
            {
                "first": hour == F.min(hour).over(symbol_window),
                "last": hour == F.max(hour).over(symbol_window),
            }
        )
        .groupBy(hour)
        .agg(
            count("*").alias("heard"),
            count_if("first").alias("started"),
            count_if("last").alias("ended"),
        )
    )

    hour_window = Window.orderBy(hour)
    ongoing_count = F.sum(col("started") - col("ended")).over(hour_window)
    spans = hourly_counts.withColumns(
        {"going_on": ongoing_count, "next": lead(hour).over(hour_window)}
    )
    last_hour = when(col("going_on") >= min_active, col("next") - HOUR_MS).otherwise(
        hour
    )
    hours = spans.withColumn(
        "hour_start", explode(sequence(hour, last_hour, lit(HOUR_MS)))
    )
    has_rows = (col("hour_start") == hour).cast("long")
    active_count = col("going_on") + has_rows * col("ended")
    missing_count = active_count - has_rows * col("heard")
    outages = hours.filter(
        (active_count >= min_active)
        & (100 * missing_count >= min_missing_pct * active_count)
    ).select(
        "hour_start",
        active_count.alias("active_symbols"),
        missing_count.alias("silent_symbols"),
    )

    hour_window = Window.orderBy("hour_start")
    hour_start = col("hour_start")
    is_outage_start = (
        ~lag(hour_start).over(hour_window).eqNullSafe(hour_start - HOUR_MS)
    )
    return outages.withColumn(
        "outage_start", F.max(when(is_outage_start, hour_start)).over(hour_window)
    )
