"""Feed configuration for the tracked symbols: defaults, validation and derived values."""

import zoneinfo
from collections.abc import Sequence
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    expr,
    floor,
    forall,
    greatest,
    lit,
    lower,
    size,
    upper,
    when,
)

from wickwork.features.standard import (
    LONGEST_FIXED_WINDOW,
    MA_WINDOWS,
    MINUTE_BARS_PER_DAY,
    MOMENTUM_WINDOWS,
)
from wickwork.functions.times import (
    bars_per_day,
    explode_date_range,
    interval_ms,
    local_day_start,
)
from wickwork.schema import FEEDS_SCHEMA, FILE_TYPES

DEFAULT_FILE_TYPE = "parquet"
DEFAULT_ZONE = "UTC"
DEFAULT_MIN_BYTES = 50 * 1024


def make_feeds(
    spark: SparkSession,
    symbols: Sequence[str],
    interval: str,
    start: date,
    end: date,
    file_type: str = DEFAULT_FILE_TYPE,
    timezone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Create a feeds DataFrame with the same settings for every symbol."""
    settings = {
        "bar_interval": interval,
        "file_type": file_type,
        "tz": timezone,
        "start_day": start,
        "end_day": end,
        "ma_windows": list(MA_WINDOWS),
        "momentum_windows": list(MOMENTUM_WINDOWS),
    }
    unique_symbols = pa.array(
        sorted({symbol.upper() for symbol in symbols}), pa.string()
    )
    return spark.createDataFrame(pa.table({"symbol": unique_symbols})).withColumns(
        {
            field.name: lit(settings.get(field.name)).cast(field.dataType)
            for field in FEEDS_SCHEMA
            if field.name != "symbol"
        }
    )


def validate_feeds(feeds: DataFrame) -> DataFrame:
    """Fill in defaults for every feed, and add validation flags, the bar duration and the lookback."""

    def is_valid(windows_col: str) -> Column:
        return (size(windows_col) > 0) & forall(
            windows_col, lambda window_size: window_size > 0
        )

    windows_ok = coalesce(
        is_valid("ma_windows") & is_valid("momentum_windows"), lit(False)
    )
    max_window = greatest(
        array_max("ma_windows"),
        array_max("momentum_windows"),
        lit(LONGEST_FIXED_WINDOW),
    )
    return feeds.withColumns(
        {
            "symbol": upper("symbol"),
            "bar_interval": lower("bar_interval"),
            "file_type": coalesce("file_type", lit(DEFAULT_FILE_TYPE)),
            "tz": coalesce("tz", lit(DEFAULT_ZONE)),
            "min_bytes": coalesce("min_bytes", lit(DEFAULT_MIN_BYTES)),
            "step_ms": interval_ms("bar_interval"),
            "windows_ok": windows_ok,
            "longest_window": when(windows_ok, max_window),
        }
    ).withColumns(
        {
            "interval_ok": col("step_ms").isNotNull(),
            "file_type_ok": col("file_type").isin(*FILE_TYPES),
            "bars_per_day": bars_per_day("step_ms"),
            "lookback_days": (
                floor(col("longest_window") / MINUTE_BARS_PER_DAY) + 1
            ).cast("int"),
        }
    )


def get_runnable_feeds(feeds: DataFrame) -> DataFrame:
    """Return the feeds with a valid interval and file type."""
    return validate_feeds(feeds).filter("interval_ok AND file_type_ok")


def get_rejected_feeds(feeds: DataFrame, local_days: bool = False) -> DataFrame:
    """Return the feeds that can't run, with the reason. The time zone is validated only if ``local_days`` is set."""
    reason = when(~col("interval_ok"), "bad_interval").when(
        ~col("file_type_ok"), "bad_file_type"
    )
    if local_days:
        reason = reason.when(~has_valid_timezone(), "bad_zone")
    validated_df = validate_feeds(feeds).select(
        "symbol", reason.alias("reason"), "bar_interval", "file_type", "tz"
    )
    return validated_df.filter("reason IS NOT NULL")


def has_valid_timezone() -> Column:
    """Check ``tz`` against both Spark and the IANA database, since Spark also accepts offsets and abbreviations."""
    return (
        expr(f"tz IN ({_timezone_names_sql()})")
        & local_day_start("start_day", "tz").isNotNull()
    )


@cache
def _timezone_names_sql() -> str:
    return ",".join(
        f"'{name}'" for name in sorted(zoneinfo.available_timezones() | {"UTC"})
    )


def get_feed_steps(feeds: DataFrame) -> DataFrame:
    """Return the bar duration of each runnable feed, in milliseconds."""
    return get_runnable_feeds(feeds).select("symbol", "step_ms")


def build_feed_calendar(feeds: DataFrame) -> DataFrame:
    """Return one row per runnable feed and day in its date range, with the feed's settings."""
    return get_runnable_feeds(feeds).withColumn(
        "day", explode_date_range("start_day", "end_day")
    )


def get_feeds_with_valid_windows(feeds: DataFrame) -> DataFrame:
    """Return the feeds with valid windows, with each window list deduplicated."""
    distinct_windows = {
        name: array_distinct(name) for name in ("ma_windows", "momentum_windows")
    }
    return validate_feeds(feeds).filter("windows_ok").withColumns(distinct_windows)


def get_feeds_with_invalid_windows(feeds: DataFrame) -> DataFrame:
    """Return the feeds excluded by ``get_feeds_with_valid_windows``."""
    return (
        validate_feeds(feeds)
        .filter("NOT windows_ok")
        .select("symbol", "ma_windows", "momentum_windows")
    )
