"""Find the days that are pending a fetch or feature computation.

Directories of day files are checked using the file sizes in their listing. Day tables store multiple symbols per
file, so they are checked using a candle inventory instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lit,
    row_number,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from wickwork.functions.times import DAY_MS, day_label, day_start
from wickwork.operators.numbering import number_rows
from wickwork.quality.completeness import bars_by_day, is_incomplete
from wickwork.schema import SYMBOL_DAY
from wickwork.sources.catalog import day_file_path, day_files
from wickwork.sources.feeds import build_feed_calendar, get_feeds_with_valid_windows


def list_expected_days(feeds: DataFrame) -> DataFrame:
    """List every calendar day of the runnable feeds, with its raw file path and its first and last millisecond."""
    path = concat(lit("raw/"), day_file_path("symbol", "day", "file_type"))
    start = day_start("day")
    return build_feed_calendar(feeds).withColumns(
        {"file_path": path, "start_time": start, "end_time": start + (DAY_MS - 1)}
    )


def find_days_to_fetch(feeds: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the expected days whose raw file is missing or smaller than the feed's minimum size."""
    files = day_files(listing, "raw", file_type=None).select("file_path", "size_bytes")
    size = col("size_bytes")
    reason = when(size.isNull(), "missing").when(size < col("min_bytes"), "undersized")
    return (
        list_expected_days(feeds)
        .join(files, "file_path", "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )


def find_incomplete_days(calendar: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the feed calendar days that have no candles, or too few, in the store's inventory."""
    joined = calendar.join(inventory, SYMBOL_DAY, "left")
    candle_count = col("candles")
    return joined.filter(
        candle_count.isNull() | is_incomplete(candle_count, col("bars_per_day"))
    )


def find_missing_or_stale_days(listing: DataFrame) -> DataFrame:
    """Return the raw days whose feature file is missing or stale (less than half the size of the raw file)."""
    raw = day_files(listing, "raw").select(
        *SYMBOL_DAY, col("size_bytes").alias("raw_bytes")
    )
    features = day_files(listing, "features").select(
        *SYMBOL_DAY, col("size_bytes").alias("feature_bytes")
    )
    size = col("feature_bytes")
    reason = when(size.isNull(), "missing").when(
        size < col("raw_bytes") - size, "stale"
    )
    return (
        raw.join(features, SYMBOL_DAY, "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )


def find_days_to_recompute(
    raw_inventory: DataFrame, computed: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the symbol-days that have not been fully ``computed`` from the store's current candles.

    The ``inputs`` column fingerprints a day's candles together with its lookback, so correcting one day also
    invalidates the days that use it for warm-up.
    """
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, 0)
    )
    expected = raw_inventory.withColumn(
        "inputs", F.sum("fingerprint").over(lookback_window)
    )
    return expected.join(
        computed, [*SYMBOL_DAY, "candles", "inputs"], "left_anti"
    ).select(*SYMBOL_DAY)


def number_pending_days(pending: DataFrame) -> DataFrame:
    """Number pending days in file name order."""
    pending_files = pending.withColumn(
        "file_name", concat(day_label("symbol", "day"), lit(".parquet"))
    )
    return number_rows(pending_files, [], ["file_name"], "work_order")


def summarize_backlog(feeds: DataFrame, listing: DataFrame) -> DataFrame:
    """Summarize pending days by symbol, stage and reason: their count, date range and longest consecutive run."""
    stages = {
        "fetch": find_days_to_fetch(feeds, listing),
        "features": find_missing_or_stale_days(listing),
    }
    to_fetch, to_compute = (
        days.select(*SYMBOL_DAY, lit(name).alias("stage"), "reason")
        for name, days in stages.items()
    )
    group_cols = ["symbol", "stage", "reason"]
    # Gaps and islands: the day minus its row number is constant within a run of consecutive days.
    run_id = unix_date("day") - row_number().over(
        Window.partitionBy(*group_cols).orderBy("day")
    )
    runs = (
        to_fetch.unionByName(to_compute)
        .withColumn("run", run_id)
        .groupBy(*group_cols, "run")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    return runs.groupBy(*group_cols).agg(
        F.sum("days").alias("pending_days"),
        F.min("first").alias("oldest_day"),
        F.max("last").alias("newest_day"),
        F.max("days").alias("longest_run"),
    )


def find_outdated_features(listing: DataFrame) -> DataFrame:
    """Return the feature files that are orphaned, or older than the raw file for the same or the previous day."""

    def get_modified_times(
        root: str, output_col: str, offset_days: int = 0
    ) -> DataFrame:
        day = date_add("day", offset_days).alias("day")
        return day_files(listing, root).select(
            "symbol", day, unix_micros("modified_at").alias(output_col)
        )

    joined = (
        get_modified_times("features", "computed")
        .join(get_modified_times("raw", "raw"), SYMBOL_DAY, "left")
        .join(get_modified_times("raw", "lookback", offset_days=1), SYMBOL_DAY, "left")
    )
    feature_mtime = col("computed")
    raw_mtime = col("raw")
    lookback_mtime = col("lookback")
    reason = when(raw_mtime.isNull(), "orphan").when(
        raw_mtime > feature_mtime, "raw_changed"
    )
    reason = reason.when(lookback_mtime > feature_mtime, "lookback_changed")
    lag_us = when(
        raw_mtime.isNotNull(), greatest(raw_mtime, lookback_mtime) - feature_mtime
    )
    return joined.select(
        *SYMBOL_DAY, reason.alias("reason"), lag_us.alias("behind_us")
    ).filter("reason IS NOT NULL")


def build_lookback_report(feeds: DataFrame, candles: DataFrame) -> DataFrame:
    """Report each stored day's lookback coverage, and whether it has enough rows to warm up the longest window."""
    settings = get_feeds_with_valid_windows(feeds).select(
        "symbol", "longest_window", "lookback_days"
    )
    days = (
        bars_by_day(candles)
        .join(settings, "symbol")
        .withColumns(
            {
                "day_rows": col("distinct_bars"),
                "lookback_start": date_sub("day", "lookback_days"),
            }
        )
    )
    # The lookback varies by feed, but window frame bounds must be constant. Instead, evaluate the symbol's running
    # totals at each day and at the start of its lookback, and take the difference.
    boundaries = days.withColumn("sign", explode(array(lit(1), lit(-1))))
    is_current_day = col("sign") == 1
    boundary_day = unix_date(
        when(is_current_day, col("day")).otherwise(col("lookback_start"))
    )
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy(boundary_day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running_totals = boundaries.withColumns(
        {
            "rows_before": zeroifnull(
                F.sum(when(is_current_day, col("day_rows"))).over(preceding_window)
            ),
            "days_before": count_if(is_current_day).over(preceding_window),
        }
    )
    report = running_totals.groupBy(
        *SYMBOL_DAY, "longest_window", "lookback_days", "lookback_start", "day_rows"
    ).agg(
        F.sum(col("sign") * col("rows_before")).alias("lookback_rows"),
        F.sum(col("sign") * col("days_before")).alias("days_found"),
    )
    return report.withColumn("is_warm", col("lookback_rows") >= col("longest_window"))
