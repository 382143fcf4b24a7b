"""Compact a raw store: deduplicate candles, move rows to the correct day partition and merge in live candles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from wickwork.folders import materialize, scratch_scope
from wickwork.functions.times import utc_day
from wickwork.operators.lookup import lookup
from wickwork.operators.versions import keep_latest_version
from wickwork.schema import CANDLE_KEY, SYMBOL_DAY
from wickwork.sources.raw_store import RawStore, union_store_tables, version_order


def compact_store(store: RawStore) -> DataFrame:
    """Keep only the latest version of each candle, partitioned by its opening day. Live candles move to Parquet.

    A scan of the key columns finds the affected symbol-days, and only their partitions are read in full and
    rewritten. Returns the row counts before and after, and the moved and removed counts, for every symbol-day.

    This is the only job that requires pausing the stream, because it clears the live table.
    """
    store.use_days(local=False)
    store.recover()
    live_df = store.live.read()
    changes = materialize(
        _count_row_changes(
            union_store_tables(
                [*(table.read() for table in store.batch_tables), live_df]
            )
        ),
        "compaction",
    )
    with scratch_scope():
        affected_days = (
            changes.filter("changed")
            .select(*SYMBOL_DAY)
            .union(live_df.select(*SYMBOL_DAY))
            .distinct()
        )
        affected_days = materialize(affected_days, "touched-days")
        if not affected_days.isEmpty():
            _rewrite(store, affected_days)
    if set(store.live.read().inputFiles()) != set(live_df.inputFiles()):
        raise RuntimeError(
            f"a stream is writing to {store.root}; pause it and compact again"
        )
    store.live.clear(store.live.partitions_of(live_df))

    counts_after = (
        store.versions().groupBy(*SYMBOL_DAY).agg(count("*").alias("rows_after"))
    )
    report = changes.join(counts_after, SYMBOL_DAY, "left").fillna(0, ["rows_after"])
    return report.select(
        *SYMBOL_DAY,
        "rows_before",
        "rows_after",
        "moved_in",
        "moved_out",
        "removed",
        "changed",
    )


def _rewrite(store: RawStore, symbol_days: DataFrame) -> None:
    stored_df = lookup(
        store.rows_around(symbol_days), symbol_days, SYMBOL_DAY, "left_semi"
    )
    deduplicated_df = keep_latest_version(
        stored_df, CANDLE_KEY, *version_order(), "day"
    ).withColumn("day", utc_day("open_time"))
    # If a row is in the wrong partition and its correct day is unaffected, an unread row in that day supersedes it.
    current_df = lookup(deduplicated_df, symbol_days, SYMBOL_DAY, "left_semi")
    # Materialize so that the second table's write doesn't read files that the first write has replaced.
    store.replace(materialize(current_df, "current-candles"), symbol_days)


def _count_row_changes(stored_df: DataFrame) -> DataFrame:
    """Count the existing, moved-in, moved-out and removed rows for each symbol-day."""
    versions = stored_df.select(
        *CANDLE_KEY, "day", struct(*version_order()).alias("version")
    )
    source_target_counts = (
        keep_latest_version(versions, CANDLE_KEY, "version", "day")
        .groupBy(
            "symbol", col("day").alias("source"), utc_day("open_time").alias("target")
        )
        .count()
    )
    moved_count = when(col("source") != col("target"), col("count"))
    null_long = lit(None).cast("long")
    unpivoted = stack(
        lit(2),
        "source",
        "count",
        moved_count,
        null_long,
        "target",
        null_long,
        null_long,
        moved_count,
    )
    retained_counts = source_target_counts.select(
        "symbol", unpivoted.alias("day", "surviving", "moved_out", "moved_in")
    )
    counts_before = versions.groupBy(*SYMBOL_DAY).agg(count("*").alias("rows_before"))
    count_cols = ("rows_before", "surviving", "moved_in", "moved_out")
    day_counts = (
        counts_before.unionByName(retained_counts, allowMissingColumns=True)
        .groupBy(*SYMBOL_DAY)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .withColumn("removed", col("rows_before") - col("surviving"))
    )
    return day_counts.withColumn(
        "changed", greatest("moved_in", "moved_out", "removed") > 0
    )
