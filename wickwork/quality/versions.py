"""Audits of candle versions: revisions within the store, and reconciliation of the store against the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    when,
)

from wickwork.folders import materialize
from wickwork.functions.times import utc_day
from wickwork.operators.lookup import lookup
from wickwork.operators.versions import current_candles
from wickwork.schema import CANDLE_FIELDS, CANDLE_KEY
from wickwork.sources.messages import get_latest_live_candles


def find_revised_candles(candles: DataFrame) -> DataFrame:
    """Return candles stored more than once, with the fields that differ between their first and last versions."""
    # Duplicates are rare, so a key-only pass filters out most rows before the wide aggregations.
    duplicate_keys = materialize(
        candles.groupBy(*CANDLE_KEY).count().filter("count > 1").drop("count"),
        "repeated",
    )
    duplicates = lookup(candles, duplicate_keys, CANDLE_KEY, "left_semi")
    write_counts = duplicates.groupBy("symbol", *CANDLE_FIELDS, "write_seq").count()
    variants = write_counts.groupBy("symbol", *CANDLE_FIELDS).agg(
        F.sum("count").alias("rows"),
        count("*").alias("writes"),
        F.min("write_seq").alias("first_write"),
        F.max("write_seq").alias("last_write"),
    )
    audit_df = variants.groupBy(*CANDLE_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum("writes").alias("writes"),
        count("*").alias("variants"),
        min_by(struct(*CANDLE_FIELDS), "first_write").alias("first"),
        max_by(struct(*CANDLE_FIELDS), "last_write").alias("last"),
    )
    first, last = col("first"), col("last")
    changed = (
        when(~first[name].eqNullSafe(last[name]), name) for name in CANDLE_FIELDS
    )
    return audit_df.withColumns(
        {
            "first_close": first["close"],
            "last_close": last["close"],
            "changed_fields": concat_ws(",", *changed),
        }
    ).drop("first", "last")


def reconcile_live_candles(messages: DataFrame, candles: DataFrame) -> DataFrame:
    """Compare live and stored candles per symbol and day, over the time range covered by the live feed."""

    def pack_fields(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*CANDLE_KEY, struct(*CANDLE_FIELDS).alias(alias))

    live_df = materialize(get_latest_live_candles(messages), "live-candles")
    time_ranges = live_df.groupBy("symbol").agg(
        F.min("open_time").alias("first"), F.max("open_time").alias("last")
    )
    in_range = lookup(candles, time_ranges, ["symbol"]).filter(
        col("open_time").between(col("first"), col("last"))
    )
    joined = pack_fields(live_df, "live").join(
        pack_fields(current_candles(in_range), "stored"), CANDLE_KEY, "full"
    )
    live, stored = col("live"), col("stored")
    return joined.groupBy("symbol", utc_day("open_time").alias("day")).agg(
        count_if(live == stored).alias("matching"),
        count_if(live != stored).alias("differing"),
        count_if(stored.isNull()).alias("live_only"),
        count_if(live.isNull()).alias("stored_only"),
        F.max(F.abs(live["close"] - stored["close"])).alias("max_close_diff"),
    )
