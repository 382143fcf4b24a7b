"""Backfill a raw store while the live stream writes to it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wickwork.jobs.backfill import backfill_feeds
from wickwork.operators.lookup import lookup
from wickwork.schema import CANDLE_FIELDS, SYMBOL_DAY
from wickwork.sources.history import PageSource
from wickwork.sources.raw_store import is_live
from wickwork.streaming.candles import LiveIngest


def run_concurrent_ingestion(
    feeds: DataFrame,
    source: PageSource,
    messages: DataFrame,
    raw_root: str,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Drain the stream and run the backfill concurrently. Return the store's candles with an ``origin`` column.

    The two write to different tables of the store, so neither blocks the other or overwrites its rows. If one fails,
    the other still finishes, and calling this again resumes the failed one.
    """
    query = LiveIngest(feeds.sparkSession, raw_root).start(messages, every=None)
    try:
        backfill = backfill_feeds(feeds, raw_root, source, listing)
    finally:
        query.awaitTermination()
    saved_days = backfill.saved_days.withColumn("saved", lit(True))
    candles = lookup(backfill.store.read(measured=True), saved_days, SYMBOL_DAY, "left")
    origin = when(is_live(), "live").when(col("saved"), "backfill").otherwise("stored")
    return candles.select(*SYMBOL_DAY, *CANDLE_FIELDS, origin.alias("origin"))
