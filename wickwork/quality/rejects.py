"""Rejected records from historical and live ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_json, upper, when

from wickwork.functions.json_text import has_object, is_object
from wickwork.sources.messages import decode_messages
from wickwork.sources.pages import HTTP_OK, page_rows
from wickwork.sources.report_table import save_report

# Sentinel row_index used when an entire page or message is rejected.
WHOLE_PAYLOAD_INDEX = -1


def get_rejected_pages(attempts: DataFrame) -> DataFrame:
    """Return unreadable pages with their response bodies, and invalid rows of readable pages with their raw values."""
    reason = when(col("is_readable"), "bad_row").when(
        col("http_status") == HTTP_OK, "bad_body"
    )
    rejects = page_rows(attempts).filter(
        "NOT is_readable OR (row_index IS NOT NULL AND NOT is_good)"
    )
    return rejects.select(
        lit("page").alias("origin"),
        col("fetch_id").alias("source_id"),
        coalesce("row_index", lit(WHOLE_PAYLOAD_INDEX)).alias("row_index"),
        upper("symbol").alias("symbol"),
        reason.otherwise("http_error").alias("reason"),
        coalesce("body", to_json("texts")).alias("original_text"),
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the deduplicated messages whose payloads can't be decoded as candles."""
    payload = col("payload")
    reason = when(has_object(payload, "k"), "bad_candle").when(
        is_object(payload), "no_candle"
    )
    rejects = (
        decode_messages(messages)
        .filter("is_closed IS NULL")
        .select("msg_seq", "symbol", payload)
        .distinct()
    )
    return rejects.select(
        lit("message").alias("origin"),
        col("msg_seq").alias("source_id"),
        lit(WHOLE_PAYLOAD_INDEX).alias("row_index"),
        "symbol",
        reason.otherwise("not_object").alias("reason"),
        payload.alias("original_text"),
    )


def quarantine_rejects(
    attempts: DataFrame, messages: DataFrame, root: str
) -> DataFrame:
    """Overwrite the quarantine table with the rejected records from both ingestion paths, and return it."""
    return save_report(
        get_rejected_pages(attempts).unionByName(get_rejected_messages(messages)), root
    )
