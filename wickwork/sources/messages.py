"""Live message decoding for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_subtract, unix_millis, upper, when
from pyspark.sql.types import BooleanType

from wickwork.functions.evaluation import evaluate_once
from wickwork.functions.json_text import (
    candle_fields,
    is_candle,
    parse_object,
    to_integer,
)
from wickwork.operators.versions import keep_latest_version
from wickwork.schema import CANDLE_FIELDS, CANDLE_KEY, STRING, make_schema

# Maps each candle field to its case-sensitive JSON key in the message's "k" object.
MESSAGE_KEYS = {
    "open_time": "t",
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
    "close_time": "T",
    "quote_volume": "q",
    "num_trades": "n",
    "taker_buy_base": "V",
    "taker_buy_quote": "Q",
    "ignore": "B",
}

# Spark can parse keys that differ only in case but can't select them, so a cast renames them by position.
_WIRE_SCHEMA = make_schema(
    E=STRING,
    k=make_schema(x=BooleanType(), **dict.fromkeys(MESSAGE_KEYS.values(), STRING)),
)
_NAMED_FIELDS_SCHEMA = make_schema(
    is_final=BooleanType(), **dict.fromkeys(MESSAGE_KEYS, STRING)
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into an uppercase ``symbol``, timestamps, the twelve candle fields and ``is_closed``.

    ``is_closed`` is null if the payload is not a well-formed candle message; ignore the candle fields in that case.
    """
    parsed = messages.withColumn(
        "parsed", evaluate_once(parse_object(col("payload"), _WIRE_SCHEMA))
    )
    typed = (
        parsed.withColumn("candle", col("parsed.k").cast(_NAMED_FIELDS_SCHEMA))
        .withColumn(
            "texts",
            expr(f"array({', '.join(f'candle.{name}' for name in CANDLE_FIELDS)})"),
        )
        .withColumns(candle_fields("texts"))
    )
    received_time = unix_millis("received_at")
    return typed.select(
        "msg_seq",
        upper("symbol").alias("symbol"),
        "payload",
        to_integer(col("parsed.E")).alias("sent_time"),
        received_time.alias("received_time"),
        try_subtract(received_time, col("close_time")).alias("delay_ms"),
        *CANDLE_FIELDS,
        evaluate_once(
            when(is_candle("texts", allow_nulls=False), col("candle.is_final"))
        ).alias("is_closed"),
    )


def get_closed_candle_versions(messages: DataFrame) -> DataFrame:
    """Return all delivered versions of each closed candle."""
    return decode_messages(messages).filter("is_closed")


def get_latest_live_candles(messages: DataFrame) -> DataFrame:
    """Return the latest version of each closed candle by ``msg_seq``."""
    return keep_latest_version(
        get_closed_candle_versions(messages).select(
            "symbol", *CANDLE_FIELDS, "msg_seq"
        ),
        CANDLE_KEY,
        "msg_seq",
    )
