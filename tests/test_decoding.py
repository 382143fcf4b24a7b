"""Fuzz the JSON decoders against Python's JSON parser using randomly corrupted synthetic payloads."""

import random

from tests.compare import assert_same_rows, collect_rows
from tests.expected.data import fields_of, parse_message
from tests.helpers import frame
from tests.odd_tables import START, make_candle, to_utc_datetime, payload
from wickwork.quality.rejects import get_rejected_messages, get_rejected_pages
from wickwork.schema import CANDLE_FIELDS, HISTORY_PAGES_SCHEMA, LIVE_MESSAGES_SCHEMA
from wickwork.sources.messages import decode_messages

JSON_FRAGMENTS = [
    *"[]{}\",:.-+eE0 \n\t\\/'",
    "",
    "null",
    "true",
    "[]",
    "{}",
    '""',
    "1e5",
    "NaN",
    "é",
    "\\u0031",
    "9" * 19,
]


def generate_corrupted_texts(text, count):
    rng = random.Random(1)
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice(
                [0, len(corrupted), *(rng.randrange(len(corrupted)) for _ in range(8))]
            )
            corrupted = (
                corrupted[:pos]
                + rng.choice(JSON_FRAGMENTS)
                + corrupted[pos + rng.choice([0, 0, 1, 1, 3, 5, 6]) :]
            )
        yield corrupted


def make_messages_df(spark, payloads):
    rows = (
        {
            "msg_seq": i,
            "symbol": "a",
            "received_at": to_utc_datetime(0),
            "payload": text,
        }
        for i, text in enumerate(payloads)
    )
    return frame(spark, rows, LIVE_MESSAGES_SCHEMA)


def make_pages_df(spark, bodies):
    rows = (
        {"fetch_id": i, "symbol": "A", "http_status": 200, "body": body}
        for i, body in enumerate(bodies)
    )
    return frame(spark, rows, HISTORY_PAGES_SCHEMA)


def test_decoding_corrupted_messages_matches_reference_parser(spark):
    payloads = list(generate_corrupted_texts(payload(make_candle(START)), 6000))
    messages_df = make_messages_df(spark, payloads)
    parsed = [parse_message("A", text) for text in payloads]
    decoded_df = decode_messages(messages_df).filter("is_closed IS NOT NULL")
    assert_same_rows(
        collect_rows(
            decoded_df.select("msg_seq", "is_closed", "sent_time", *CANDLE_FIELDS)
        ),
        [
            (i, is_closed, sent_time, *fields_of(candle))
            for i, (_, is_closed, candle, sent_time) in enumerate(parsed)
            if candle
        ],
        tolerance=0,
    )
    assert_same_rows(
        collect_rows(
            get_rejected_messages(messages_df).select(
                "source_id", "reason", "original_text"
            )
        ),
        [(i, reason, payloads[i]) for i, (reason, *_) in enumerate(parsed) if reason],
    )


def test_rejected_pages_preserve_original_text(spark):
    rejected_df = get_rejected_pages(
        make_pages_df(spark, ["<html>", '[[1, "n/a"]]'])
    ).orderBy("source_id")
    assert [row.original_text for row in rejected_df.collect()] == [
        "<html>",
        '["1","n/a"]',
    ]
