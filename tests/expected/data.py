"""In-memory copies of the five input tables, plus helpers shared by the reference queries."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

HOUR, DAY = 3_600_000, 86_400_000
TODAY = date(2026, 1, 2)
YESTERDAY = TODAY - timedelta(1)

FIELDS = (
    "open_time open high low close volume close_time quote_volume num_trades taker_buy_base taker_buy_quote ignore"
).split()
INTEGER_FIELDS = {"open_time", "close_time", "num_trades", "ignore"}
MESSAGE_KEYS = "tohlcvTqnVQB"


def day_of(time):
    return date(1970, 1, 1) + timedelta(time // DAY)


def day_start_ms(day):
    return (day - date(1970, 1, 1)).days * DAY


def to_epoch_micros(timestamp):
    return (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def symbol_day(row):
    return row.symbol, day_of(row.open_time)


def fields_of(row):
    return tuple(getattr(row, name) for name in FIELDS)


def drop_nulls(values):
    return [value for value in values if value is not None]


def safe_divide(numerator, denominator):
    return numerator / denominator if numerator is not None and denominator else None


def list_feed_days(feed):
    return [
        feed.start_day + timedelta(offset)
        for offset in range((feed.end_day - feed.start_day).days + 1)
    ]


def parse_json(text):
    """Parse JSON, keeping numbers as strings. Return None if the input is not valid JSON."""

    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None


def parse_number(text, integer):
    if not isinstance(text, str):
        return None
    if integer:
        return (
            int(text)
            if re.fullmatch(r"-?(0|[1-9][0-9]*)", text)
            and -(2**63) <= int(text) < 2**63
            else None
        )
    is_number = re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?", text)
    return float(text) if is_number and math.isfinite(float(text)) else None


def parse_candle(symbol, values):
    """Parse twelve JSON values into a candle. Return None if the row is malformed."""
    if len(values) != len(FIELDS) or values[0] is None:
        return None
    parsed_values = [
        parse_number(value, name in INTEGER_FIELDS)
        for name, value in zip(FIELDS, values)
    ]
    if any(
        value is not None and parsed is None
        for value, parsed in zip(values, parsed_values)
    ):
        return None
    return SimpleNamespace(symbol=symbol, **dict(zip(FIELDS, parsed_values)))


def parse_page_candles(symbol, status, body):
    """Parse a page into candles, with None for each malformed row. Return None for a failed request or invalid body."""
    rows = parse_json(body) if status == 200 else None
    if isinstance(rows, list) and all(isinstance(row, list) for row in rows):
        return [parse_candle(symbol, row) for row in rows]
    return None


def parse_message(symbol, payload):
    """Parse a live message into a tuple of (rejection reason, closed flag, candle, sent time)."""
    body = parse_json(payload)
    if not isinstance(body, dict):
        return "not_object", None, None, None
    if not isinstance(body.get("k"), dict):
        return "no_candle", None, None, None
    values = [body["k"].get(key) for key in MESSAGE_KEYS]
    candle = None if None in values else parse_candle(symbol, values)
    if candle is None or not isinstance(body["k"].get("x"), bool):
        return "bad_candle", None, None, None
    return None, body["k"]["x"], candle, parse_number(body.get("E"), integer=True)


def group_by_symbol(candles):
    return group_by_key(
        sorted(candles, key=lambda row: row.open_time), lambda row: row.symbol
    )


class ReferenceData:
    def __init__(self, folder):
        self.folder = str(folder)

    def _table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def feeds(self):
        feeds = self._table("feeds")
        for feed in feeds:
            feed.symbol = feed.symbol.upper()
            feed.file_type = "parquet" if feed.file_type is None else feed.file_type
            match = re.fullmatch(r"([0-9]{1,6})([smhdSMHD])", feed.bar_interval or "")
            unit_ms = (
                match
                and {"s": 1000, "m": 60_000, "h": HOUR, "d": DAY}[match[2].lower()]
            )
            feed.step = (match and int(match[1]) * unit_ms) or None
            window_lists = feed.ma_windows, feed.momentum_windows
            feed.usable = all(
                windows and all(n and n > 0 for n in windows)
                for windows in window_lists
            )
            feed.longest = (
                max(*feed.ma_windows, *feed.momentum_windows, 26)
                if feed.usable
                else None
            )
        return feeds

    @cached_property
    def runnable(self):
        return {
            feed.symbol: feed
            for feed in self.feeds
            if feed.step and feed.file_type in ("parquet", "csv")
        }

    @cached_property
    def candles(self):
        return sorted(self._table("candles"), key=lambda row: row.write_seq)

    @cached_property
    def current(self):
        return {(row.symbol, row.open_time): row for row in self.candles}

    @cached_property
    def series(self):
        return group_by_symbol(self.current.values())

    @cached_property
    def priced(self):
        return self.series_where(lambda row: row.close is not None and row.close > 0)

    def series_where(self, predicate):
        return group_by_symbol(filter(predicate, self.current.values()))

    @cached_property
    def stored_days(self):
        return group_by_key(self.candles, symbol_day)

    @cached_property
    def pages(self):
        pages = sorted(self._table("history_pages"), key=lambda page: page.fetch_id)
        for page in pages:
            page.rows = parse_page_candles(page.symbol, page.http_status, page.body)
        return pages

    @cached_property
    def answers(self):
        return {
            (page.symbol, page.start_time): page.rows
            for page in self.pages
            if page.rows is not None
        }

    @cached_property
    def messages(self):
        messages = sorted(
            {row.msg_seq: row for row in self._table("live_messages")}.items()
        )
        for _, row in messages:
            row.symbol, row.time = (
                row.symbol.upper(),
                to_epoch_micros(row.received_at) // 1000,
            )
            row.reason, row.closed, row.candle, row.sent_time = parse_message(
                row.symbol, row.payload
            )
        return [row for _, row in messages]

    @cached_property
    def live(self):
        return {
            (row.symbol, row.candle.open_time): row.candle
            for row in self.messages
            if row.closed
        }

    @cached_property
    def files(self):
        files = self._table("stored_files")
        for file in files:
            pattern = r"(raw|features)/([0-9]{4})/([A-Z0-9]+)_\2([0-9]{2})([0-9]{2})\.(parquet|csv)"
            match = re.fullmatch(pattern, file.file_path)
            try:
                file.parts = match and (
                    match[1],
                    match[3],
                    date(int(match[2]), int(match[4]), int(match[5])),
                    match[6],
                )
            except ValueError:
                file.parts = None
        return files

    @cached_property
    def day_files(self):
        return {file.parts: file for file in self.files if file.parts}

    def parquet_days(self, root):
        files = self.day_files.items()
        return {
            (symbol, day): file
            for (file_root, symbol, day, file_type), file in files
            if (file_root, file_type) == (root, "parquet")
        }
