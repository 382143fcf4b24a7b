"""Builders for small versions of the five tables, covering edge cases and data quality issues. All symbols, prices
and payloads are synthetic, and the malformed ones are intentional."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.expected.data import (
    DAY,
    FIELDS,
    HOUR,
    INTEGER_FIELDS,
    MESSAGE_KEYS,
    TODAY,
    day_of,
    day_start_ms,
)
from wickwork import schema

MINUTE = 60_000
START = day_start_ms(date(2025, 12, 29))
EDGE_CASE_SYMBOLS = (' a,"b" ', "line\nbreak", "", "#0042", "ÉTÉ/€")

SCHEMAS = {
    "feeds": schema.FEEDS_SCHEMA,
    "candles": schema.CANDLES_SCHEMA,
    "history_pages": schema.HISTORY_PAGES_SCHEMA,
    "live_messages": schema.LIVE_MESSAGES_SCHEMA,
    "stored_files": schema.STORED_FILES_SCHEMA,
}


def to_utc_datetime(time_ms, microseconds=0):
    return datetime.fromtimestamp(0, UTC) + timedelta(
        milliseconds=time_ms, microseconds=microseconds
    )


def make_candle(time, close=10.0, step=MINUTE, **overrides):
    """Return a candle dict with plausible values for all twelve fields, applying any overrides."""
    values = [
        time,
        close,
        close + 1,
        close / 2,
        close,
        4.0,
        time + step - 1,
        4 * close,
        3,
        1.0,
        close,
        0,
    ]
    return dict(zip(FIELDS, values)) | overrides


def wire_values(candle):
    """Return a candle's values in the exchange's wire format, with decimals encoded as strings."""
    return [
        (
            candle[name]
            if candle[name] is None or name in INTEGER_FIELDS
            else repr(candle[name])
        )
        for name in FIELDS
    ]


def make_page_body(candles):
    return json.dumps(list(map(wire_values, candles)))


def payload(candle, closed=True, **changes):
    kline = dict(zip(MESSAGE_KEYS, wire_values(candle))) | {"x": closed} | changes
    return json.dumps({"e": "kline", "E": candle["open_time"] + 7, "k": kline})


def random_walk(rng, start, step, num_bars, price=100.0, moves=None):
    candles = []
    for i in range(num_bars):
        close = round(
            price * math.exp(rng.gauss(0, 0.004) + (moves[i] if moves else 0)), 2
        )
        volume = round(rng.uniform(1, 50), 3)
        high = round(max(price, close) + rng.random(), 2)
        low = round(min(price, close) - rng.random(), 2)
        trade_stats = {
            "volume": volume,
            "quote_volume": volume * close,
            "num_trades": rng.randint(1, 90),
        }
        candles.append(
            make_candle(
                start + i * step,
                close,
                step,
                open=price,
                high=high,
                low=low,
                **trade_stats,
            )
        )
        price = close
    return candles


def write_table(path, table_name, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(output_dir, **tables):
    """Write all five tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def to_candle_rows(series):
    """Flatten per-symbol candles into rows of the candles table, assigning write_seq in input order."""
    rows = [
        {"symbol": symbol, "file_day": day_of(candle["open_time"])} | candle
        for symbol in series
        for candle in series[symbol]
    ]
    return [row | {"write_seq": write_seq} for write_seq, row in enumerate(rows)]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    candles = _make_candles(rng)
    tables = {
        "feeds": _make_feeds(),
        "candles": candles,
        "history_pages": _make_pages(candles),
        "live_messages": _make_messages(rng, candles),
        "stored_files": _files(),
    }
    return write_tables(
        output_dir,
        **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()},
    )


def _make_feeds():
    def make_feed(symbol, interval, **overrides):
        defaults = {
            "start_day": day_of(START),
            "end_day": TODAY,
            "ma_windows": [5, 20],
            "momentum_windows": [3],
        }
        return {"symbol": symbol, "bar_interval": interval} | defaults | overrides

    def make_date_range(start_day, num_days):
        return {"start_day": start_day, "end_day": start_day + timedelta(num_days - 1)}

    return [
        make_feed(
            "long",
            "1M",
            tz="Asia/Kathmandu",
            ma_windows=[20, 1440, 20, 1],
            momentum_windows=[1, 700],
        ),
        make_feed(
            "Dirty",
            "5m",
            file_type="csv",
            tz="America/New_York",
            min_bytes=100,
            ma_windows=[3, 1439],
        ),
        make_feed(
            "PAGED",
            "1h",
            file_type="parquet",
            min_bytes=0,
            tz="ROC",
            **make_date_range(date(2025, 12, 20), 14),
        ),
        *(make_feed(f"H{i}", "1H", ma_windows=[3000]) for i in range(6)),
        make_feed("STILL", "15m", tz="UTC+1", ma_windows=[]),
        make_feed("SWING", "7m", tz="PST", momentum_windows=[4, None]),
        make_feed("WEEKLY", "3d", tz="europe/berlin", ma_windows=[0]),
        make_feed(
            "ONE",
            "1s",
            start_day=TODAY,
            end_day=date(2025, 1, 1),
            momentum_windows=None,
        ),
        make_feed("NOTHING", "000001d", tz=""),
        make_feed("OLD", "1d", tz="EST", **make_date_range(date(1969, 12, 30), 4)),
        make_feed(
            "SPRING",
            "0m",
            tz="America/Santiago",
            **make_date_range(date(2025, 9, 6), 3),
        ),
        make_feed(
            "AUTUMN",
            "1m\n",
            tz="America/Havana",
            **make_date_range(date(2025, 11, 1), 3),
        ),
        make_feed("BADTYPE", "1m", file_type="CSV", tz="localtime"),
        *(
            make_feed(f"BAD{i}", interval)
            for i, interval in enumerate(
                [None, "", "1w", "５m", " 1m", "1234567s", "1.5h"]
            )
        ),
    ]


def _make_candles(rng):
    dirty = random_walk(rng, START, 5 * MINUTE, 1160, price=50.0)
    for candle in dirty[300:330]:
        candle |= {
            "open": 50.0,
            "high": 50.0,
            "low": 50.0,
            "close": 50.0,
            "num_trades": rng.choice([0, 2, None]),
        }
    for candle in dirty[500:525]:
        candle |= {"close": 0.0, "volume": 0.0}
    for candle in dirty[700:960]:
        candle |= dict.fromkeys(["high", "low", "close"])
    for candle in dirty[:2] + rng.sample(dirty[400:], 60):
        candle |= dict.fromkeys(rng.sample(FIELDS[1:], 4))
    anomalies = [
        {"close": 1e6},
        {"close": -3.0},
        {"volume": -1.0},
        {"high": 1.0},
        {"close_time": 5},
        {"volume": 1e15},
    ]
    for candle, anomaly in zip(dirty[340::25], anomalies):
        candle |= anomaly
    dirty[100]["open_time"] += 17
    del dirty[600:640]

    market_returns = [rng.gauss(0, 0.02) for _ in range(98)]
    hourly = {
        f"H{i}": random_walk(
            rng, START, HOUR, 98, moves=market_returns if i < 3 else None
        )
        for i in range(6)
    }
    series = {
        "LONG": random_walk(rng, START + 3 * DAY - 200 * MINUTE, MINUTE, 1643),
        "DIRTY": dirty,
        **{symbol: candles[:50] + candles[54:] for symbol, candles in hourly.items()},
        "STILL": [
            make_candle(START + i * 15 * MINUTE, 0.1, 15 * MINUTE, high=0.1, low=0.1)
            for i in range(190)
        ],
        "SWING": [
            make_candle(START + i * 7 * MINUTE, [100.0, 103.0][i % 2], 7 * MINUTE)
            for i in range(90)
        ],
        "PAGED": [make_candle(START + i * HOUR, step=HOUR) for i in range(80)],
        "WEEKLY": random_walk(rng, START - 60 * DAY, 3 * DAY, 22),
        "OLD": [
            make_candle(open_time, step=DAY) for open_time in (-3 * DAY, -1, 0, 2 * DAY)
        ],
        "ONE": [make_candle(day_start_ms(TODAY))],
        "BLANK": [
            make_candle(START + i * DAY) | dict.fromkeys(FIELDS[1:]) for i in range(4)
        ],
        "MISFILED": [
            make_candle(START + DAY, 9.0 - days, file_day=day_of(START + days * DAY))
            for days in (2, 0)
        ],
        "STALE": [
            make_candle(START - 9 * DAY, 7.0, file_day=day_of(START - 10 * DAY)),
            make_candle(START - 9 * DAY, 8.0),
        ],
        **{
            symbol: [
                make_candle(START + 3 * DAY, 1 / 3),
                make_candle(START + 3 * DAY + 1, 1e-9),
            ]
            for symbol in EDGE_CASE_SYMBOLS
        },
    }
    revised = rng.sample(dirty[400:], 20)
    series["DIRTY"] += [
        candle | {"close": rng.choice([None, 49.0]), "ignore": 1} for candle in revised
    ]
    series["LONG"] += [
        candle | {"file_day": day_of(START)} for candle in series["LONG"][195:205]
    ]
    rows = to_candle_rows(series)
    return rows + rng.sample(rows, 40) + [rows[1000]] * 150


def _make_pages(candles):
    pages, fetch_ids = [], count(1)

    def add_page(cursor, body, status=200, symbol="PAGED"):
        day_end = cursor // DAY * DAY + DAY - 1
        request = {
            "symbol": symbol,
            "bar_interval": "1h",
            "start_time": cursor,
            "end_time": day_end,
        }
        response = {
            "fetch_id": next(fetch_ids),
            "fetched_at": to_utc_datetime(START),
            "http_status": status,
            "body": body,
        }
        pages.append(request | response)

    def make_hourly_candles(day, start_hour, end_hour, close=10.0):
        return [
            make_candle(day + hour * HOUR, close, HOUR)
            for hour in range(start_hour, end_hour)
        ]

    days = iter(range(day_start_ms(TODAY), 0, -DAY))
    add_page(day := next(days), make_page_body(make_hourly_candles(day, 0, 9)))
    add_page(day + 9 * HOUR, " [ ] ")
    add_page(day := next(days), make_page_body(make_hourly_candles(day, 0, 24, 11.0)))
    add_page(day, make_page_body(make_hourly_candles(day, -2, 12, 12.0)))
    add_page(day, "[]", 500)
    add_page(
        day + 12 * HOUR,
        make_page_body(
            make_hourly_candles(day, 10, 26, 13.0)
            + make_hourly_candles(day, 23, 24, 14.0)
        ),
    )
    add_page(day + 5 * HOUR, make_page_body(make_hourly_candles(day, 5, 6, 15.0)))
    add_page(
        day := next(days),
        make_page_body(
            make_hourly_candles(day, 0, 23)
            + [make_candle(day + 23 * HOUR, volume=None)]
        ).replace(",", " ,\n"),
    )
    add_page(day := next(days), make_page_body(make_hourly_candles(day, 0, 12)))
    add_page(day := next(days), make_page_body(make_hourly_candles(day, 0, 3)[::-1]))
    add_page(next(days), "[]")
    add_page(day := next(days), make_page_body(make_hourly_candles(day, 30, 32)))

    day, valid_row = next(days), json.dumps(wire_values(make_candle(START)))
    for status in (429, None, 503, 429, 200):
        add_page(day, None if status is None else '{"code":-1}', status)
    add_page(day, make_page_body(make_hourly_candles(day, 0, 24)))
    day = next(days)
    malformed_bodies = [
        f"[{valid_row}{suffix}" for suffix in ("", "] x", "],[]", ",]", ",7]")
    ]
    for body in (None, "", "null", *malformed_bodies, "[null]", "[['a']]"):
        add_page(day, body)
    values = [
        '"n/a"',
        '""',
        '" 1"',
        '"1\\n"',
        '"+1"',
        '"01"',
        '".5"',
        '"1,5"',
        '"NaN"',
        '"1d"',
    ]
    values += ["true", "[1]", "1e2", '"-0"']
    rows = [
        valid_row.replace(old, value, 1) for value in values for old in ('"4.0"', " 3")
    ]
    rows += [
        "[]",
        valid_row[:-1] + ",0]",
        valid_row.replace(str(START), "null"),
        valid_row.replace(" 3", str(2**63)),
    ]
    add_page(next(days), f"[{','.join(rows)}]")

    add_page(
        START + DAY,
        make_page_body([make_candle(START + DAY + i * 5 * MINUTE) for i in range(288)]),
        symbol="DIRTY",
    )
    add_page(START, make_page_body([make_candle(START)]), symbol="WEEKLY")
    add_page(
        START,
        make_page_body([row for row in candles if row["symbol"] == "BLANK"]),
        symbol="BLANK",
    )
    add_page(START, "<html>", 503, symbol="lower")
    return pages


def _make_messages(rng, candles):
    messages, msg_seqs = [], count(1)

    def add_message(symbol, received_ms, text):
        messages.append(
            {
                "msg_seq": next(msg_seqs),
                "symbol": symbol,
                "received_at": to_utc_datetime(received_ms, 999),
                "payload": text,
            }
        )

    live_candles = sorted(
        {row["open_time"]: row for row in candles if row["symbol"] == "LONG"}.items()
    )[150:260]
    for i, (open_time, candle) in enumerate(live_candles):
        if i % 9 == 0:
            add_message("long", open_time + 500, payload(candle, closed=False, c="1"))
        if not (30 <= i < 38 or 48 <= i < 52 or i == 70):
            add_message(
                rng.choice(["LONG", "long"]),
                open_time + MINUTE + rng.randint(-90, 900),
                payload(candle),
            )
    for i in (3, 33, 60):
        add_message("Long", START + 6 * DAY, payload(live_candles[i][1], h="2.5", c=2))
    add_message(
        "LONG", START + 6 * DAY + 300_000, payload(live_candles[-1][1], closed=False)
    )
    add_message(
        "LONG",
        START + 6 * DAY + 600_001,
        payload(live_candles[5][1]).replace('"E"', '"sent"'),
    )

    for candle in random_walk(rng, START - 5 * DAY, 4 * HOUR, 45):
        closed = day_of(candle["open_time"]) != day_of(START)
        add_message("sparse", candle["close_time"] + 60_001, payload(candle, closed))
    add_message(
        "SPARSE", START, payload(make_candle(START + 2 * DAY, close_time=START))
    )
    add_message("OPEN", START, payload(make_candle(START), closed=False))

    valid_json = payload(make_candle(START))
    malformed = [None, "", "[]", "null", "{}"]
    malformed += [
        valid_json[:-9],
        valid_json + "}",
        valid_json + "," + valid_json,
        valid_json.replace('"', "'"),
        f"[{valid_json}]",
    ]
    malformed += [
        json.dumps({"k": value})
        for value in (
            None,
            "paused",
            "",
            [],
            {},
            json.dumps(json.loads(valid_json)["k"]),
        )
    ]
    invalid_fields = [
        {"x": "true"},
        {"x": 1},
        {"x": None},
        {"B": None},
        {"c": "~1"},
        {"n": 1.0},
        {"t": "1e3"},
        {"o": {}},
    ]
    malformed += [payload(make_candle(START), **field) for field in invalid_fields] + [
        valid_json.replace('"V"', '"W"')
    ]
    for i, text in enumerate(malformed):
        add_message("noisy", START + i * 4 * MINUTE, text)
    for sent_time in ('"12"', "1.5", "{}"):
        add_message("noisy", START, valid_json.replace(str(START + 7), sent_time))
    return messages + rng.sample(messages, 30)


def _files():
    def make_file_row(path, size_bytes, mtime_offset_us=0):
        return {
            "file_path": path,
            "size_bytes": size_bytes,
            "modified_at": to_utc_datetime(START, mtime_offset_us),
        }

    invalid_paths = [
        "raw/2025/LONG_20251229.tmp",
        "raw/2025/LONG_20251229.parquet.tmp",
        "raw/2026/LONG_20251229.parquet",
        "raw/2025/long_20251229.parquet",
        "raw/2025/old/LONG_20251229.parquet",
        "raw/2025/LONG_20250229.parquet",
        "raw/0000/LONG_00000101.parquet",
        "raw/2025/LONG_20251229.parquet\n",
        "other/2025/LONG_20251229.parquet",
        "LONG_20251229.parquet",
        "",
    ]
    return [
        make_file_row("raw/2025/LONG_20251230.parquet", 0),
        make_file_row("raw/2025/LONG_20251231.parquet", 51_199, mtime_offset_us=9),
        make_file_row("raw/2026/LONG_20260101.parquet", 51_200),
        make_file_row("raw/2026/LONG_20260102.parquet", 100_001),
        make_file_row("features/2025/LONG_20251231.parquet", 25_600, mtime_offset_us=8),
        make_file_row("features/2026/LONG_20260101.parquet", 25_599, mtime_offset_us=1),
        make_file_row("features/2026/LONG_20260102.parquet", 50_000),
        make_file_row("raw/2025/H1_20251230.parquet", 100),
        make_file_row("features/2025/H1_20251230.parquet", 50),
        make_file_row("features/2025/H1_20251231.parquet", 50),
        make_file_row("raw/2025/H10_20251229.parquet", 7),
        make_file_row("raw/2025/H1_20251229.parquet", 7),
        make_file_row("raw/2025/DIRTY_20251229.csv", 100),
        make_file_row("raw/2025/DIRTY_20251230.csv", 99),
        make_file_row("raw/2025/DIRTY_20251231.parquet", 900),
        make_file_row("features/2025/DIRTY_20251231.csv", 900),
        *(make_file_row(path, 60_000) for path in invalid_paths),
    ]
