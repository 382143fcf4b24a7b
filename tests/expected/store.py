"""Reference implementations of the store's read, write and maintenance queries."""

import re
from collections import Counter
from datetime import timedelta

from tests.expected.data import (
    DAY,
    HOUR,
    TODAY,
    group_by_symbol,
    day_of,
    fields_of,
    group_by_key,
    drop_nulls,
    symbol_day,
)


def aggregate_candles(rows, *sum_columns):
    """Return the OHLC values and the sum of each of ``sum_columns``. Rows must be sorted by time."""
    opens, highs, lows, closes, *amounts = (
        drop_nulls(getattr(row, name) for row in rows)
        for name in ("open", "high", "low", "close", *sum_columns)
    )
    ohlc = (
        next(iter(opens), None),
        max(highs, default=None),
        min(lows, default=None),
        next(reversed(closes), None),
    )
    return *ohlc, *(sum(values) if values else None for values in amounts)


def file_catalog(data):
    for file in data.files:
        kind = (
            "day_file"
            if file.parts
            else "temporary" if file.file_path.endswith(".tmp") else "stray"
        )
        yield file.file_path, kind, *(file.parts or [None] * 4), file.size_bytes


def dedup_keep_last(data):
    return [
        (row.symbol, *fields_of(row), row.write_seq) for row in data.current.values()
    ]


def day_archive_import(data):
    for (symbol, day), rows in group_by_key(
        data.candles, lambda row: (row.symbol, row.file_day)
    ).items():
        if re.fullmatch("[A-Z0-9]+", symbol):
            times = [row.open_time for row in rows]
            misplaced = sum(day_of(time) != day for time in times)
            yield f"{symbol}_{day:%Y%m%d}.parquet", symbol, day, len(rows), min(
                times
            ), max(times), misplaced, True


def csv_export(data):
    for row in data.current.values():
        day = day_of(row.open_time)
        yield row.symbol, day.year, f"{row.symbol}_{day:%Y%m%d}", *fields_of(row)


def candle_range_scan(data):
    rows_in_range = [
        row
        for row in data.candles
        if TODAY - timedelta(3) <= day_of(row.open_time) < TODAY
    ]
    for symbol, rows in group_by_symbol(rows_in_range).items():
        for row_number, row in enumerate(rows, 1):
            yield symbol, row_number, day_of(row.open_time), row.write_seq, *fields_of(
                row
            )


def store_compaction(data):
    before = Counter((row.symbol, row.file_day) for row in data.candles)
    after = Counter(map(symbol_day, data.current.values()))
    moved = [
        row for row in data.current.values() if row.file_day != day_of(row.open_time)
    ]
    moved_in = Counter(map(symbol_day, moved))
    moved_out = Counter((row.symbol, row.file_day) for row in moved)
    for key in before | after:
        changes = (
            moved_in[key],
            moved_out[key],
            before[key] + moved_in[key] - moved_out[key] - after[key],
        )
        yield *key, before[key], after[key], *changes, any(changes)


def candle_upsert(data):
    incoming = {
        (row.symbol, row.open_time): row
        for page in data.pages
        for row in drop_nulls(page.rows or [])
    }
    for key, row in (data.current | incoming).items():
        if key in incoming and key in data.current:
            outcome = (
                "unchanged"
                if fields_of(row) == fields_of(data.current[key])
                else "updated"
            )
        else:
            outcome = "inserted" if key in incoming else "kept"
        yield row.symbol, *fields_of(row), outcome


def resample_candles(data):
    for symbol, series in data.series.items():
        for label, step in (("1h", HOUR), ("1d", DAY)):
            for bucket, rows in group_by_key(
                series, lambda row: row.open_time // step
            ).items():
                values = aggregate_candles(
                    rows,
                    "volume",
                    "quote_volume",
                    "num_trades",
                    "taker_buy_base",
                    "taker_buy_quote",
                )
                yield symbol, label, bucket * step, *values[:5], (
                    bucket + 1
                ) * step - 1, *values[5:], len(rows)
