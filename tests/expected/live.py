"""Expected output of the streaming jobs after all messages have been processed."""

from itertools import pairwise

from tests.expected.data import (
    HOUR,
    group_by_symbol,
    fields_of,
    group_by_key,
    symbol_day,
)
from tests.expected.features import (
    column_values,
    ema,
    macd,
    momentum,
    build_candle_rows,
    sma,
)
from tests.expected.ingestion import saved_days
from tests.expected.store import aggregate_candles


def live_ingest_job(data):
    return [
        (*symbol_day(row), *fields_of(row))
        for row in (data.current | data.live).values()
    ]


def concurrent_collection_job(data):
    backfilled_days = saved_days(data)
    rows_by_source = {
        "stored": [
            row
            for row in data.current.values()
            if symbol_day(row) not in backfilled_days
        ],
        "backfill": [row for rows in backfilled_days.values() for row in rows],
        "live": data.live.values(),
    }
    store = {
        (row.symbol, row.open_time): (row, source)
        for source, rows in rows_by_source.items()
        for row in rows
    }
    return [
        (*symbol_day(row), *fields_of(row), source) for row, source in store.values()
    ]


def stream_closed_candles(data):
    return [
        (row.msg_seq, row.symbol, row.sent_time, *fields_of(row.candle))
        for row in data.messages
        if row.closed
    ]


def stream_latest_price(data):
    for symbol, rows in group_by_key(
        (row for row in data.messages if row.candle), lambda row: row.symbol
    ).items():
        latest = max(
            rows, key=lambda row: (row.candle.open_time, row.closed, row.msg_seq)
        )
        yield symbol, latest.candle.open_time, latest.candle.close, latest.candle.volume, latest.closed, latest.msg_seq


def stream_hourly_candles(data):
    for symbol, series in group_by_symbol(data.live.values()).items():
        for hour, rows in group_by_key(
            series, lambda row: row.open_time // HOUR
        ).items():
            yield symbol, hour * HOUR, *aggregate_candles(
                rows, "volume", "quote_volume", "num_trades"
            ), len(rows)


def stream_features(data):
    def compute_indicators(rows):
        closes = column_values(rows)
        return (
            closes,
            sma(closes, 20),
            ema(closes, 20),
            momentum(closes, 20),
            *macd(closes),
        )

    return build_candle_rows(group_by_symbol(data.live.values()), compute_indicators)


def stream_gap_alerts(data):
    updates = group_by_symbol(
        row.candle for row in data.messages if row.closed is False
    )
    for symbol, series in group_by_symbol(data.live.values()).items():
        for previous, current in pairwise(series):
            if (gap_end := current.open_time) > (gap_start := previous.close_time + 1):
                had_update = any(
                    gap_start <= row.open_time < gap_end
                    for row in updates.get(symbol, [])
                )
                yield symbol, gap_end, gap_start, gap_end - gap_start, had_update


def stream_feed_monitor(data):
    for (symbol, hour), rows in group_by_key(
        data.messages, lambda row: (row.symbol, row.time // HOUR)
    ).items():
        closed_flags = [row.closed for row in rows]
        delays = [row.time - row.candle.close_time for row in rows if row.closed]
        delay_stats = sum(delay > 60_000 for delay in delays), max(delays, default=None)
        yield symbol, hour * HOUR, len(rows), *map(
            closed_flags.count, (True, False, None)
        ), *delay_stats


def stream_uptime_sessions(data):
    for symbol, rows in group_by_key(data.messages, lambda row: row.symbol).items():
        sessions = []
        for timestamp in sorted(row.time for row in rows):
            if not sessions or timestamp - sessions[-1][-1] > 300_000:
                sessions.append([])
            sessions[-1].append(timestamp)
        yield from (
            (symbol, timestamps[0], timestamps[-1], len(timestamps))
            for timestamps in sessions
        )
