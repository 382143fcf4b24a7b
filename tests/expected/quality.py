"""Reference implementations of the completeness and validity checks on stored candles."""

import zoneinfo
from collections import Counter
from datetime import datetime, time, timedelta
from itertools import groupby, pairwise
from statistics import median

from tests.expected.data import (
    DAY,
    FIELDS,
    HOUR,
    TODAY,
    group_by_symbol,
    list_feed_days,
    day_of,
    fields_of,
    group_by_key,
    drop_nulls,
    to_epoch_micros,
    safe_divide,
    day_start_ms,
    symbol_day,
)
from tests.expected.ingestion import classify_completeness


def distinct_bars(rows):
    return len({row.open_time for row in rows})


def above(value, other):
    return value is not None and other is not None and value > other


def broken_rules(row, step=None):
    amounts = (
        row.volume,
        row.quote_volume,
        row.num_trades,
        row.taker_buy_base,
        row.taker_buy_quote,
    )
    rules = {
        "null_field": None in fields_of(row)[:-1],
        "price_not_positive": any(
            price <= 0 for price in drop_nulls([row.open, row.high, row.low, row.close])
        ),
        "price_order": any(
            above(price, row.high) or above(row.low, price)
            for price in (row.low, row.open, row.close)
        ),
        "negative_amount": any(amount < 0 for amount in drop_nulls(amounts)),
        "taker_exceeds_total": above(row.taker_buy_base, row.volume)
        or above(row.taker_buy_quote, row.quote_volume),
        "off_grid": step and row.open_time % step,
        "bad_close_time": step
        and row.close_time not in (None, row.open_time + step - 1),
    }
    return [name for name, violated in rules.items() if violated]


def daily_completeness(data):
    for (symbol, day), rows in data.stored_days.items():
        if symbol in data.runnable:
            expected = DAY // data.runnable[symbol].step
            yield symbol, day, len(rows), distinct_bars(rows), expected, safe_divide(
                len(rows), expected
            )


def quality_alerts(data):
    for symbol, feed in data.runnable.items():
        for day in list_feed_days(feed):
            actual = len(data.stored_days.get((symbol, day), []))
            expected = DAY // feed.step
            if alert := classify_completeness(actual, expected):
                yield symbol, day, alert, actual, expected, safe_divide(
                    actual, expected
                )


def coverage_rollup(data):
    groups = {}
    for symbol, feed in data.runnable.items():
        for day in list_feed_days(feed):
            month = f"{day:%Y-%m}"
            bar_count = distinct_bars(data.stored_days.get((symbol, day), []))
            keys = ((symbol, month), (symbol, "*"), ("*", month), ("*", "*"))
            for grain, key in zip(("symbol_month", "symbol", "month", "total"), keys):
                groups.setdefault((grain, *key), []).append(
                    (1, bar_count == 0, DAY // feed.step, bar_count)
                )
    for key, daily_counts in groups.items():
        totals = [sum(values) for values in zip(*daily_counts)]
        yield *key, *totals, safe_divide(totals[3], totals[2])


def feed_freshness(data):
    now = day_start_ms(TODAY) + 300_000
    for symbol, feed in data.runnable.items():
        if feed.start_day <= TODAY <= feed.end_day:
            latest = max(
                (
                    row.open_time
                    for row in data.series.get(symbol, [])
                    if row.open_time < now
                ),
                default=None,
            )
            lag_bars = (
                None
                if latest is None
                else max(0, now // feed.step - latest // feed.step - 1)
            )
            yield symbol, latest, lag_bars, (
                "never" if latest is None else "behind" if lag_bars else "fresh"
            )


def local_day_partitions(data):
    zones = zoneinfo.available_timezones() - {"localtime"}
    for feed in data.feeds:
        for day in list_feed_days(feed) if feed.tz is None or feed.tz in zones else ():
            zone = zoneinfo.ZoneInfo(feed.tz or "UTC")
            start, end = (
                to_epoch_micros(datetime.combine(day + timedelta(n), time(), zone))
                // 1000
                for n in (0, 1)
            )
            count = sum(
                start <= row.open_time < end for row in data.series.get(feed.symbol, [])
            )
            yield feed.symbol, day, start, end, f"{feed.symbol}_{day:%Y%m%d}", count


def candle_gaps(data):
    for symbol, feed in data.runnable.items():
        for slot, next_slot in pairwise(
            row.open_time // feed.step for row in data.series.get(symbol, [])
        ):
            if next_slot - slot > 1:
                yield symbol, (
                    slot + 1
                ) * feed.step, next_slot * feed.step, next_slot - slot - 1


def gap_filled_candles(data):
    for symbol, feed in data.runnable.items():
        series = data.series.get(symbol, [])
        valid_rows = [
            row
            for row in series
            if row.close is not None and row.open_time % feed.step == 0
        ]
        for rows in group_by_key(valid_rows, symbol_day).values():
            by_time = {row.open_time: row for row in rows}
            last_row = None
            for open_time in range(
                rows[0].open_time, rows[-1].open_time + 1, feed.step
            ):
                last_row = by_time.get(open_time, last_row)
                values = (
                    fields_of(last_row)[1:6]
                    if open_time in by_time
                    else (*[last_row.close] * 4, 0.0)
                )
                yield symbol, open_time, *values, open_time not in by_time


def market_outages(data):
    active_feeds = Counter()
    missing_feeds = Counter()
    outage_starts = {}
    for symbol, feed in data.runnable.items():
        if feed.step <= HOUR and (
            observed_hours := {
                row.open_time // HOUR for row in data.series.get(symbol, [])
            }
        ):
            active_feeds.update(range(min(observed_hours), max(observed_hours) + 1))
            missing_feeds.update(
                set(range(min(observed_hours), max(observed_hours))) - observed_hours
            )
    for hour in sorted(active_feeds):
        if (
            active_feeds[hour] >= 3
            and 5 * missing_feeds[hour] >= 4 * active_feeds[hour]
        ):
            outage_starts[hour] = outage_starts.get(hour - 1, hour)
            yield hour * HOUR, active_feeds[hour], missing_feeds[hour], outage_starts[
                hour
            ] * HOUR


def candle_rule_violations(data):
    for key, row in data.current.items():
        feed = data.runnable.get(row.symbol)
        yield from (
            (*key, rule, row.write_seq)
            for rule in broken_rules(row, feed and feed.step)
        )


def candle_revisions(data):
    for key, rows in group_by_key(
        data.candles, lambda row: (row.symbol, row.open_time)
    ).items():
        if len(rows) > 1:
            changed_fields = ",".join(
                name
                for name in FIELDS
                if getattr(rows[0], name) != getattr(rows[-1], name)
            )
            counts = (
                len(rows),
                len({row.write_seq for row in rows}),
                len(set(map(fields_of, rows))),
            )
            yield *key, *counts, rows[0].close, rows[-1].close, changed_fields


def live_store_reconcile(data):
    for symbol, live_rows in group_by_symbol(data.live.values()).items():
        live = {row.open_time: row for row in live_rows}
        start, end = min(live), max(live)
        stored = {
            row.open_time: row
            for row in data.series.get(symbol, [])
            if start <= row.open_time <= end
        }
        for day, open_times in group_by_key(live | stored, day_of).items():
            pairs = [
                (live[ts], stored[ts])
                for ts in open_times
                if ts in live and ts in stored
            ]
            match_count = sum(
                fields_of(left) == fields_of(right) for left, right in pairs
            )
            unmatched_counts = sum(ts not in stored for ts in open_times), sum(
                ts not in live for ts in open_times
            )
            close_diffs = [
                abs(left.close - right.close)
                for left, right in pairs
                if right.close is not None
            ]
            yield symbol, day, match_count, len(
                pairs
            ) - match_count, *unmatched_counts, max(close_diffs, default=None)


def flatline_runs(data):
    for symbol, series in data.series.items():
        for price, run in groupby(
            series, lambda row: row.close if row.high == row.low == row.close else None
        ):
            if price is not None and len(rows := list(run)) >= 10:
                bars_with_trades = sum(above(row.num_trades, 0) for row in rows)
                yield symbol, rows[0].open_time, rows[-1].open_time, len(
                    rows
                ), price, bars_with_trades


def price_spikes(data):
    for symbol, rows in data.series_where(lambda row: row.close is not None).items():
        closes = [row.close for row in rows]
        for i in range(10, len(rows) - 10):
            rolling_median = median(window := closes[i - 10 : i + 11])
            median_abs_deviation = median(
                abs(close - rolling_median) for close in window
            )
            if abs(closes[i] - rolling_median) > max(
                10 * median_abs_deviation, 0.05 * abs(rolling_median)
            ):
                yield symbol, rows[i].open_time, closes[
                    i
                ], rolling_median, median_abs_deviation
