"""Expected results for feed configuration, worklists, pagination and rejected records."""

from datetime import timedelta
from itertools import groupby

from tests.expected.data import (
    DAY,
    day_of,
    list_feed_days,
    fields_of,
    group_by_key,
    safe_divide,
    day_start_ms,
)


def paginate_day(data, feed, day):
    """Paginate through one day and return the fetched pages, the final cursor and the stop reason."""
    cursor, pages = day_start_ms(day), []
    while (rows := data.answers.get((feed.symbol, cursor))) is not None:
        pages.append(rows)
        if not rows:
            return pages, cursor, "empty_page"
        if None in rows:
            return pages, cursor, "bad_row"
        if rows[-1].open_time <= cursor:
            return pages, cursor, "no_progress"
        if rows[-1].open_time + feed.step >= day_start_ms(day) + DAY:
            return pages, cursor, "day_end"
        cursor = rows[-1].open_time + feed.step
    return pages, cursor, "no_response"


def fetched_days(data, worklist):
    """Yield (symbol, day, rows) per worklist entry, with rows in pagination order, or None if the fetch failed."""
    for symbol, day, *_ in worklist:
        pages, _, stop_reason = paginate_day(data, data.runnable[symbol], day)
        if stop_reason in ("no_response", "bad_row"):
            yield symbol, day, None
        else:
            yield symbol, day, [
                row
                for rows in pages
                for row in rows
                if 0 <= row.open_time - day_start_ms(day) < DAY
            ]


def saved_days(data):
    days = fetched_days(data, backfill_worklist(data))
    return {
        (symbol, day): list({row.open_time: row for row in rows}.values())
        for symbol, day, rows in days
        if rows
    }


def pending_features(data):
    feature_files = data.parquet_days("features")
    for key, raw_file in data.parquet_days("raw").items():
        if key not in feature_files:
            yield *key, "missing", raw_file.size_bytes, None
        elif 2 * feature_files[key].size_bytes < raw_file.size_bytes:
            yield *key, "stale", raw_file.size_bytes, feature_files[key].size_bytes


def classify_completeness(actual_bars, expected_bars):
    return (
        "no_data"
        if actual_bars == 0
        else "incomplete" if 100 * actual_bars < 99 * expected_bars else None
    )


def feed_config_check(data):
    for feed in data.feeds:
        interval_check = (
            feed.bar_interval and feed.bar_interval.lower(),
            bool(feed.step),
            feed.step,
        )
        file_type_check = (feed.file_type, feed.file_type in ("parquet", "csv"))
        window_check = (feed.usable, feed.longest and feed.longest // 1440 + 1)
        yield feed.symbol, *interval_check, feed.step and DAY // feed.step, *file_type_check, *window_check


def day_calendar(data):
    for symbol, feed in data.runnable.items():
        for day in list_feed_days(feed):
            path = f"raw/{day.year}/{symbol}_{day:%Y%m%d}.{feed.file_type}"
            yield symbol, day, path, day_start_ms(day), day_start_ms(
                day
            ) + DAY - 1, DAY // feed.step


def backfill_worklist(data):
    for symbol, day, path, start, end, _ in day_calendar(data):
        feed = data.runnable[symbol]
        file = data.day_files.get(("raw", symbol, day, feed.file_type))
        if file is None:
            yield symbol, day, path, "missing", None, start, end
        elif file.size_bytes < (51200 if feed.min_bytes is None else feed.min_bytes):
            yield symbol, day, path, "undersized", file.size_bytes, start, end


def backlog_counts(data):
    backlog = [
        (symbol, "fetch", reason, day)
        for symbol, day, _, reason, *_ in backfill_worklist(data)
    ]
    backlog += [
        (symbol, "features", reason, day)
        for symbol, day, reason, *_ in pending_features(data)
    ]
    for key, items in group_by_key(backlog, lambda item: item[:3]).items():
        run_lengths = {}
        for day in sorted(item[3] for item in items):
            run_lengths[day] = run_lengths.get(day - timedelta(1), 0) + 1
        yield *key, len(run_lengths), min(run_lengths), max(run_lengths), max(
            run_lengths.values()
        )


def paged_history_scan(data):
    for symbol, day in {
        (page.symbol, day_of(page.start_time))
        for page in data.pages
        if page.symbol in data.runnable
    }:
        pages, cursor, stop_reason = paginate_day(data, data.runnable[symbol], day)
        yield symbol, day, len(pages), sum(map(len, pages)), cursor, stop_reason


def backfill_job(data):
    return [
        (*key, *fields_of(row))
        for key, rows in saved_days(data).items()
        for row in rows
    ]


def backfill_day_report(data):
    return build_day_report(data, backfill_worklist(data))


def incomplete_day_backfill(data):
    def count_distinct_bars(key):
        return len({row.open_time for row in data.stored_days.get(key, [])})

    return build_day_report(
        data,
        [
            row
            for row in day_calendar(data)
            if classify_completeness(count_distinct_bars(row[:2]), row[-1])
        ],
    )


def live_message_decode(data):
    valid_messages = (row for row in data.messages if row.candle)
    return [
        (row.msg_seq, row.symbol, row.closed, row.sent_time, *fields_of(row.candle))
        for row in valid_messages
    ]


def build_day_report(data, worklist):
    for symbol, day, rows in fetched_days(data, worklist):
        open_times = [row.open_time for row in rows or []]
        expected_bars = DAY // data.runnable[symbol].step
        status = (
            "failed"
            if rows is None
            else classify_completeness(len(open_times), expected_bars) or "complete"
        )
        yield symbol, day, status, len(open_times), len(
            set(open_times)
        ), expected_bars, safe_divide(len(open_times), expected_bars)


def history_page_decode(data):
    for page in data.pages:
        for index, row in enumerate(page.rows or []):
            if row:
                in_request_range = page.start_time <= row.open_time <= page.end_time
                yield page.fetch_id, index, page.symbol, *fields_of(
                    row
                ), in_request_range


def ingest_rejects(data):
    for page in data.pages:
        if page.rows is None:
            reason = "bad_body" if page.http_status == 200 else "http_error"
            yield "page", page.fetch_id, -1, page.symbol.upper(), reason
        for index, row in enumerate(page.rows or []):
            if row is None:
                yield "page", page.fetch_id, index, page.symbol.upper(), "bad_row"
    yield from (
        ("message", row.msg_seq, -1, row.symbol, row.reason)
        for row in data.messages
        if row.reason
    )


def fetch_failure_report(data):
    for symbol, pages in group_by_key(data.pages, lambda page: page.symbol).items():
        requests = group_by_key(
            pages, lambda page: (page.start_time, page.end_time)
        ).values()
        failure_flags = [
            [page.rows is None for page in attempts] for attempts in requests
        ]
        yield (
            symbol,
            len(requests),
            len(pages),
            sum(map(sum, failure_flags)),
            sum(page.http_status == 429 for page in pages),
            sum(page.http_status is None for page in pages),
            sum(failed[0] and not all(failed) for failed in failure_flags),
            sum(map(all, failure_flags)),
            sum(
                any(sum(run) >= 5 for _, run in groupby(failed))
                for failed in failure_flags
            ),
        )
