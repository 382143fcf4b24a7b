"""Test the backfill against a fake history service."""

import io
import json
from dataclasses import replace
from datetime import date
from urllib.error import HTTPError

import pytest
from tests.expected.data import DAY, day_of
from tests.odd_tables import MINUTE, START
from wickwork.sources import history_service
from wickwork.sources.history_service import PaginatedHistoryClient, make_http_fetcher

DAYS = [day_of(START + days * DAY) for days in range(5)]


def make_fake_service(bars_by_day, initial_failures=0):
    """Return a client that serves the given number of minute bars per day. A day set to None responds with HTTP 503."""
    requested_cursors = []

    def fetch(symbol, interval, start, end, limit):
        requested_cursors.append(start)
        if requested_cursors.count(start) <= initial_failures:
            raise TimeoutError
        num_bars = bars_by_day[(start - START) // DAY]
        if num_bars is None:
            return 503, "busy"
        open_times = range(start, start // DAY * DAY + num_bars * MINUTE, MINUTE)[
            :limit
        ]
        return 200, json.dumps(
            [
                [ts, "1", "2", "1", "2", "5", ts + MINUTE - 1, "9", 3, "1", "2", "0"]
                for ts in open_times
            ]
        )

    return PaginatedHistoryClient(fetch, connections=2, retry_pause_s=0, page_pause_s=0)


def collect_statuses(result):
    return [
        f"{row.status} {row.saved_rows}" for row in result.days.orderBy("day").collect()
    ]


def test_http_fetcher_sends_cursor_and_returns_error_responses(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", None, io.BytesIO(url.encode()))

    monkeypatch.setattr(history_service, "urlopen", raise_http_error)
    expected_url = "https://exchange.invalid/candles?symbol=A&interval=1m&startTime=5&endTime=9&limit=1000"
    assert make_http_fetcher("https://exchange.invalid/candles")(
        "A", "1m", 5, 9, 1000
    ) == (429, expected_url)
