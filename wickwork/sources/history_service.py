"""Page source that calls a live history service from the executors."""

import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.folders import materialize
from wickwork.schema import DATE, HISTORY_PAGES_SCHEMA, SYMBOL_DAY, make_schema
from wickwork.sources.pages import HTTP_OK
from wickwork.validation import require_positive_int

PAGE_ROWS = 1000

# (symbol, interval, start ms, inclusive end ms, row limit) -> (HTTP status, body)
Fetch = Callable[[str, str, int, int, int], tuple[int, str]]

# Query parameter names for the five Fetch arguments, in order.
_QUERY_PARAMETERS = ("symbol", "interval", "startTime", "endTime", "limit")

# Keep row groups small: Spark reads thousands of rows per batch, which would take nearly 1 GB with full pages.
_LOG_OPTIONS = {"parquet.block.row.count.limit": "256"}


def make_http_fetcher(url: str, timeout_s: float = 15) -> Fetch:
    """Return a function that fetches pages from the candle endpoint at ``url``."""

    def fetch(*query_values: str | int) -> tuple[int, str]:
        try:
            response = urlopen(
                f"{url}?{urlencode(dict(zip(_QUERY_PARAMETERS, query_values)))}",
                timeout=timeout_s,
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")

    return fetch


@dataclass(frozen=True)
class PaginatedHistoryClient:
    """Paginates through each day with ``fetch``, retrying failed requests and logging every attempt.

    At most ``connections`` tasks send requests concurrently. Each fetches about ``days_per_task`` days before the
    backfill saves them, which bounds the work repeated after a task failure or an interrupted run. Connection errors
    are treated as timeouts.
    """

    fetch: Fetch
    connections: int = 4
    tries: int = 5
    retry_pause_s: float = 2.0
    page_pause_s: float = 0.2
    days_per_task: int = 200

    def __post_init__(self) -> None:
        for name in ("connections", "tries", "days_per_task"):
            require_positive_int(name, getattr(self, name))

    @property
    def days_per_wave(self) -> int:
        return self.connections * self.days_per_task

    def attempts(self, days: DataFrame) -> DataFrame:
        output_schema = StructType(
            [
                *(field for field in HISTORY_PAGES_SCHEMA if field.name != "fetch_id"),
                *make_schema(day=DATE),
            ]
        )
        arrow_schema = to_arrow_schema(output_schema)

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    for attempt in self._page_through(**request):
                        yield pa.RecordBatch.from_pylist([attempt], arrow_schema)

        repartitioned = days.repartition(self.connections, *SYMBOL_DAY)
        requests = repartitioned.select(
            *SYMBOL_DAY, "bar_interval", "step_ms", "day_start", "day_end"
        )
        attempt_log = requests.mapInArrow(fetch_partition, output_schema).select(
            monotonically_increasing_id().alias("fetch_id"), "*"
        )
        # Materialize eagerly so that downstream stages don't call the service again.
        return materialize(attempt_log, "attempts", **_LOG_OPTIONS)

    def _page_through(
        self,
        symbol: str,
        day: date,
        bar_interval: str,
        step_ms: int,
        day_start: int,
        day_end: int,
    ) -> Iterator[dict[str, Any]]:
        cursor = day_start
        end_time = day_end - 1
        failures = 0
        while cursor <= end_time and failures < self.tries:
            try:
                status, body = self.fetch(
                    symbol, bar_interval, cursor, end_time, PAGE_ROWS
                )
            except (OSError, HTTPException):
                status, body = None, None
            request = {
                "symbol": symbol,
                "bar_interval": bar_interval,
                "start_time": cursor,
                "end_time": end_time,
            }
            yield {
                **request,
                "day": day,
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "body": body,
            }

            rows = _parse_page_rows(body) if status == HTTP_OK else None
            time.sleep(self.retry_pause_s if rows is None else self.page_pause_s)
            if rows is None:
                failures += 1
            elif (
                last_time := _last_open_time(rows)
            ) is not None and last_time > cursor:
                cursor, failures = last_time + step_ms, 0
            else:
                return


def _parse_page_rows(body: str | None) -> list[list] | None:
    try:
        rows = json.loads(body)
    except (TypeError, ValueError):
        return None
    return (
        rows
        if isinstance(rows, list) and all(isinstance(row, list) for row in rows)
        else None
    )


def _last_open_time(rows: list[list]) -> int | None:
    try:
        return int(rows[-1][0])
    except (IndexError, OverflowError, TypeError, ValueError):
        return None
