"""Arithmetic on epoch milliseconds and days, independent of the session and system time zones."""

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    lower,
    month,
    pmod,
    regexp_extract,
    replace,
    sequence,
    substring,
    try_element_at,
    try_make_timestamp,
    unix_date,
    unix_millis,
    when,
    year,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EPOCH = date(1970, 1, 1)

# Duration of each supported bar interval unit.
UNIT_MS = {"s": SECOND_MS, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}
_INTERVAL_PATTERN = r"\A([0-9]{1,6})([smhdSMHD])\z"

_MAX_PUSHDOWN_RANGES = 16


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - EPOCH).days


def epoch_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return epoch_day(day) * DAY_MS


def floor_to(time_ms: Column | str, width_ms: Column | int) -> Column:
    """Round ``time_ms`` down to a multiple of ``width_ms``."""
    return _to_column(time_ms) - pmod(time_ms, lit(width_ms))


def utc_day(time_ms: Column | str) -> Column:
    """Return the UTC date. Out-of-range times are clamped to the min or max date, which day tables warn about."""
    days = floor(_to_column(time_ms) / DAY_MS)
    clamped = when(days < epoch_day(date.min), epoch_day(date.min)).when(
        days > epoch_day(date.max), epoch_day(date.max)
    )
    return date_from_unix_date(clamped.otherwise(days).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the start of a UTC day in epoch milliseconds."""
    return unix_date(day).cast("long") * DAY_MS


def local_day_start(day: Column | str, time_zone: Column | str) -> Column:
    """Return the start of a day in ``time_zone`` in epoch milliseconds, or null if the time zone is unknown."""
    # ROC is the one tz database alias that Java doesn't support.
    time_zone = when(_to_column(time_zone) == "ROC", "Asia/Taipei").otherwise(
        _to_column(time_zone)
    )
    zero = lit(0)
    midnight = try_make_timestamp(
        year(day), month(day), F.day(day), zero, zero, zero, time_zone
    )
    return unix_millis(midnight)


def range_pushdown_filter(time_col: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate that covers all ``[start, end)`` ranges and can be pushed down to the Parquet reader.

    Only the widest gaps between ranges are excluded, so the predicate stays short for any number of ranges.
    """
    ranges = sorted(ranges)
    starts = [start for start, _ in ranges]
    ends = list(accumulate((end for _, end in ranges), max))
    gaps = {
        index: start - end
        for index, (start, end) in enumerate(zip(starts[1:], ends), 1)
        if start > end
    }
    splits = sorted(
        {
            0,
            *sorted(gaps, key=gaps.get, reverse=True)[: _MAX_PUSHDOWN_RANGES - 1],
            len(ranges),
        }
    )
    predicates = (
        expr(f"{time_col} >= {starts[lo]} AND {time_col} < {ends[hi - 1]}")
        for lo, hi in pairwise(splits)
    )
    return reduce(operator.or_, predicates, lit(False))


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if ``start`` is after ``end``."""
    return explode(when(_to_column(start) <= _to_column(end), sequence(start, end)))


def year_month(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring(_to_column(day).cast("string"), 1, 7)


def day_label(symbol: Column | str, day: Column | str) -> Column:
    """Return ``SYMBOL_YYYYMMDD``, the stem of a daily file's name."""
    return concat(symbol, lit("_"), replace(_to_column(day).cast("string"), lit("-")))


def interval_ms(interval: Column | str) -> Column:
    """Convert a bar interval such as ``15m`` or ``4H`` to milliseconds. Return null if it is invalid."""
    count = regexp_extract(interval, _INTERVAL_PATTERN, 1).try_cast("long")
    unit = lower(regexp_extract(interval, _INTERVAL_PATTERN, 2))
    ms_by_unit = create_map(*(lit(item) for pair in UNIT_MS.items() for item in pair))
    return when(count > 0, count * try_element_at(ms_by_unit, unit))


def bars_per_day(step_ms: Column | str) -> Column:
    """Return the number of complete bars in a day."""
    return floor(DAY_MS / _to_column(step_ms))
