"""Reference implementations of the scheduled feature jobs."""

from datetime import timedelta

from tests.expected.data import (
    DAY,
    YESTERDAY,
    day_of,
    fields_of,
    group_by_key,
    drop_nulls,
    to_epoch_micros,
    symbol_day,
)
from tests.expected.features import (
    column_values,
    ema,
    momentum,
    sma,
    compute_standard_features,
)
from tests.expected.ingestion import pending_features, saved_days


def feature_rows(days, target_keys):
    for symbol, day in target_keys:
        candles = days.get((symbol, day - timedelta(1)), []) + days.get(
            (symbol, day), []
        )
        candles.sort(key=lambda row: row.open_time)
        for row, *values in zip(candles, *compute_standard_features(candles).values()):
            if symbol_day(row) == (symbol, day):
                yield symbol, day, *fields_of(row), *values


def current_candles_by_day(data):
    return group_by_key(data.current.values(), symbol_day)


def pending_days(data):
    return {(symbol, day) for symbol, day, *_ in pending_features(data)}


def filter_yesterday_keys(days):
    return {key for key in days if key[1] == YESTERDAY}


def feature_worklist(data):
    pending_files = sorted(
        (f"{row[0]}_{row[1]:%Y%m%d}.parquet", row) for row in pending_features(data)
    )
    return [
        (*row[:2], file_name, *row[2:], position)
        for position, (file_name, row) in enumerate(pending_files, 1)
    ]


def outdated_feature_days(data):
    raw_mtimes = {
        key: to_epoch_micros(file.modified_at)
        for key, file in data.parquet_days("raw").items()
    }
    for (symbol, day), file in data.parquet_days("features").items():
        computed_at = to_epoch_micros(file.modified_at)
        raw_mtime = raw_mtimes.get((symbol, day))
        if raw_mtime is None:
            yield symbol, day, "orphan", None
        elif (
            latest := max(
                raw_mtime, raw_mtimes.get((symbol, day - timedelta(1)), raw_mtime)
            )
        ) > computed_at:
            yield symbol, day, (
                "raw_changed" if raw_mtime > computed_at else "lookback_changed"
            ), latest - computed_at


def lookback_coverage(data):
    days = current_candles_by_day(data)
    max_window = {feed.symbol: feed.longest for feed in data.feeds if feed.usable}
    for (symbol, day), rows in days.items():
        if symbol in max_window:
            lookback = max_window[symbol] // 1440 + 1
            prior_counts = [
                len(days[key])
                for n in range(1, lookback + 1)
                if (key := (symbol, day - timedelta(n))) in days
            ]
            coverage = (
                len(rows),
                sum(prior_counts),
                len(prior_counts),
                sum(prior_counts) >= max_window[symbol],
            )
            yield symbol, day, max_window[symbol], lookback, day - timedelta(
                lookback
            ), *coverage


def lookback_expand(data):
    days = current_candles_by_day(data)
    for symbol, day in pending_days(data):
        for day_offset in (0, 1):
            for row in days.get((symbol, day - timedelta(day_offset)), []):
                yield symbol, day, row.open_time, row.close, day_offset > 0


def outdated_feature_refresh(data):
    return feature_rows(
        current_candles_by_day(data),
        [row[:2] for row in outdated_feature_days(data) if row[2] != "orphan"],
    )


def feature_catchup_job(data):
    return feature_rows(current_candles_by_day(data), pending_days(data))


def feature_incremental_job(data):
    return feature_rows(
        current_candles_by_day(data),
        filter_yesterday_keys(current_candles_by_day(data)),
    )


def nightly_feature_run(data):
    days = current_candles_by_day(data)
    pending = pending_days(data)
    feature_names = list(compute_standard_features([]))
    for key, rows in group_by_key(
        feature_rows(days, pending | filter_yesterday_keys(days)), lambda row: row[:2]
    ).items():
        latest_features = dict(zip(feature_names, rows[-1][-len(feature_names) :]))
        counts = len(rows), sum(None not in row[-len(feature_names) :] for row in rows)
        task = "incremental" if key[1] == YESTERDAY else "catchup"
        yield *key, task, key in pending, *counts, rows[-1][2], latest_features[
            "EMA_200"
        ], latest_features["ADX"]


def daily_run(data):
    ingested_days = saved_days(data)
    days = current_candles_by_day(data) | ingested_days
    return feature_rows(
        days, set(ingested_days) | pending_days(data) | filter_yesterday_keys(days)
    )


def corrected_feature_days(data):
    incoming = {
        (row.symbol, row.open_time): row
        for page in data.pages
        for row in drop_nulls(page.rows or [])
    }
    unchanged = {
        key
        for key, row in data.current.items()
        if key in incoming and fields_of(row) == fields_of(incoming[key])
    }
    changed = {symbol_day(row) for key, row in incoming.items() if key not in unchanged}
    return changed | (
        {(symbol, day + timedelta(1)) for symbol, day in changed}
        & set(current_candles_by_day(data))
    )


def interval_lookback_features(data):
    for feed in (feed for feed in data.feeds if feed.step and feed.usable):
        series, lookback = (
            data.series.get(feed.symbol, []),
            feed.longest * feed.step // DAY + 1,
        )
        for day in {day_of(row.open_time) for row in series}:
            candles = [
                row
                for row in series
                if 0 <= (day - day_of(row.open_time)).days <= lookback
            ]
            features = {
                name: values
                for name, values in compute_standard_features(candles).items()
                if name[:3] not in "SMA EMA MMT"
            }
            features |= {
                f"SMA_{n}": sma(column_values(candles), n) for n in feed.ma_windows
            }
            features |= {
                f"EMA_{n}": ema(column_values(candles), n) for n in feed.ma_windows
            }
            features |= {
                f"MMT_{n}": momentum(column_values(candles), n)
                for n in feed.momentum_windows
            }
            for name, values in features.items():
                day_values = (
                    (row, value)
                    for row, value in zip(candles, values)
                    if day_of(row.open_time) == day
                )
                yield from (
                    (feed.symbol, day, row.open_time, lookback, name, value)
                    for row, value in day_values
                )
