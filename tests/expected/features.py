"""Reference implementations of the technical indicators, computed directly from their definitions."""

import math
from statistics import pstdev

from tests.expected.data import day_of, fields_of, drop_nulls, safe_divide

MA_WINDOWS = (5, 10, 20, 50, 200)
MOMENTUM_WINDOWS = (20, 50, 100, 200)


def column_values(rows, name="close"):
    return [getattr(row, name) for row in rows]


def subtract_series(values, others):
    return [
        None if value is None or other is None else value - other
        for value, other in zip(values, others)
    ]


def lag(values, rows=1):
    return ([None] * rows + values)[: len(values)]


def momentum(values, rows):
    return subtract_series(values, lag(values, rows))


def rolling_aggregate(values, rows, aggregate):
    windows = (values[max(0, end - rows) : end] for end in range(1, len(values) + 1))
    return [
        aggregate(window) if len(window) == rows and None not in window else None
        for window in windows
    ]


def sma(values, rows):
    return rolling_aggregate(values, rows, lambda window: math.fsum(window) / rows)


def exponential_smoothing(values, weight):
    smoothed, results = None, []
    for value in values:
        if value is not None:
            smoothed = (
                value if smoothed is None else (1 - weight) * smoothed + weight * value
            )
        results.append(None if value is None else smoothed)
    return results


def ema(values, span):
    return exponential_smoothing(values, 2 / (span + 1))


def macd(values, fast=12, slow=26):
    macd_line = subtract_series(ema(values, fast), ema(values, slow))
    return macd_line, ema(macd_line, 9)


def dmi(rows, textbook=False):
    high, low, close = (column_values(rows, name) for name in ("high", "low", "close"))
    ranges = zip(
        subtract_series(high, low),
        subtract_series(high, lag(close)),
        subtract_series(low, lag(close)),
    )
    true_range = [
        max(
            [*drop_nulls([bar_range]), *map(abs, drop_nulls(prev_close_diffs))],
            default=None,
        )
        for bar_range, *prev_close_diffs in ranges
    ]
    up_moves = momentum(high, 1)
    down_moves = subtract_series(lag(low), low) if textbook else momentum(low, 1)

    def compute_directional_movement(moves, others):
        return [
            a if a is not None and b is not None and a > b and a > 0 else 0.0
            for a, b in zip(moves, others)
        ]

    directional_moves = compute_directional_movement(
        up_moves, down_moves
    ), compute_directional_movement(down_moves, up_moves)
    atr = exponential_smoothing(true_range, 1 / 14)
    plus_di, minus_di = (
        [
            safe_divide(100 * a, b)
            for a, b in zip(exponential_smoothing(dm, 1 / 14), atr)
        ]
        for dm in directional_moves
    )
    dx = [
        None if a is None else safe_divide(100 * abs(a - b), a + b)
        for a, b in zip(plus_di, minus_di)
    ]
    return (
        true_range,
        atr,
        *directional_moves,
        plus_di,
        minus_di,
        dx,
        exponential_smoothing(dx, 1 / 14),
    )


def compute_standard_features(rows):
    close = column_values(rows)
    dmi_columns = dmi(rows)
    return {
        **{f"SMA_{n}": sma(close, n) for n in MA_WINDOWS},
        **{f"EMA_{n}": ema(close, n) for n in MA_WINDOWS},
        **{f"MMT_{n}": momentum(close, n) for n in MOMENTUM_WINDOWS},
        **dict(zip(["MACD_1226", "ema9_MACD_1226"], macd(close))),
        **{
            "plus_DM": dmi_columns[2],
            "minus_DM": dmi_columns[3],
            "ADX": dmi_columns[7],
        },
    }


def trailing_stop(closes):
    trend, extreme, reversals = "up", closes[0], 0
    for close in closes:
        if trend == "up" and close < 0.99 * extreme:
            trend = "down"
            extreme = close
            reversals = reversals + 1
        elif trend == "down" and close > 1.01 * extreme:
            trend = "up"
            extreme = close
            reversals = reversals + 1
        else:
            extreme = max(extreme, close) if trend == "up" else min(extreme, close)
        yield trend, extreme, (0.99 if trend == "up" else 1.01) * extreme, reversals


def build_candle_rows(series, compute_columns):
    for symbol, rows in series.items():
        for row, *values in zip(rows, *compute_columns(rows)):
            yield symbol, row.open_time, *values


def standard_features(data):
    for symbol, rows in data.series.items():
        for row, *values in zip(rows, *compute_standard_features(rows).values()):
            yield symbol, *fields_of(row), *values


def simple_moving_average(data):
    column_windows = (("close", 20), ("close", 1440), ("volume", 20))
    return build_candle_rows(
        data.series,
        lambda rows: [sma(column_values(rows, name), n) for name, n in column_windows],
    )


def exponential_moving_average(data):
    column_spans = (("close", 20), ("close", 1000), ("volume", 20))
    return build_candle_rows(
        data.series,
        lambda rows: [ema(column_values(rows, name), n) for name, n in column_spans],
    )


def price_momentum(data):
    column_lags = (("close", 1), ("close", 20), ("close", 1440), ("volume", 20))
    return build_candle_rows(
        data.series,
        lambda rows: [
            momentum(column_values(rows, name), n) for name, n in column_lags
        ],
    )


def macd_signal(data):
    return build_candle_rows(
        data.series,
        lambda rows: [*macd(column_values(rows)), *macd(column_values(rows), 5, 35)],
    )


def dmi_adx(data):
    return build_candle_rows(data.series, dmi)


def dmi_textbook(data):
    return build_candle_rows(data.series, lambda rows: dmi(rows, textbook=True))


def chained_features(data):
    def compute_chain(rows):
        momentum_values = momentum(column_values(rows), 10)
        ema_values = ema(momentum_values, 5)
        sma_values = sma(ema_values, 20)
        return (
            column_values(rows),
            momentum_values,
            ema_values,
            sma_values,
            momentum(sma_values, 3),
        )

    return build_candle_rows(data.series, compute_chain)


def feed_window_features(data):
    for feed in data.feeds:
        rows = data.series.get(feed.symbol, []) if feed.usable else []
        indicator_specs = (
            ("SMA", sma, feed.ma_windows),
            ("EMA", ema, feed.ma_windows),
            ("MMT", momentum, feed.momentum_windows),
        )
        for prefix, indicator, windows in indicator_specs if rows else ():
            for n in set(windows):
                for row, value in zip(rows, indicator(column_values(rows), n)):
                    yield feed.symbol, row.open_time, f"{prefix}_{n}", value


def custom_feature_rsi(data):
    def compute_rsi(rows):
        changes = momentum(column_values(rows), 1)
        avg_gain, avg_loss = (
            exponential_smoothing(
                [change and max(sign * change, 0.0) for change in changes], 1 / 14
            )
            for sign in (1, -1)
        )
        return (
            avg_gain,
            avg_loss,
            [
                None if a is None else safe_divide(100 * a, a + b)
                for a, b in zip(avg_gain, avg_loss)
            ],
        )

    return build_candle_rows(data.series, compute_rsi)


def volatility_bands(data):
    def compute_bands(rows):
        means = sma(column_values(rows), 20)
        stddevs = rolling_aggregate(column_values(rows), 20, pstdev)
        upper, lower = (
            subtract_series(
                means, [stddev and -2 * sign * stddev for stddev in stddevs]
            )
            for sign in (1, -1)
        )
        return (
            means,
            upper,
            lower,
            rolling_aggregate(column_values(rows, "high"), 20, max),
            rolling_aggregate(column_values(rows, "low"), 20, min),
        )

    return build_candle_rows(data.series, compute_bands)


def intraday_vwap(data):
    for symbol, rows in data.series.items():
        day = volume = quote_volume = taker_buy_volume = None
        for row in rows:
            if day != day_of(row.open_time):
                day = day_of(row.open_time)
                volume = 0.0
                quote_volume = 0.0
                taker_buy_volume = 0.0
            if (
                None not in (row.volume, row.quote_volume, row.taker_buy_base)
                and row.volume > 0
            ):
                volume = volume + row.volume
                quote_volume = quote_volume + row.quote_volume
                taker_buy_volume = taker_buy_volume + row.taker_buy_base
            yield symbol, row.open_time, volume, safe_divide(
                quote_volume, volume
            ), safe_divide(taker_buy_volume, volume)


def trailing_stop_trend(data):
    return build_candle_rows(
        data.priced, lambda rows: zip(*trailing_stop(column_values(rows)))
    )
