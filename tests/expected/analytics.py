"""Expected results for signals, risk metrics, market reports and deterministic models."""

import math
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import numpy as np

from tests.expected.data import HOUR, day_of, group_by_key, drop_nulls
from tests.expected.features import (
    MA_WINDOWS,
    MOMENTUM_WINDOWS,
    column_values,
    dmi,
    ema,
    lag,
    macd,
    momentum,
    sma,
    compute_standard_features,
)


def group_by_day(rows):
    return group_by_key(rows, lambda row: day_of(row.open_time))


def find_crossovers(differences, tolerances):
    sides = [
        (i, diff > 0)
        for i, diff in enumerate(differences)
        if diff is not None and abs(diff) > tolerances[i]
    ]
    return [
        current for previous, current in pairwise(sides) if previous[1] != current[1]
    ]


def relative_signals(closes, indicator_specs):
    baselines = {
        f"{prefix}_{n}": indicator(closes, n)
        for prefix, indicator, windows in indicator_specs
        for n in windows
    }
    return {
        name: [
            baseline and close / baseline - 1 for close, baseline in zip(closes, values)
        ]
        for name, values in baselines.items()
    }


def hourly_returns(data):
    closes = {
        symbol: {row.open_time // HOUR: row.close for row in rows}
        for symbol, rows in data.priced.items()
    }
    return {
        symbol: {
            hour: math.log(close / hourly_closes[hour - 1])
            for hour, close in hourly_closes.items()
            if hour - 1 in hourly_closes
        }
        for symbol, hourly_closes in closes.items()
    }


def most_traded_symbols(data, returns, count):
    eligible = [symbol for symbol in returns if len(returns[symbol]) >= 24]
    return sorted(
        eligible,
        key=lambda symbol: (
            -sum(drop_nulls(column_values(data.series[symbol], "num_trades"))),
            symbol,
        ),
    )[:count]


def align_returns(returns, other):
    common_hours = returns.keys() & other.keys()
    return np.array([returns[hour] for hour in common_hours]), np.array(
        [other[hour] for hour in common_hours]
    )


def pearson(xs, ys):
    return float(np.corrcoef(xs, ys)[0, 1]) if np.ptp(xs) and np.ptp(ys) else None


def multi_timeframe_features(data):
    for symbol, series in data.series.items():
        hourly_features = (None, None, None)
        for hour, rows in group_by_key(
            series, lambda row: row.open_time // HOUR
        ).items():
            yield from (
                (symbol, row.open_time, row.close, *hourly_features) for row in rows
            )
            if closes := drop_nulls(column_values(rows)):
                hourly_features = (
                    hour * HOUR,
                    closes[-1],
                    ema([hourly_features[2], closes[-1]], 20)[-1],
                )


def ma_crossovers(data):
    for symbol, rows in data.series.items():
        fast, slow = sma(column_values(rows), 50), sma(column_values(rows), 200)
        spreads = [None if b is None else a - b for a, b in zip(fast, slow)]
        for i, is_above in find_crossovers(
            spreads, [1e-9 * abs(value or 0) for value in slow]
        ):
            yield symbol, rows[i].open_time, "golden" if is_above else "death", rows[
                i
            ].close, fast[i], slow[i]


def macd_cross_returns(data):
    for symbol, rows in data.priced.items():
        closes = column_values(rows)
        for i, is_above in find_crossovers(
            [a - b for a, b in zip(*macd(closes))], [1e-9 * close for close in closes]
        ):
            forward_returns = (
                closes[i + n] / closes[i] - 1 if i + n < len(rows) else None
                for n in (5, 20)
            )
            yield symbol, rows[i].open_time, (
                "bullish" if is_above else "bearish"
            ), closes[i], *forward_returns


def trend_episodes(data):
    for symbol, rows in data.series.items():
        for is_trending, run in groupby(
            zip(rows, dmi(rows)[-1]), lambda pair: (pair[1] or 0) >= 25
        ):
            episode_rows, adx_values = zip(*run)
            if is_trending and len(episode_rows) >= 14:
                first, last = episode_rows[0], episode_rows[-1]
                change = momentum([first.close, last.close], 1)[-1]
                yield symbol, first.open_time, last.open_time, len(episode_rows), max(
                    adx_values
                ), change, last is rows[-1]


def latest_feature_screen(data):
    screen = []
    for symbol, rows in data.series.items():
        if priced_indices := [i for i, row in enumerate(rows) if row.close is not None]:
            latest_idx, indicators = priced_indices[-1], compute_standard_features(rows)
            features = [
                indicators[name][latest_idx]
                for name in ("SMA_200", "EMA_50", "MMT_20", "ADX")
            ]
            base_close = lag(column_values(rows), 20)[latest_idx] or 0
            screen.append(
                (
                    symbol,
                    rows[latest_idx].open_time,
                    rows[latest_idx].close,
                    *features,
                    features[2] / base_close if base_close > 0 else None,
                )
            )
    ranked = sorted((-row[-1], row[0]) for row in screen if row[-1] is not None)
    ranks = {symbol: rank for rank, (_, symbol) in enumerate(ranked, 1)}
    return [(*row, ranks.get(row[0])) for row in screen]


def daily_top_movers(data):
    moves = []
    for symbol, rows in data.priced.items():
        closes = {day_of(row.open_time): row.close for row in rows}
        for day, close in closes.items():
            if change := close / closes.get(day - timedelta(1), close) - 1:
                moves.append(
                    (
                        day,
                        "gainer" if change > 0 else "loser",
                        -abs(change),
                        symbol,
                        close,
                        change,
                    )
                )
    for key, ranked_moves in group_by_key(sorted(moves), lambda move: move[:2]).items():
        yield from (
            (*key, rank, *move[3:]) for rank, move in enumerate(ranked_moves[:10], 1)
        )


def market_breadth(data):
    daily_flags, advance_decline_line = {}, 0
    for symbol, rows in data.series.items():
        for row, mean, change in zip(
            rows, sma(column_values(rows), 50), momentum(column_values(rows), 20)
        ):
            is_above = mean is not None and row.close - mean > 1e-9 * abs(mean)
            is_rising = (change or 0) > 0
            is_falling = (change or 0) < 0
            daily_flags[day_of(row.open_time), symbol] = (
                1,
                mean is not None,
                is_above,
                is_rising,
                is_falling,
            )
    for day, keys in group_by_key(sorted(daily_flags), lambda key: key[0]).items():
        counts = [sum(flags) for flags in zip(*map(daily_flags.get, keys))]
        advance_decline_line += counts[3] - counts[4]
        yield day, *counts, advance_decline_line


def max_drawdown(data):
    for symbol, rows in data.priced.items():
        closes = column_values(rows)
        drawdowns = [
            1 - close / peak
            for close, peak in zip(closes, np.maximum.accumulate(closes).tolist())
        ]
        trough_idx = drawdowns.index(max(drawdowns))
        peak = max(closes[: trough_idx + 1])
        recovery_time = next(
            (row.open_time for row in rows[trough_idx + 1 :] if row.close >= peak), None
        )
        yield symbol, drawdowns[trough_idx], rows[
            closes.index(peak)
        ].open_time, peak, rows[trough_idx].open_time, recovery_time


def realized_volatility(data):
    for symbol, series in data.priced.items():
        closes_by_day = {
            day: column_values(rows)
            for day, rows in group_by_day(series).items()
            if len(rows) > 1
        }
        variances = {
            day: sum(math.log(b / a) ** 2 for a, b in pairwise(closes))
            for day, closes in closes_by_day.items()
        }
        for day, variance in variances.items():
            week_variances = drop_nulls(
                variances.get(day - timedelta(n)) for n in range(7)
            )
            yield symbol, day, len(closes_by_day[day]) - 1, math.sqrt(
                variance
            ), math.sqrt(sum(week_variances) / len(week_variances)), len(week_variances)


def benchmark_betas(data):
    returns = hourly_returns(data)
    for benchmark in most_traded_symbols(data, returns, 5):
        for symbol in returns.keys() - {benchmark}:
            symbol_returns, benchmark_returns = align_returns(
                returns[symbol], returns[benchmark]
            )
            if len(symbol_returns) >= 24:
                beta = (
                    float(
                        np.cov(symbol_returns, benchmark_returns)[0, 1]
                        / np.var(benchmark_returns, ddof=1)
                    )
                    if np.ptp(benchmark_returns)
                    else None
                )
                yield symbol, benchmark, len(symbol_returns), pearson(
                    symbol_returns, benchmark_returns
                ), beta


def co_movement_groups(data):
    returns = hourly_returns(data)
    components = {
        symbol: {symbol} for symbol in most_traded_symbols(data, returns, 500)
    }
    degrees = dict.fromkeys(components, 0)
    for left, right in combinations(list(components), 2):
        xs, ys = align_returns(returns[left], returns[right])
        if len(xs) >= 24 and (pearson(xs, ys) or 0) >= 0.7:
            degrees[left], degrees[right], merged = (
                degrees[left] + 1,
                degrees[right] + 1,
                components[left] | components[right],
            )
            components.update(dict.fromkeys(merged, merged))
    return [
        (symbol, min(component), len(component), degrees[symbol])
        for symbol, component in components.items()
    ]


def feature_profile(data):
    for symbol, rows in data.series.items():
        for name, values in compute_standard_features(rows).items():
            first_valid_idx = next(
                (i for i, value in enumerate(values) if value is not None), None
            )
            post_warmup_stats = (
                (None, 0)
                if first_valid_idx is None
                else (
                    rows[first_valid_idx].open_time,
                    values[first_valid_idx:].count(None),
                )
            )
            min_max = (
                aggregate(drop_nulls(values), default=None) for aggregate in (min, max)
            )
            yield symbol, name, len(rows), values.count(
                None
            ), *post_warmup_stats, *min_max


def window_sweep(data):
    indicator_specs = (
        ("SMA", sma, MA_WINDOWS),
        ("EMA", ema, MA_WINDOWS),
        ("MMT", lag, MOMENTUM_WINDOWS),
    )
    for symbol, rows in data.priced.items():
        closes = column_values(rows)
        forward_returns = [
            future_close / close - 1 for close, future_close in zip(closes, closes[5:])
        ]
        for name, signals in relative_signals(closes, indicator_specs).items():
            if (
                len(
                    pairs := [
                        pair
                        for pair in zip(signals, forward_returns)
                        if pair[0] is not None
                    ]
                )
                >= 30
            ):
                xs, ys = zip(*pairs)
                yield symbol, name, len(pairs), (
                    pearson(xs, ys) if min(np.std(xs), np.std(ys)) >= 1e-9 else None
                )


def warmup_drift(data):
    for symbol, series in data.series_where(lambda row: row.close is not None).items():
        ema_by_time = dict(
            zip(column_values(series, "open_time"), ema(column_values(series), 200))
        )
        rows_by_day = group_by_day(series)
        for day, (first, *_) in rows_by_day.items():
            warmup_closes = column_values(rows_by_day.get(day - timedelta(1), []))
            full_history_ema = ema_by_time[first.open_time]
            restarted_ema = ema([*warmup_closes, first.close], 200)[-1]
            has_drifted = abs(restarted_ema - full_history_ema) > 1e-4 * abs(
                full_history_ema
            )
            yield symbol, day, first.open_time, len(
                warmup_closes
            ), full_history_ema, restarted_ema, has_drifted


def symbol_autoregression(data):
    for symbol, rows in data.priced.items():
        returns = np.array(
            [10_000 * math.log(b / a) for a, b in pairwise(column_values(rows))]
        )
        if len(targets := returns[3:]) >= 50:
            lagged_returns = np.column_stack(
                [returns[2:-1], returns[1:-2], returns[:-3]]
            )
            weights = np.linalg.lstsq(
                np.vstack([lagged_returns, np.eye(3)]), np.append(targets, [0, 0, 0])
            )[0]
            yield symbol, len(targets), *weights.tolist(), math.sqrt(
                np.mean((targets - lagged_returns @ weights) ** 2)
            )


def indicator_components(data):
    indicator_specs = (("SMA", sma, MA_WINDOWS), ("MMT", lag, MOMENTUM_WINDOWS))
    points_by_symbol = (
        list(zip(*relative_signals(column_values(rows), indicator_specs).values()))[
            200:
        ]
        for rows in data.priced.values()
    )
    points = np.array([point for points in points_by_symbol for point in points])
    if len(points) >= 10 and np.ptp(points, axis=0).all():
        eigenvectors, variances, _ = np.linalg.svd(np.corrcoef(points.T))
        for component, eigenvector in enumerate(eigenvectors.T[:3], 1):
            loadings = (
                eigenvector
                if eigenvector[np.abs(eigenvector).argmax()] > 0
                else -eigenvector
            )
            for name, loading in zip(
                relative_signals([], indicator_specs), loadings.tolist()
            ):
                yield component, name, float(variances[component - 1]) / 9, loading


def strategy_backtest(data):
    for symbol, rows in data.priced.items():
        closes = column_values(rows)
        for fast, slow in combinations(MA_WINDOWS, 2):
            is_long = False
            trades = 0
            long_bars = 0
            equity = 1.0
            peak = 1.0
            min_equity_ratio = 1.0
            for prev_close, close, fast_sma, slow_sma in zip(
                [None, *closes], closes, sma(closes, fast), sma(closes, slow)
            ):
                equity *= close / prev_close if is_long else 1
                if is_long != (
                    slow_sma is not None and fast_sma - slow_sma > 1e-9 * slow_sma
                ):
                    is_long = not is_long
                    trades = trades + 1
                    equity = equity * 0.999
                long_bars = long_bars + is_long
                peak = max(peak, equity)
                min_equity_ratio = min(min_equity_ratio, equity / peak)
            yield symbol, fast, slow, trades, long_bars, equity, min_equity_ratio, closes[
                -1
            ] / closes[
                0
            ]
