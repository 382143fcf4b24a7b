"""Checks for approximate or nondeterministic queries: sketches against exact values, models against baselines."""

import math
from bisect import bisect_left, bisect_right
from itertools import pairwise

import numpy as np

from tests.compare import assert_same_rows
from tests.expected.analytics import group_by_day
from tests.expected.data import list_feed_days, day_of, group_by_key, symbol_day
from tests.expected.features import column_values, sma
from tests.expected.quality import broken_rules

# With fewer held-out rows than this, a model may underperform its baseline by chance.
MIN_EVALUATION_ROWS = 2000


def assert_quantiles(values, quantiles, estimates):
    sorted_values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip(quantiles, estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.002 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def split(examples_by_symbol):
    splits = [(examples, 4 * len(examples) // 5) for examples in examples_by_symbol]
    return [row for rows, train_size in splits for row in rows[:train_size]], [
        row for rows, train_size in splits for row in rows[train_size:]
    ]


def within_cluster_sum_of_squares(clusters):
    return sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum()
        for cluster in clusters
        if len(cluster)
    )


def return_quantiles(data, result):
    returns = {
        symbol: [b / a - 1 for a, b in pairwise(column_values(rows))]
        for symbol, rows in data.priced.items()
    }
    assert_same_rows(
        [row[:2] for row in result],
        [(symbol, len(values)) for symbol, values in returns.items() if values],
    )
    for symbol, _, *estimates in result:
        assert_quantiles(returns[symbol], (0.01, 0.05, 0.5, 0.95, 0.99), estimates)


def delivery_delay_quantiles(data, result):
    messages_by_day = group_by_key(
        (row for row in data.messages if row.closed), lambda row: day_of(row.time)
    )
    delays = {
        day: [row.time - row.candle.close_time for row in rows]
        for day, rows in messages_by_day.items()
    }
    expected = [(day, len(values), max(values)) for day, values in delays.items()]
    assert_same_rows([(*row[:2], row[-1]) for row in result], expected)
    for day, _, *estimates, _ in result:
        assert_quantiles(delays[day], (0.5, 0.95, 0.99), estimates)


def store_size_estimate(data, result):
    rows_by_scope = group_by_key(
        data.candles, lambda row: f"{day_of(row.open_time):%Y-%m}"
    )
    rows_by_scope |= group_by_key(data.candles, lambda row: "*")
    assert_same_rows(
        [row[:2] for row in result],
        [(scope, len(rows)) for scope, rows in rows_by_scope.items()],
    )
    for scope, _, *estimates in result:
        keys = {(row.symbol, row.open_time) for row in rows_by_scope[scope]}
        for estimate, exact in zip(estimates, [len(dict(keys)), len(keys)]):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def next_bar_direction(data, result):
    def build_examples(rows):
        triples = zip(rows, rows[20:], rows[21:])
        return [
            (
                row.symbol,
                row.open_time,
                next_row.close > row.close,
                np.sign(row.close - lagged_row.close),
            )
            for lagged_row, row, next_row in triples
            if next_row.close != row.close
        ]

    def log_loss(predictions):
        return np.mean(
            [
                -math.log(probability if label else 1 - probability)
                for label, probability in predictions
            ]
        )

    train_rows, test_rows = split(map(build_examples, data.priced.values()))
    assert_same_rows([row[:3] for row in result], [row[:3] for row in test_rows])
    assert all(0 < row[3] < 1 for row in result)
    if len(result) >= MIN_EVALUATION_ROWS:
        labels_by_sign = {
            sign: [row[2] for row in train_rows if row[3] == sign]
            for sign in (-1, 0, 1)
        }
        up_probabilities = {
            sign: (sum(labels) + 1) / (len(labels) + 2)
            for sign, labels in labels_by_sign.items()
        }
        baseline_loss = log_loss(
            (row[2], up_probabilities[row[3]]) for row in test_rows
        )
        assert log_loss(row[2:] for row in result) <= baseline_loss + 0.002


def bar_range_forecast(data, result):
    def has_valid_prices(row):
        return (
            None not in (row.high, row.low, row.close)
            and row.close > 0
            and row.high >= row.low > 0
        )

    def build_examples(rows):
        ranges = [(row.high - row.low) / row.close for row in rows]
        return [
            (row.symbol, row.open_time, *pair)
            for row, *pair in zip(rows[19:], ranges[20:], sma(ranges, 20)[19:])
        ]

    assert_same_rows(
        [row[:4] for row in result],
        split(map(build_examples, data.series_where(has_valid_prices).values()))[1],
    )
    assert all(0 <= row[4] < math.inf for row in result)
    if len(result) >= MIN_EVALUATION_ROWS:
        assert sum(abs(row[4] - row[2]) for row in result) <= 1.02 * sum(
            abs(row[3] - row[2]) for row in result
        )


def market_regimes(data, result):
    daily_features = []
    for symbol, series in data.priced.items():
        for day, rows in group_by_day(series).items():
            if len(
                abs_changes := [abs(b - a) for a, b in pairwise(column_values(rows))]
            ) >= 10 and (path_length := sum(abs_changes)):
                net_change = rows[-1].close - rows[0].close
                daily_features.append(
                    (
                        symbol,
                        day,
                        net_change / path_length,
                        max(abs_changes) / path_length,
                        abs_changes.count(0) / len(abs_changes),
                    )
                )
    assert_same_rows([row[:5] for row in result], daily_features)
    assert {row[5] for row in result} <= {0, 1, 2, 3}
    if len(result) >= 100:
        points = np.array([row[2:5] for row in result])
        labels = np.array([row[5] for row in result])
        clusters = {label: points[labels == label] for label in set(labels)}
        distances = [
            ((points - members.mean(axis=0)) ** 2).sum(axis=1)
            for members in clusters.values()
        ]
        assert (
            np.mean(np.array(list(clusters))[np.argmin(distances, axis=0)] == labels)
            >= 0.95
        )
        assert within_cluster_sum_of_squares(
            clusters.values()
        ) <= within_cluster_sum_of_squares(
            np.array_split(points[points[:, 0].argsort()], 4)
        )


def candle_anomaly_scores(data, result):
    valid_series = data.series_where(lambda row: not broken_rules(row))
    keys = [
        (row.symbol, row.open_time) for rows in valid_series.values() for row in rows
    ]
    assert_same_rows([row[:2] for row in result], keys)
    for *_, score, main_signal, is_anomaly in result:
        assert math.isfinite(score) and main_signal and is_anomaly == (score > 6)


def store_folder_audit(data, result):
    raw_partitions = group_by_key(data.current.values(), symbol_day)
    feature_files = data.parquet_days("features")
    expected = []
    for key in set(raw_partitions) | {
        (symbol, day)
        for symbol, feed in data.runnable.items()
        for day in list_feed_days(feed)
    }:
        raw_row_count = len(raw_partitions.get(key, []))
        feature_row_count = raw_row_count if key in feature_files else 0
        pending_stage = (
            "none" if feature_row_count else "features" if raw_row_count else "fetch"
        )
        expected.append(
            (
                *key,
                raw_row_count,
                feature_row_count,
                raw_row_count > 0,
                feature_row_count > 0,
                pending_stage,
            )
        )
    assert_same_rows(
        [(*row[:4], row[4] > 0, row[5] > 0, row[6]) for row in result], expected
    )
