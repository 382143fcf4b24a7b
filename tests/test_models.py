"""Test the models on synthetic prices with a known structure."""

import math
import random

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.expected.data import HOUR
from tests.helpers import make_candles_df
from tests.odd_tables import MINUTE, START, make_candle, random_walk
from wickwork.analytics.comovement import cluster_by_correlation
from wickwork.models.anomalies import score_anomalies
from wickwork.models.direction import predict_direction
from wickwork.models.least_absolute import LinearModel, fit_least_absolute
from wickwork.models.regimes import cluster_days


def priced(returns, step=MINUTE):
    return [
        make_candle(START + i * step, 100 * math.exp(cum_return), step)
        for i, cum_return in enumerate(np.cumsum(returns))
    ]


def collect_predictions(spark, returns, model_path):
    return (
        predict_direction(make_candles_df(spark, A=priced(returns)), str(model_path))
        .orderBy("open_time")
        .collect()
    )


def test_direction_learns_persistent_trend_without_lookahead_bias(spark, tmp_path):
    rng, returns = random.Random(3), [0.001]
    for _ in range(1500):
        returns.append(
            math.copysign(
                rng.uniform(0.0005, 0.002), returns[-1] * (rng.random() - 0.15)
            )
        )
    predictions = collect_predictions(spark, returns, tmp_path / "model")
    assert np.mean([(row.p_up > 0.5) == row.went_up for row in predictions]) > 0.78

    perturbed_predictions = collect_predictions(
        spark, returns[:-100] + [-value for value in returns[-100:]], tmp_path / "other"
    )
    assert [row.p_up for row in perturbed_predictions[:-100]] == pytest.approx(
        [row.p_up for row in predictions[:-100]]
    )


def test_direction_handles_strictly_increasing_prices(spark, tmp_path):
    predictions = collect_predictions(spark, [0.01] * 60, tmp_path / "model")
    assert predictions and all(0.5 < row.p_up < 1 for row in predictions)


def test_least_absolute_model_is_robust_to_outliers_and_round_trips(spark, tmp_path):
    train_df = spark.range(1, 500).selectExpr(
        "double(id) AS x", "if(id % 20 = 0, 1e6, 2.0D * id) AS y"
    )
    model = fit_least_absolute(
        train_df, ["x"], "y", LinearModel({"x": 1.0}), least_error=1e-6
    )
    assert model.weights["x"] == pytest.approx(2, abs=1e-3)
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model


def test_regimes_recover_four_well_separated_clusters_of_unequal_size(spark):
    days_df = spark.range(200).selectExpr(
        "id", "int(id >= 35) + int(id >= 90) + int(id >= 160) AS kind"
    )
    features_df = days_df.selectExpr(
        "string(id) AS symbol",
        "DATE '2026-01-01' AS day",
        "kind / 2 - 0.8 + id % 5 / 100 AS direction",
        "kind % 2 / 2 AS jumpiness",
        "if(kind = 0, 0.9D, 0.1D) AS stillness",
        "kind",
    )
    pairs = set(collect_rows(cluster_days(features_df).select("kind", "regime")))
    assert len(pairs) == len({regime for _, regime in pairs}) == 4


def test_anomalies_include_multivariate_outliers(spark):
    rng = random.Random(5)
    candles = random_walk(rng, START, MINUTE, 600, price=1000.0)
    for candle in candles:
        candle["num_trades"] = round(20 * candle["volume"] * rng.uniform(0.95, 1.05))
    candles[100] |= {"volume": 45.0, "num_trades": 100}
    candles[200] |= {"high": 3 * candles[200]["high"]}
    candles[300] |= {"volume": -1.0}

    scores = score_anomalies(make_candles_df(spark, A=candles))
    flagged = {
        (row.open_time - START) // MINUTE: row.main_signal
        for row in scores.filter("is_anomaly").collect()
    }
    assert flagged == {100: "trade_count", 200: "bar_range"}
    assert scores.count() == len(candles) - 1


def test_correlation_clusters_are_transitive_across_time_chunks(spark):
    factors = np.random.default_rng(2).normal(0, 0.01, (10, 1500))
    correlated = {
        f"S{i}": priced(factors[i : i + 5].sum(axis=0), HOUR) for i in range(5)
    }
    clusters = cluster_by_correlation(
        make_candles_df(
            spark,
            **correlated,
            ALONE=priced(factors[9], HOUR),
            FLAT=priced([0] * 99, HOUR),
        )
    )
    singletons = [("ALONE", "ALONE", 1, 0), ("FLAT", "FLAT", 1, 0)]
    assert sorted(collect_rows(clusters)) == singletons + [
        (f"S{i}", "S0", 5, degree) for i, degree in enumerate([1, 2, 2, 2, 1])
    ]


def test_symbol_with_few_candles_is_scored_with_pooled_prior(spark):
    rng = random.Random(5)
    short_series = random_walk(rng, START, MINUTE, 8, price=1000.0)
    short_series[4] |= {"volume": 1e9}
    candles = make_candles_df(
        spark,
        A=random_walk(rng, START, MINUTE, 300),
        FEW=short_series,
        ONE=short_series[:1],
    )
    scores = score_anomalies(candles).filter("symbol <> 'A'").collect()
    assert len(scores) == 9 and all(math.isfinite(row.anomaly_score) for row in scores)
    top_anomaly = max(scores, key=lambda row: row.anomaly_score)
    assert (top_anomaly.open_time, top_anomaly.main_signal) == (
        START + 4 * MINUTE,
        "volume",
    )


def test_models_warn_only_when_fit_does_not_converge(spark, tmp_path, caplog):
    train_df = spark.range(1, 500).selectExpr(
        "double(id) AS x", "if(id % 20 = 0, 1e6, 2.0D * id) AS y"
    )
    features_df = train_df.selectExpr(
        "string(x) AS symbol",
        "current_date AS day",
        "x / 1e4 AS direction",
        "sin(x) AS jumpiness",
        "0D AS stillness",
    )
    candles = make_candles_df(
        spark, A=priced(np.random.default_rng(0).normal(0, 0.01, 300))
    )
    for max_iter, expected_warnings in ((200, 0), (1, 3)):
        fit_least_absolute(
            train_df, ["x"], "y", LinearModel({"x": 1.0}), 1e-6, max_passes=max_iter
        )
        cluster_days(features_df, max_iterations=max_iter)
        predict_direction(
            candles, str(tmp_path / str(max_iter)), max_iterations=max_iter
        )
        assert caplog.text.count("did not converge") == expected_warnings
