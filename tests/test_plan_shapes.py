"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.expected.data import YESTERDAY
from tests.helpers import get_physical_plan
from wickwork.plans import features
from wickwork.sources.raw_store import CandleTable
from wickwork.sources.tables import ParquetTableFolder


def test_standard_features_use_one_shuffle_one_sort_and_one_python_stage(spark, odd):
    plan = get_physical_plan(features.standard_features(spark, odd.folder))
    assert [
        plan.count(f"- {operator} ")
        for operator in ("Exchange", "Sort", "MapInArrow", "Window")
    ] == [1, 1, 1, 4]


@pytest.mark.parametrize(
    "query",
    [
        features.simple_moving_average,
        features.price_momentum,
        features.volatility_bands,
    ],
)
def test_window_features_run_entirely_in_jvm(spark, odd, query):
    assert not re.search(
        "Arrow|Python|Pandas", get_physical_plan(query(spark, odd.folder))
    )


def test_feature_scan_prunes_unused_columns(spark, odd):
    plan = get_physical_plan(features.macd_signal(spark, odd.folder))
    assert (
        "ReadSchema: struct<write_seq:bigint,symbol:string,open_time:bigint,close:double>"
        in plan
    )


def test_long_series_is_partitioned_by_block(strained, odd):
    plan = get_physical_plan(features.price_momentum(strained, odd.folder))
    assert re.search(r"hashpartitioning\(symbol#\d+, _block#", plan)


def test_date_range_filter_is_pushed_down_to_parquet(spark, odd):
    plan = get_physical_plan(
        CandleTable(ParquetTableFolder(spark, odd.folder).candles).versions([YESTERDAY])
    )
    assert "GreaterThanOrEqual(open_time" in plan
