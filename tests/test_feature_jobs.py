"""Test the feature jobs against a raw store."""

import pytest
from pyspark.sql.functions import count, expr

from tests.compare import collect_rows
from tests.expected.data import DAY, HOUR, day_of
from tests.helpers import make_candles_df
from tests.odd_tables import START, make_candle
from wickwork.jobs.feed_features import FeedFeatureJob
from wickwork.sources.feeds import make_feeds
from wickwork.sources.raw_store import RawStore

DAYS = [day_of(START + days * DAY) for days in range(4)]


def make_hourly_candles(day_offset, num_days):
    return [
        make_candle(START + day_offset * DAY + hour * HOUR, 10.0 + hour % 7, HOUR)
        for hour in range(24 * num_days)
    ]


@pytest.fixture
def raw(spark, tmp_path):
    store = RawStore(spark, tmp_path / "raw")
    store.load(
        make_candles_df(spark, A=make_hourly_candles(0, 3), B=make_hourly_candles(2, 1))
    )
    return store


def test_each_feed_uses_its_own_windows_with_sufficient_lookback(spark, raw, tmp_path):
    raw.load(make_candles_df(spark, A=make_hourly_candles(-9, 9)))
    per_feed_windows = expr("if(symbol = 'A', array(200), array(2))")
    feeds_df = make_feeds(spark, ["A", "B"], "1h", DAYS[0], DAYS[3]).withColumn(
        "ma_windows", per_feed_windows
    )
    job = FeedFeatureJob(feeds_df, raw.root, tmp_path / "features")
    for _ in range(2):
        job.compute_days(raw.read([DAYS[2]]))
    sma_counts_df = (
        job.read()
        .filter("feature LIKE 'SMA%'")
        .groupBy("symbol", "feature")
        .agg(count("feature_value"))
    )
    assert sorted(collect_rows(sma_counts_df)) == [
        ("A", "SMA_200", 24),
        ("B", "SMA_2", 23),
    ]
