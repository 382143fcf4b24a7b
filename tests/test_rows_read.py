"""Test how many times jobs scan their input and how they handle edge-case rows. All candles are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_rows
from tests.expected.data import DAY, HOUR, day_of, day_start_ms
from tests.helpers import frame, get_physical_plan, count_rows_read
from tests.odd_tables import MINUTE, START, make_candle, to_candle_rows
from wickwork.folders import materialize
from wickwork.functions.times import utc_day
from wickwork.jobs.feed_features import FeedFeatureJob
from wickwork.operators.blocks import compute_key_stats
from wickwork.operators.series import Series
from wickwork.schema import CANDLES_SCHEMA, DATE, STRING, SYMBOL_DAY, make_schema
from wickwork.sources.day_table import SPLIT_COLUMN, DayTable
from wickwork.sources.feeds import make_feeds
from wickwork.sources.raw_store import RawStore, to_store_schema

FIRST, SECOND = day_of(START), day_of(START + DAY)


def make_candles(num_days, step=MINUTE, close=10.0):
    return [
        make_candle(time, close, step)
        for time in range(START, START + num_days * DAY, step)
    ]


def materialize_candles(spark, rows):
    return materialize(frame(spark, rows, CANDLES_SCHEMA), "candles")


@pytest.mark.parametrize("days", [None, [FIRST, SECOND]])
def test_feed_features_scan_once_to_plan_and_once_to_compute(spark, tmp_path, days):
    rows = to_candle_rows({"A": make_candles(2)})
    job = FeedFeatureJob(
        make_feeds(spark, ["A"], "1m", FIRST, SECOND),
        materialize_candles(spark, rows),
        tmp_path,
    )
    requested_days = days and frame(
        spark,
        [{"symbol": "A", "day": day} for day in days],
        make_schema(symbol=STRING, day=DATE),
    )
    assert (
        count_rows_read(spark, lambda: job.compute_days(requested_days)) // len(rows)
        == 2
    )
    assert job.table.read().count() == len(rows)


def test_features_ignore_duplicates_and_candles_without_feed(spark, strained, tmp_path):
    rows = to_candle_rows(
        {"A": [*make_candles(2, HOUR), make_candle(START + 2 * DAY) | {"close": None}]}
    )
    unmatched_rows = [rows[0] | {"symbol": symbol} for symbol in (None, "", "B")]

    def compute_features(session, candles, subdir):
        feeds = make_feeds(session, ["A"], "1h", FIRST, SECOND)
        job = FeedFeatureJob(
            feeds, materialize_candles(session, candles), tmp_path / subdir
        )
        job.compute_days()
        return collect_rows(job.read())

    assert_same_rows(
        compute_features(strained, 2 * (rows + unmatched_rows), "odd"),
        compute_features(spark, rows, "plain"),
    )


def test_precomputed_key_stats_give_same_blocks_as_counting_rows(strained):
    df = materialize_candles(
        strained,
        to_candle_rows({"LONG": make_candles(5, HOUR), "SHORT": make_candles(1, HOUR)}),
    )
    key_stats = compute_key_stats(
        df.withColumn("day", utc_day("open_time")), SYMBOL_DAY
    )
    without_stats = Series.of(df)
    with_stats = Series.of(df, tally=key_stats)
    assert collect_rows(with_stats.short.select("symbol").distinct()) == [("SHORT",)]
    assert_same_rows(
        collect_rows(with_stats.long.frame()),
        collect_rows(without_stats.long.frame()),
        tolerance=0,
    )


def test_precomputed_key_stats_give_same_splits_as_counting_rows(spark, tmp_path):
    df = spark.range(60_000).selectExpr(
        "DATE '1970-01-01' AS day", "string(id % 12) AS symbol", "id AS open_time"
    )
    table = DayTable(spark, str(tmp_path), df.drop("day").schema)
    without_stats, with_stats = (
        dict(
            table.with_shares(df, tally=key_stats)
            .select("symbol", SPLIT_COLUMN)
            .distinct()
            .collect()
        )
        for key_stats in (None, compute_key_stats(df, SYMBOL_DAY))
    )
    assert with_stats == without_stats and len(set(without_stats.values())) > 1


def make_fetched_df(spark, file_type, **series):
    return to_store_schema(
        materialize_candles(spark, to_candle_rows(series)).drop("write_seq")
    ).withColumn("file_type", lit(file_type))


def test_replace_fetched_scans_other_symbols_only_to_stage_and_swap(spark, tmp_path):
    store = RawStore(spark, tmp_path)
    rows = to_candle_rows({"A": make_candles(2)})
    store.load(materialize_candles(spark, rows))
    fetched_df = make_fetched_df(spark, "parquet", B=make_candles(2, HOUR))
    assert (
        count_rows_read(spark, lambda: store.replace_fetched(fetched_df)) // len(rows)
        == 2
    )
    assert dict(store.read().groupBy("symbol").count().collect()) == {
        "A": len(rows),
        "B": 48,
    }


@pytest.mark.parametrize("day", [FIRST, date(1582, 10, 10)])
def test_only_symbol_days_moved_to_csv_are_removed_from_parquet(spark, tmp_path, day):
    store = RawStore(spark, tmp_path)
    exclusive_day_ms = day_start_ms(day)
    shared_day_ms = day_start_ms(day) + DAY
    rows = to_candle_rows(
        {"A": [make_candle(exclusive_day_ms, 1.0), make_candle(shared_day_ms, 2.0)]}
    )
    store.load(materialize_candles(spark, rows + 2 * [rows[1] | {"symbol": None}]))
    store.replace_fetched(make_fetched_df(spark, "csv"))
    store.replace_fetched(
        make_fetched_df(
            spark,
            "csv",
            A=[make_candle(exclusive_day_ms, 3.0), make_candle(shared_day_ms, 4.0)],
        )
    )
    assert collect_rows(store.parquet.read().select("symbol", "close")) == 2 * [
        (None, 2.0)
    ]
    assert sorted(collect_rows(store.csv.read().select("symbol", "close"))) == [
        ("A", 3.0),
        ("A", 4.0),
    ]


def test_measured_read_deduplicates_live_candles_once_and_matches_default_read(
    strained, tmp_path
):
    store = RawStore(strained, tmp_path)
    rows = to_candle_rows({"A": make_candles(1, HOUR), "": make_candles(1, DAY)})
    candles = materialize_candles(strained, 2 * [*rows, rows[0] | {"symbol": None}])
    store.load(candles)
    store.live.append(
        to_store_schema(
            candles.filter(f"open_time < {START + 20 * HOUR}").selectExpr(
                "*", "1L AS msg_seq"
            )
        )
    )
    measured_df = store.read(measured=True)
    assert "Window" not in get_physical_plan(measured_df)
    assert sorted(map(str, measured_df.collect())) == sorted(
        map(str, store.read().collect())
    )
