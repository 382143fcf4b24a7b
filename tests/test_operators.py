"""Test that operators return correct results on skewed input and distribute the work across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead

from tests.compare import assert_same_rows, collect_rows
from tests.expected.features import macd
from tests.helpers import make_candles_df, get_physical_plan
from tests.odd_tables import make_candle
from wickwork.features import Macd
from wickwork.operators.blocks import BLOCK_COLUMN
from wickwork.operators.lookup import find_hot_keys, lookup
from wickwork.operators.numbering import number_rows
from wickwork.operators.series import RunningAggregate, Series, candle_series
from wickwork.operators.versions import keep_latest_version


def make_skewed_df(session, num_rows=900):
    """Build a DataFrame in which a third of the rows have the symbol HOT."""
    return session.range(num_rows).selectExpr(
        "if(id % 3 = 0, 'HOT', string(id % 40)) AS symbol", "id AS open_time"
    )


def max_block_row_count(series):
    return (
        series.long.rows.groupBy("symbol", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_find_hot_keys_returns_only_dominant_key(spark, strained):
    assert find_hot_keys(make_skewed_df(spark), ["symbol"]) is None
    assert collect_rows(find_hot_keys(make_skewed_df(strained), ["symbol"]).table) == [
        ("HOT", 300)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_table_uses_salted_join(strained, how):
    df = make_skewed_df(strained)
    lookup_df = (
        df.select("symbol")
        .distinct()
        .filter("symbol <> '7'")
        .withColumn("length", F.length("symbol"))
    )
    joined_df = lookup(df, lookup_df, ["symbol"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "symbol", how))
    )


@pytest.mark.parametrize("keys", [[], ["symbol"]])
def test_number_rows_matches_window_row_number(spark, keys):
    df = make_skewed_df(spark)
    row_number_expr = f"row_number() OVER ({'PARTITION BY symbol' if keys else ''} ORDER BY open_time DESC)"
    numbered_df = number_rows(df, keys, [desc("open_time")], "place")
    assert_same_rows(
        collect_rows(numbered_df), collect_rows(df.selectExpr("*", row_number_expr))
    )


def test_duplicates_are_dropped_before_shuffle(spark):
    plan = get_physical_plan(
        keep_latest_version(make_skewed_df(spark), ["symbol"], "open_time")
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("time", ["id", "id * 60000", "id * id * 100000 - 999999999"])
def test_blocks_are_balanced_regardless_of_series_density(strained, time):
    series = Series.of(
        strained.range(600).selectExpr("'HOT' AS symbol", f"{time} AS open_time")
    )
    assert max_block_row_count(series) <= 1.5 * series.long.size < 600 / 8


def test_many_versions_of_one_key_do_not_skew_blocks(strained):
    versions_df = strained.range(3000).selectExpr(
        "'HOT' AS symbol", "least(id, 99) AS open_time", "id", "id AS version"
    )
    series = Series.of(versions_df, version="version")
    assert max_block_row_count(series) <= 1.5 * series.long.size < 3000 / 8
    assert_same_rows(
        collect_rows(series.to_frame()),
        [("HOT", time, 2999 if time == 99 else time) for time in range(100)],
    )


def test_non_hot_series_is_scanned_in_batches(strained):
    lengths = [1, 47, 48, 49, 96, 97, 130, 2, 3, 111] * 3
    bars_by_symbol = {
        f"S{i}": [make_candle(time, 1.0 + time % 11) for time in range(length)]
        for i, length in enumerate(lengths)
    }
    series = candle_series(make_candles_df(strained, **bars_by_symbol), "close")
    assert series.long is None

    closes = [1.0 + time % 11 for time in range(max(lengths))]
    values = list(zip(closes, *macd(closes)))
    expected = [
        (symbol, time, *values[time])
        for symbol, bars in bars_by_symbol.items()
        for time in range(len(bars))
    ]
    assert_same_rows(collect_rows(series.scan([Macd()]).to_frame()), expected)


def test_windows_span_multiple_blocks_and_skip_filtered_rows(strained):
    df = strained.range(500).selectExpr("'HOT' AS symbol", "id * id AS open_time", "id")
    series = Series.of(df, where=~col("id").between(200, 219)).windowed(
        lambda window: {
            "back": lag("id", 100).over(window),
            "ahead": lead("id", 70).over(window),
        },
        before=100,
        after=70,
    )
    totals = series.running(
        {
            "earlier": RunningAggregate.sum(col("id")),
            "later": RunningAggregate.max(-col("id"), backward=True),
        }
    )

    retained_ids = [value for value in range(500) if not 200 <= value <= 219]
    id_by_index = dict(enumerate(retained_ids))
    expected = [
        (
            value,
            id_by_index.get(i - 100),
            id_by_index.get(i + 70),
            sum(retained_ids[:i]),
            id_by_index.get(i + 1) and -id_by_index[i + 1],
        )
        for i, value in id_by_index.items()
    ]
    assert_same_rows(
        collect_rows(
            totals.to_frame().select("id", "back", "ahead", "earlier", "later")
        ),
        expected,
    )
