"""Test how many times the jobs compute, shuffle and write their rows."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows, collect_rows
from tests.expected.data import DAY
from tests.helpers import list_data_files, get_physical_plan
from wickwork.operators.lookup import lookup_by_day
from wickwork.operators.versions import current_candles
from wickwork.plans import schedule
from wickwork.schema import CANDLE_KEY
from wickwork.sources.archive import read_archive
from wickwork.sources.day_table import DayTable
from wickwork.sources.raw_store import RawStore, to_store_schema
from wickwork.sources.tables import ParquetTableFolder


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of the last write to each path."""
    plans = {}

    def capture_plan(write_method):
        def wrapper(writer, path, *args, **kwargs):
            plans[path] = get_physical_plan(writer._df)
            write_method(writer, path, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plan(getattr(DataFrameWriter, name))
        )
    return plans


def make_second_bars_df(spark, num_symbols):
    symbol_expr = f"string(id % {num_symbols}) AS symbol"
    time_expr = f"id div {num_symbols} * 1000 AS open_time"
    return spark.range(86_400 * num_symbols).selectExpr(
        "DATE '1970-01-01' AS day", symbol_expr, time_expr, "rand(1) AS close"
    )


def test_replacing_a_symbol_day_does_not_shuffle_other_symbols(
    spark, tmp_path, written
):
    df = make_second_bars_df(spark, 5)
    table = DayTable(spark, str(tmp_path), df.drop("day").schema)
    table.replace(df)
    table.replace(df.filter("symbol = '0' AND open_time = 0"))
    assert dict(table.read().groupBy("symbol").count().collect()) == {
        "0": 1,
        **dict.fromkeys("1234", 86_400),
    }
    [staging_plan] = [plan for path, plan in written.items() if "/_stage-" in path]
    assert (
        "Exchange"
        not in staging_plan.partition("FileScan")[0] + written[table.folder.path]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_by_day_matches_join(strained, how):
    df = strained.range(300).selectExpr(
        "nullif(string(id % 3), '2') AS symbol", f"id * {DAY // 50} AS open_time"
    )
    lookup_df = df.filter(f"open_time < {3 * DAY // 2}").selectExpr(
        "*", "open_time + 1 AS found"
    )
    actual_df = lookup_by_day(df.union(df), lookup_df, CANDLE_KEY, how)
    joined_df = df.join(lookup_df, CANDLE_KEY, how)
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, 2 * joined_df.collect())
    )


def test_load_current_deduplicates_and_writes_with_one_shuffle(
    spark, odd, tmp_path, written
):
    store = RawStore(spark, str(tmp_path))
    candles_df = ParquetTableFolder(spark, odd.folder).candles
    store.load_current(candles_df)
    current_df = current_candles(candles_df)
    assert_same_rows(
        collect_rows(store.read().select(*current_df.columns)),
        collect_rows(current_df),
        tolerance=0,
    )
    assert written[store.parquet.folder.path].count("Exchange") == 1


def test_large_day_is_subpartitioned_by_symbol_within_buckets(strained, tmp_path):
    df = make_second_bars_df(strained, 12)
    table = DayTable(strained, str(tmp_path), df.drop("day").schema)
    assignments = (
        table.with_shares(df)
        .selectExpr("_share", "pmod(hash(symbol), 3)", "symbol")
        .distinct()
        .collect()
    )
    assert (
        len(assignments) == 12
        and len({subpartition for subpartition, *_ in assignments}) > table.buckets
    )
    assert all(
        subpartition % table.buckets == bucket
        for subpartition, bucket, _ in assignments
    )


def test_per_feed_features_are_written_without_a_shuffle(spark, odd, written):
    schedule.interval_lookback_features(spark, odd.folder)
    [plan] = [plan for plan in written.values() if "MapInArrow" in plan]
    assert "Exchange" not in plan.partition("MapInArrow")[0]


def test_evenly_spaced_timestamps_compress_well(spark, tmp_path):
    df = make_second_bars_df(spark, 1).drop("close")
    DayTable(spark, str(tmp_path), df.drop("day").schema).replace(df)
    assert (
        0
        < sum(path.stat().st_size for path in list_data_files(tmp_path, "1970-01-01"))
        < 10_000
    )


def test_parquet_archive_is_listed_and_read_on_executors(spark, tmp_path):
    for name in ("2025/AAA_20250102", "2025/notes", "_temporary/BBB_20250102"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(
            pa.table({"Open_Time": range(5000), "other": range(5000)}),
            tmp_path / f"{name}.parquet",
        )
    (tmp_path / "2025/CCC_20250102.parquet").touch()
    archive_df = read_archive(spark, str(tmp_path))
    actual = sorted(
        map(
            tuple,
            archive_df.select(
                "symbol", "day", "write_seq", "open_time", "close"
            ).collect(),
        )
    )
    assert actual == [("AAA", date(2025, 1, 2), i, i, None) for i in range(5000)]
    assert not [path for path in archive_df.inputFiles() if "AAA_" in path]


def test_read_joins_only_symbol_days_that_have_live_candles(strained, odd, tmp_path):
    store = RawStore(strained, str(tmp_path))
    candles_df = ParquetTableFolder(strained, odd.folder).candles
    keys_df = strained.range(80).selectExpr(
        "string(id % 2) AS symbol", "id AS open_time"
    )
    batch_df = keys_df.crossJoin(candles_df.drop(*CANDLE_KEY).limit(1))
    store.load(batch_df)
    live_df = batch_df.filter("symbol = '0' AND open_time < 60").drop("ignore")
    store.live.append(
        to_store_schema(live_df.selectExpr("*", "-7L AS ignore", "1L AS msg_seq"))
    )
    merged_df = store.read(measured=True)
    assert any(
        "_day#" in line and "LeftSemi" in line
        for line in get_physical_plan(merged_df).splitlines()
    )
    actual = sorted((row.open_time, row.ignore == -7) for row in merged_df.collect())
    assert actual == [
        (open_time, open_time % 2 == 0 and open_time < 60) for open_time in range(80)
    ]
