"""Test overwrite semantics and failure recovery for day tables, reports and archives."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.compare import assert_same_rows, collect_rows
from tests.expected.data import DAY, day_of
from tests.helpers import make_candles_df, list_data_files
from tests.odd_tables import START, make_candle
from wickwork.folders import CHECKPOINT_DIR, materialize
from wickwork.jobs.compaction import compact_store
from wickwork.jobs.transfer import export_candles, import_archive
from wickwork.operators.versions import current_candles
from wickwork.schema import CANDLE_FIELDS, FILE_TYPES
from wickwork.settings import BUCKET_BYTES, overridden
from wickwork.sources.archive import write_archive
from wickwork.sources.catalog import list_files
from wickwork.sources.day_table import DayTable
from wickwork.sources.raw_store import RawStore
from wickwork.sources.report_table import save_report

FIRST, SECOND, THIRD = (day_of(START + days * DAY) for days in range(3))


class SimulatedFailure(Exception):
    pass


def closes(table):
    return sorted(collect_rows(table.read().select("symbol", "day", "close")))


def make_two_day_store(spark, root):
    store = RawStore(spark, root)
    bars = [
        make_candle(START, 1.0),
        make_candle(START + 1, 2.0),
        make_candle(START + DAY, 3.0),
    ]
    store.load(make_candles_df(spark, A=bars, B=[make_candle(START, 4.0)]))
    return store


def test_load_overwrites_only_matching_symbol_days(spark, tmp_path):
    store = make_two_day_store(spark, tmp_path)
    other_day_files = list_data_files(tmp_path, SECOND)
    store.load(
        make_candles_df(
            spark, A=[make_candle(START + 5, 9.0), make_candle(START + 2 * DAY, 8.0)]
        )
    )
    assert closes(store) == [
        ("A", FIRST, 9.0),
        ("A", SECOND, 3.0),
        ("A", THIRD, 8.0),
        ("B", FIRST, 4.0),
    ]
    assert list_data_files(tmp_path, SECOND) == other_day_files
    assert not list(tmp_path.rglob("_stage*"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    store = make_two_day_store(spark, tmp_path)
    closes_before = closes(store)
    candles = make_candles_df(spark, A=[make_candle(START)]).repartition(2)
    with pytest.raises(Exception, match="lost"):
        store.load(candles.withColumn("close", raise_error("lost").cast("double")))
    store.recover()
    assert closes(store) == closes_before and not list(tmp_path.rglob("_stage*"))


def test_next_writer_completes_interrupted_swap(spark, tmp_path, monkeypatch):
    def corrupt_partition_and_fail(*args):
        for path in list_data_files(tmp_path, FIRST):
            path.write_bytes(b"")
        raise SimulatedFailure

    store = make_two_day_store(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(DayTable, "_write", corrupt_partition_and_fail)
        store.load(make_candles_df(spark, A=[make_candle(START, 9.0)]))

    store.load(make_candles_df(spark, C=[make_candle(START, 5.0)]))
    store.recover()
    assert closes(store) == [
        ("A", FIRST, 9.0),
        ("A", SECOND, 3.0),
        ("B", FIRST, 4.0),
        ("C", FIRST, 5.0),
    ]


def test_bucketing_limits_rewrites_and_persists_across_sessions(
    spark, strained, tmp_path
):
    RawStore(strained, tmp_path).load(
        make_candles_df(strained, **{f"S{i}": [make_candle(START)] for i in range(20)})
    )
    files_before = list_data_files(tmp_path, FIRST)
    store = RawStore(spark, tmp_path)
    store.load(make_candles_df(spark, S3=[make_candle(START, 9.0)]))
    assert (
        len(files_before) == 3
        and len(files_before & list_data_files(tmp_path, FIRST)) == 2
    )
    assert sorted(close for *_, close in closes(store)) == [9.0] + [10.0] * 19


def test_read_lists_only_requested_partitions(spark, tmp_path):
    df = make_two_day_store(spark, tmp_path).read([SECOND, date(1999, 1, 1)])
    assert [f"day={SECOND}" in path for path in df.inputFiles()] == [True]


def test_inventory_reads_only_changed_partitions(spark, tmp_path):
    store = make_two_day_store(spark, tmp_path)
    cache_path = tmp_path / "inventory"
    initial_counts = [("A", FIRST, 2), ("A", SECOND, 1), ("B", FIRST, 1)]
    assert (
        sorted(collect_rows(store.inventory(cache_path).drop("fingerprint")))
        == initial_counts
    )

    (inventoried_file,) = list_data_files(tmp_path, SECOND)
    inventoried_file.write_bytes(b"unreadable on purpose")
    store.load(
        make_candles_df(
            spark,
            A=[make_candle(START), make_candle(START)],
            C=[make_candle(START + 2 * DAY)],
        )
    )
    updated_counts = [
        ("A", FIRST, 1),
        ("A", SECOND, 1),
        ("B", FIRST, 1),
        ("C", THIRD, 1),
    ]
    assert (
        sorted(collect_rows(store.inventory(cache_path).drop("fingerprint")))
        == updated_counts
    )


def test_compaction_clears_emptied_partition_and_is_idempotent(spark, tmp_path):
    store = RawStore(spark, tmp_path)
    bars = [
        make_candle(START + DAY, 1.0),
        make_candle(START + DAY, 2.0, file_day=FIRST),
        make_candle(START + 2 * DAY, 3.0),
    ]
    store.load(make_candles_df(spark, A=bars), day=col("file_day"))
    clean_day_files = list_data_files(tmp_path, THIRD)

    assert {row.day for row in compact_store(store).filter("changed").collect()} == {
        FIRST,
        SECOND,
    }
    assert closes(store) == [("A", SECOND, 2.0), ("A", THIRD, 3.0)]
    assert list_data_files(tmp_path, THIRD) == clean_day_files
    assert spark.read.parquet(f"{tmp_path}/parquet").count() == 2

    compacted_files = list_data_files(tmp_path, "*")
    assert compact_store(store).filter("changed").isEmpty()
    assert list_data_files(tmp_path, "*") == compacted_files


def test_export_overwrites_previous_export(spark, tmp_path):
    for close in (1.0, 2.0):
        table = export_candles(
            make_candles_df(spark, A=[make_candle(START, close)]), tmp_path
        )
    assert closes(table) == [("A", FIRST, 2.0)]
    (file,) = list_data_files(tmp_path / "year=2025", FIRST)
    assert file.read_text().startswith("symbol,open_time,open,")


def test_export_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="parquet, csv"):
        export_candles(make_candles_df(spark), tmp_path, "json")


@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_archive_round_trip_preserves_values_and_versions(spark, tmp_path, file_type):
    archive = tmp_path / "old files"
    bars = [
        make_candle(START, 1.0),
        make_candle(START, 0.1 + 0.2, volume=None),
        make_candle(START + 3 * DAY, 1e-300),
    ]
    candles = make_candles_df(spark, A1=bars)
    assert (
        write_archive(candles.withColumnRenamed("file_day", "day"), archive, file_type)
        == 2
    )
    paths = sorted(
        row.file_path
        for row in list_files(spark, archive).collect()
        if "_SUCCESS" not in row.file_path
    )
    assert paths == [f"2025/A1_20251229.{file_type}", f"2026/A1_20260101.{file_type}"]

    (archive / f"2025/notes.{file_type}").write_text("not a day file\nat all\n")
    store = RawStore(spark, tmp_path / "store")
    assert sorted(
        row.row_count for row in import_archive(archive, store, file_type).collect()
    ) == [1, 2]
    imported, original = (
        collect_rows(current_candles(df).drop("write_seq"))
        for df in (store.read(), candles)
    )
    assert_same_rows(imported, original, tolerance=0)


def test_archive_file_schema_contains_only_candle_fields(spark, tmp_path):
    write_archive(
        make_candles_df(spark, A=[make_candle(START)]).withColumnRenamed(
            "file_day", "day"
        ),
        tmp_path,
    )
    assert (
        tuple(pq.read_schema(tmp_path / "2025/A_20251229.parquet").names)
        == CANDLE_FIELDS
    )


def test_save_report_overwrites_even_with_empty_dataframe(spark, tmp_path):
    for num_rows in (0, 3, 3, 0, 2):
        assert (
            save_report(spark.range(num_rows), tmp_path).count()
            == spark.read.parquet(str(tmp_path)).count()
            == num_rows
        )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(1), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(Path(checkpoint_dir).name in path for path in files)


def test_import_reports_empty_archive_file(spark, tmp_path):
    write_archive(
        make_candles_df(spark, A=[make_candle(START)]).withColumnRenamed(
            "file_day", "day"
        ),
        tmp_path / "old",
    )
    (tmp_path / "old/2025/B_20251229.parquet").touch()
    report = import_archive(tmp_path / "old", RawStore(spark, tmp_path / "store"))
    assert sorted(collect_rows(report.select("symbol", "row_count", "has_bytes"))) == [
        ("A", 1, True),
        ("B", 0, False),
    ]


def test_large_table_is_bucketed_automatically(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES.key, 1000)
    candles = materialize(
        make_candles_df(session, **{f"S{i}": [make_candle(START)] for i in range(20)}),
        "test",
    )
    RawStore(session, tmp_path).load(candles)
    assert (
        1 < RawStore(spark, tmp_path).parquet.buckets <= 20
        and len(closes(RawStore(spark, tmp_path))) == 20
    )


def test_out_of_range_timestamps_are_retained_and_logged(spark, tmp_path, caplog):
    store = RawStore(spark, tmp_path)
    store.load(
        make_candles_df(spark, A=[make_candle(START)]).withColumn(
            "open_time", lit(1000 * START)
        )
    )
    assert (
        store.read([date.max]).count() == 1
        and "day=9999-12-31 holds rows" in caplog.text
    )


def test_session_config_is_restored_when_overrides_exit_out_of_order(spark):
    first, second = (
        overridden(spark, {"spark.wickwork.test": value}) for value in "12"
    )
    for override in (first, second):
        override.__enter__()
    for override, expected in ((first, "2"), (second, None)):
        override.__exit__(None, None, None)
        assert spark.conf.get("spark.wickwork.test", None) == expected
