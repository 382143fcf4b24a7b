"""End-to-end CLI tests covering the lifecycle of a store."""

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import START, make_candle, to_utc_datetime, payload, write_table
from wickwork import cli


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


def test_end_to_end_from_backfill_to_features(run, odd, tmp_path):
    pages_arg = f"--pages {odd.folder}/history_pages.parquet"
    run(
        f"backfill paged --interval 1h --start 2025-12-31 --end 2026-01-01 --raw {tmp_path}/raw {pages_arg}"
    )

    (tmp_path / "landing").mkdir()
    message = {
        "msg_seq": 1,
        "symbol": "live",
        "received_at": to_utc_datetime(START),
        "payload": payload(make_candle(START)),
    }
    write_table(tmp_path / "landing/0.parquet", "live_messages", [message])
    run(f"stream ingest --messages {tmp_path}/landing --root {tmp_path}/raw --drain")

    raw_copy_arg = f"--raw {tmp_path}/copy"
    run(f"export {tmp_path}/archive --day-files --type csv --raw {tmp_path}/raw")
    run(f"import {tmp_path}/archive --type csv {raw_copy_arg}")
    run(f"compact {raw_copy_arg}")
    run(
        f"features nightly --today 2026-01-02 {raw_copy_arg} --features {tmp_path}/features --output {tmp_path}/report"
    )
    report = pq.read_table(tmp_path / "report").sort_by("day").to_pydict()
    assert (report["row_count"], report["written_by"]) == (
        [1, 24, 24],
        ["catchup", "catchup", "incremental"],
    )


def test_daily_run_is_idempotent(run, odd, tmp_path):
    def run_and_read_features():
        input_args = f"--feeds {odd.folder}/feeds.parquet --pages {odd.folder}/history_pages.parquet"
        run(
            f"daily --today 2026-01-02 {input_args} --raw {tmp_path}/raw --features {tmp_path}/features --ma-windows 3"
        )
        return pq.read_table(tmp_path / "features").sort_by(
            [("symbol", "ascending"), ("open_time", "ascending")]
        )

    first_result = run_and_read_features()
    assert first_result.num_rows and first_result.equals(run_and_read_features())
