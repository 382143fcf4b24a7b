"""Test that every row a query rejects can be read from the report path logged in its warning."""

import json
import re

import pytest

from tests.expected.data import TODAY
from tests.odd_tables import START, to_utc_datetime, write_tables
from wickwork.plans import features

# Synthetic feeds and page rows that are deliberately invalid.
FEEDS = [
    {
        "symbol": f"S{i}",
        "bar_interval": "1w",
        "tz": "Nowhere",
        "start_day": TODAY,
        "end_day": TODAY,
    }
    for i in range(25)
]
REQUEST = {
    "fetch_id": 1,
    "symbol": "A",
    "bar_interval": "1m",
    "start_time": START,
    "end_time": START + 99,
}
BAD_ROWS = [[START + offset] + ["x"] * 11 for offset in range(25)]
PAGE = {
    "fetched_at": to_utc_datetime(START),
    "http_status": 200,
    "body": json.dumps(BAD_ROWS),
}


@pytest.mark.parametrize(
    "query",
    [
        features.feed_window_features,
    ],
)
def test_report_contains_all_rejected_rows(spark, tmp_path, caplog, query):
    assert query(
        spark, str(write_tables(tmp_path, feeds=FEEDS, history_pages=[REQUEST | PAGE]))
    ).isEmpty()
    (report_path,) = re.findall(r": 25, all listed in (\S+)", " ".join(caplog.messages))
    assert spark.read.parquet(report_path).distinct().count() == 25
