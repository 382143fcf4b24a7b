import os
from pathlib import Path

import pytest

from tests.expected.data import ReferenceData
from tests.odd_tables import write_edge_case_tables
from wickwork.session import build_session
from wickwork.settings import BROADCAST_ROWS, HOT_KEY_ROWS, STORE_BUCKETS


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = build_session("local[8, 2]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Session with an unusual time zone and low thresholds, so small tables exercise the large-table code paths."""
    session = spark.newSession()
    options = {
        HOT_KEY_ROWS.key: 48,
        BROADCAST_ROWS.key: 12,
        STORE_BUCKETS.key: 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    for key, value in options.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small hand-built tables covering edge cases and malformed data."""
    return ReferenceData(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def sample():
    """Realistic sample tables, large enough for model evaluation."""
    return ReferenceData(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
