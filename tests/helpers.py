import uuid
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tests.odd_tables import to_candle_rows
from wickwork.schema import CANDLES_SCHEMA


def frame(spark, rows, schema):
    """Create a DataFrame from dicts, treating missing keys as null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_candles_df(spark, **series):
    return frame(spark, to_candle_rows(series), CANDLES_SCHEMA)


def list_data_files(root, day):
    """Return the data files in all ``day`` partitions under ``root``. Rewriting a partition changes the file names."""
    return {
        path
        for partition_dir in Path(root).rglob(f"day={day}")
        for path in partition_dir.rglob("part-*")
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark, job):
    """Run ``job`` and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)
