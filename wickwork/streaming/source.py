"""Streaming sources for live messages. Jobs accept any stream that matches ``schema.LIVE_MESSAGES_SCHEMA``."""

import math

from pyspark.sql import DataFrame, SparkSession

from wickwork.folders import create_scratch_folder
from wickwork.schema import LIVE_MESSAGES_SCHEMA
from wickwork.validation import require_positive_int

_MIN_ROWS_PER_FILE = 2_000
_MAX_ROWS_PER_FILE = 1_000_000


def read_message_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from the Parquet files that a receiver writes to ``path``, oldest file first."""
    reader = spark.readStream.schema(LIVE_MESSAGES_SCHEMA)
    if files_per_batch is not None:
        require_positive_int("files_per_batch", files_per_batch)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def replay_messages(messages_df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay recorded messages as a stream of approximately ``batches`` micro-batches.

    Micro-batches consist of whole files, so the messages are first written to files small enough to use all cores.
    """
    require_positive_int("batches", batches)
    spark = messages_df.sparkSession
    rows_per_batch = math.ceil(messages_df.count() / batches)
    parallelism = min(
        spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_ROWS_PER_FILE
    )
    rows_per_file = min(
        math.ceil(rows_per_batch / max(parallelism, 1)), _MAX_ROWS_PER_FILE
    )
    landing_folder = create_scratch_folder(spark, "landing")
    messages_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        landing_folder.path, "append"
    )
    num_files = len(landing_folder.names("*.parquet"))
    return read_message_stream(
        spark, landing_folder.path, max(1, math.ceil(num_files / batches))
    )
