"""Base classes and helpers shared by the streaming jobs.

Duplicate, corrected and late candles can arrive arbitrarily late, so no watermark could safely evict their state.
The jobs instead store state in day-partitioned tables, where old partitions are only read when a message affects them.
Batch processing is idempotent, which together with checkpointing makes every job safe to stop at any point.
"""

from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wickwork.folders import materialize, scratch_scope
from wickwork.functions.times import DAY_MS, floor_to, utc_day
from wickwork.schema import SYMBOL_DAY
from wickwork.settings import overridden
from wickwork.sources.day_table import DayTable
from wickwork.sources.messages import decode_messages

DEFAULT_INTERVAL = "1 minute"


def get_affected_periods(
    batch_df: DataFrame, time_col: str, period_ms: int
) -> DataFrame:
    """Return the distinct ``symbol``, ``day`` and ``period`` (start time) combinations in a batch."""
    return batch_df.select(
        *SYMBOL_DAY, floor_to(time_col, period_ms).alias("period")
    ).distinct()


class LiveJob:
    """Base class for jobs that incrementally update a table under ``root`` from a message stream."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError(f"{type(self).__name__} needs a root folder to write to")
        self.spark, self.root = spark, str(root)
        self._tables: list[DayTable] = []

    def day_table(
        self, name: str, schema: StructType, time_col: str = "open_time"
    ) -> DayTable:
        """Register and return a table owned by this job. Interrupted writes are recovered before any batch reads it."""
        self._tables.append(
            DayTable(self.spark, f"{self.root}/{name}", schema, time=time_col)
        )
        return self._tables[-1]

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        raise NotImplementedError

    def absorb(self, batch_df: DataFrame) -> None:
        """Update the output table with one micro-batch of prepared rows."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
        raise NotImplementedError

    def compact(self) -> None:
        """Compact any files appended by batches and drop superseded rows. The job must not be running."""

    def start(
        self, messages_df: DataFrame, every: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``; if None, process all available data and stop."""
        for table in self._tables:
            table.recover()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(messages_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .start()
        )

    def drain(self, messages_df: DataFrame) -> DataFrame:
        """Process all available messages and return the output table."""
        self.start(messages_df, every=None).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for streams. Re-enable it, since these are ordinary batch queries.
        with overridden(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), scratch_scope():
            batch_df.persist()
            try:
                self.absorb(batch_df)
            finally:
                batch_df.unpersist()


class JournaledJob(LiveJob):
    """Appends each batch to a journal and recomputes the summary for each symbol's affected hours or days.

    A retried batch is appended to the journal twice, so ``summarize`` must deduplicate messages.
    """

    journal_columns: ClassVar[StructType]
    journal_time: ClassVar[str]
    summary_columns: ClassVar[StructType]
    summary_time: ClassVar[str]
    period_ms: ClassVar[int]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.journal = self.day_table(
            "journal", self.journal_columns, self.journal_time
        )
        self.summary = self.day_table(
            "summary", self.summary_columns, self.summary_time
        )

    def wanted(self) -> Column:
        """Return the filter condition that selects decoded messages for the journal."""
        raise NotImplementedError

    def summarize(self, journal_df: DataFrame) -> DataFrame:
        """Aggregate whole journal periods. Each output timestamp is the start of its hour, or falls within its day."""
        raise NotImplementedError

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        decoded_df = decode_messages(messages_df).filter(self.wanted())
        return decoded_df.select(
            utc_day(self.journal_time).alias("day"), *self.journal_columns.names
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self.journal.append(batch_df)
        if self.period_ms == DAY_MS:
            affected_df = materialize(
                batch_df.select(*SYMBOL_DAY).distinct(), "touched"
            )
            summary_df = self.summarize(self.journal.read_symbol_days(affected_df))
        else:
            affected_df = materialize(
                get_affected_periods(batch_df, self.journal_time, self.period_ms),
                "touched",
            )
            summary_df = self.summarize(
                self.journal.read_periods(affected_df, self.period_ms)
            )
        replace_keys_df = affected_df.withColumnRenamed("period", self.summary_time)
        self.summary.replace(
            summary_df.withColumn("day", utc_day(self.summary_time)), replace_keys_df
        )

    def read(self) -> DataFrame:
        return self.summary.read().drop("day")

    def compact(self) -> None:
        self.journal.compact(lambda df: df.distinct())
