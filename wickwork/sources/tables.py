"""Readers for the collector's five source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickwork import schema


@dataclass(frozen=True)
class ParquetTableFolder:
    """A folder that stores each table as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    @property
    def feeds(self) -> DataFrame:
        """Manually maintained configuration for each tracked symbol."""
        return self._read("feeds", schema.FEEDS_SCHEMA)

    @property
    def candles(self) -> DataFrame:
        """All stored candles, including duplicates and revisions; a higher ``write_seq`` is more recent."""
        return self._read("candles", schema.CANDLES_SCHEMA)

    @property
    def history_pages(self) -> DataFrame:
        """Every attempt to fetch a page from the history service."""
        return self._read("history_pages", schema.HISTORY_PAGES_SCHEMA)

    @property
    def live_messages(self) -> DataFrame:
        """Raw messages landed from the live feed; a higher ``msg_seq`` is more recent."""
        return self._read("live_messages", schema.LIVE_MESSAGES_SCHEMA)

    @property
    def stored_files(self) -> DataFrame:
        """A listing of the raw and feature folders."""
        return self._read("stored_files", schema.STORED_FILES_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self.path(name))
