"""Snapshot tables that are fully overwritten on each run, such as alerts or quarantined records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wickwork.folders import PARQUET_OPTIONS, Folder
from wickwork.schema import create_empty_df

_CURRENT_PARTITION = "snapshot=current"


class ReportTable:
    """Single-partition Parquet table. Dynamic partition overwrite commits a snapshot only once it is fully written."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.columns = schema

    def read(self) -> DataFrame:
        if not self.folder.has(_CURRENT_PARTITION):
            return create_empty_df(self.spark, self.columns)
        return self.spark.read.schema(self.columns).parquet(
            self.folder / _CURRENT_PARTITION
        )

    def replace(self, df: DataFrame) -> None:
        old_files = self._files()
        self._write(df.select(*self.columns.names))
        if self._files() == old_files:
            # Dynamic overwrite is a no-op for empty input, so write a schema-only file directly to the partition.
            create_empty_df(self.spark, self.columns).write.parquet(
                self.folder / _CURRENT_PARTITION, "overwrite"
            )

    def _files(self) -> list[str]:
        return self.folder.names(f"{_CURRENT_PARTITION}/*")

    def _write(self, df: DataFrame) -> None:
        column, _, value = _CURRENT_PARTITION.partition("=")
        writer = df.withColumn(column, lit(value)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.options(**PARQUET_OPTIONS).parquet(self.folder.path, "overwrite", column)


def save_report(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the report at ``root`` with ``df`` and read it back."""
    table = ReportTable(df.sparkSession, root, df.schema)
    table.replace(df)
    return table.read()


def report_problems(
    logger: logging.Logger, description: str, df: DataFrame, root: str
) -> DataFrame:
    """Save and return the report, logging a warning with its row count and path if it is not empty."""
    report = save_report(df, root)
    if count := report.count():
        logger.warning("%s: %d, all listed in %s", description, count, root)
    return report
