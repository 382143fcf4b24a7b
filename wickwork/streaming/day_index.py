"""Index for finding the days a streaming job must load for a micro-batch without scanning its table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when, zeroifnull

from wickwork.folders import materialize
from wickwork.schema import DATE, LONG, STRING, SYMBOL_DAY, make_schema
from wickwork.sources.report_table import ReportTable


class DayIndex:
    """Row counts per symbol-day, capped at the job's lookback of ``reach`` rows.

    Because counts are capped, the index is rewritten only for the first rows of a day rather than on every batch.
    Versions alternate between two tables. A crash during a commit can lose the table being overwritten, but the
    other still has everything needed to replay the batch.
    """

    def __init__(self, spark: SparkSession, root: str, reach: int):
        self.reach = reach
        schema = make_schema(symbol=STRING, day=DATE, indexed=LONG, version=LONG)
        self._tables = [
            ReportTable(spark, path, schema) for path in (root, f"{root}_alternate")
        ]

    def days_to_load(self, batch: DataFrame) -> DataFrame:
        """Return the days to load for each symbol in the batch.

        Includes all days from the first affected one onward, plus enough earlier (``settled``) days for the lookback.
        """
        affected_days = batch.select(*SYMBOL_DAY, col("day").alias("touched"))
        days = (
            self._read()
            .unionByName(affected_days, allowMissingColumns=True)
            .groupBy(*SYMBOL_DAY)
            .agg(F.max("indexed").alias("indexed"), F.min("touched").alias("touched"))
            .withColumn(
                "settled",
                col("day") < F.min("touched").over(Window.partitionBy("symbol")),
            )
            .filter("settled IS NOT NULL")
        )
        later_days_window = (
            Window.partitionBy("symbol")
            .orderBy(desc("day"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        later_settled_count = zeroifnull(
            F.sum(when(col("settled"), col("indexed"))).over(later_days_window)
        )
        required_days = days.withColumn("nearer_rows", later_settled_count).filter(
            col("nearer_rows") < self.reach
        )
        return materialize(
            required_days.select(*SYMBOL_DAY, "settled", "indexed"), "days-to-load"
        )

    def note(self, loaded: DataFrame, count_expr: Column) -> None:
        """Update the index with ``count_expr`` for each symbol-day in ``loaded`` that is not ``settled``.

        ``loaded`` must include the columns returned by ``days_to_load``.
        """
        grouped = loaded.filter("NOT settled").groupBy(*SYMBOL_DAY)
        counts = grouped.agg(
            least(count_expr, lit(self.reach)).alias("indexed"),
            F.max("indexed").alias("before"),
        )
        updated_counts = materialize(
            counts.filter("indexed > nvl(before, -1)").drop("before"), "grown-days"
        )
        if not updated_counts.isEmpty():
            self._write_next_version(updated_counts)

    def _read(self) -> DataFrame:
        """Union both index versions. Counts never decrease, so the maximum per symbol-day is the current value."""
        return DataFrame.union(*(table.read() for table in self._tables))

    def _write_next_version(self, updated_counts: DataFrame) -> None:
        existing = self._read()
        version = existing.selectExpr("nvl(max(version), 0) + 1").first()[0]
        grouped = (
            existing.drop("version").unionByName(updated_counts).groupBy(*SYMBOL_DAY)
        )
        merged = grouped.agg(
            F.max("indexed").alias("indexed"), lit(version).cast(LONG).alias("version")
        )
        self._tables[version % 2].replace(merged)
