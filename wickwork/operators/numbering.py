"""Distributed row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from wickwork.folders import materialize
from wickwork.operators.lookup import lookup


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each key, or across the whole table if ``keys`` is empty.

    A window would process each key in a single task. Instead, range partitioning distributes the rows evenly, each
    partition is numbered locally, and only the per-partition row counts are accumulated by key.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # Range boundaries are sampled, so the local IDs must be materialized before they are read twice.
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_local": monotonically_increasing_id()}
        ),
        "sorted",
    )
    partition_stats = indexed_df.groupBy(*keys, "_range").agg(
        count("*").alias("_size"), F.max("_local").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = materialize(
        partition_stats.select(
            *keys, "_range", (cumulative_count - col("_last")).alias("_shift")
        ),
        "shifts",
    )
    joined_df = lookup(indexed_df, offsets, [*keys, "_range"])
    return joined_df.select(
        *df.columns, (col("_local") + col("_shift")).alias(output_col)
    )
