"""Chronological train/test split for each series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wickwork.folders import materialize
from wickwork.operators.series import RunningAggregate, Series

TRAINING_PERCENT = 80


def split_by_time(
    series: Series, is_example: Column, *columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split each series' examples into train (earliest 80%, rounded down) and test sets with the given columns."""
    example_flag = is_example.cast("long")
    with_counts = series.running(
        {
            "_earlier": RunningAggregate.sum(example_flag),
            "_later": RunningAggregate.sum(example_flag, backward=True),
        }
    )
    rank = col("_earlier") + 1
    is_training = 100 * rank <= TRAINING_PERCENT * (rank + col("_later"))
    flagged_df = (
        with_counts.to_frame().filter(is_example).withColumn("training", is_training)
    )
    examples = materialize(
        flagged_df.select(*series.keys, series.order, *columns, "training"), "examples"
    )
    return examples.filter("training").drop("training"), examples.filter(
        "NOT training"
    ).drop("training")
