"""Detect runs of equal labels (gaps and islands) and sign changes in ordered series."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, struct, when

from wickwork.operators.series import RunningAggregate, Series


def group_runs(series: Series, label: Column) -> GroupedData:
    """Group consecutive rows with the same label by the series keys and the run's first order value, ``start_time``.

    A row with a null label ends the current run and is excluded. ``is_last_row`` flags the last row of a series.
    """
    with_boundaries = series.with_columns({"_label": label}).windowed(
        lambda window: {
            "_start": when(
                ~col("_label").eqNullSafe(lag("_label").over(window)), col(series.order)
            ),
            "is_last_row": lead(series.order).over(window).isNull(),
        },
        before=1,
        after=1,
    )
    df = with_boundaries.running(
        {"_earlier_start": RunningAggregate.max(col("_start"))}
    ).to_frame()
    start_time = coalesce("_start", "_earlier_start").alias("start_time")
    return df.filter(col("_label").isNotNull()).groupBy(*series.keys, start_time)


def find_sign_changes(
    series: Series, difference: Column, tolerance: Column
) -> DataFrame:
    """Return the rows where ``difference`` changes sign, with the new sign in ``is_above``.

    Rows within ``tolerance`` of zero are skipped so that rounding noise doesn't produce false crossings.
    """
    with_sign = series.with_columns(
        {"is_above": when(F.abs(difference) > tolerance, difference > 0)}
    )
    sign_struct = when(col("is_above").isNotNull(), struct(series.order, "is_above"))
    df = with_sign.running({"_earlier": RunningAggregate.max(sign_struct)}).to_frame()
    return df.filter(col("is_above") != col("_earlier.is_above")).drop("_earlier")
