"""Keep-last deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from wickwork.schema import CANDLE_FIELDS, CANDLE_KEY


def keep_latest_version(
    df: DataFrame, key_columns: Sequence[str], *version_columns: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions are treated as oldest.

    Spark also applies the rank filter before the shuffle, so each input task shuffles only one row per key,
    regardless of the number of duplicates.
    """
    window = Window.partitionBy(*key_columns).orderBy(
        *(desc(column) for column in version_columns)
    )
    return (
        df.withColumn("_age", row_number().over(window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def current_candles(candles: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the most recently written version of each candle.

    ``within`` lists extra columns to keep, which must be constant across all versions of a candle. Input that is
    already partitioned by these columns isn't shuffled again.
    """
    versions = candles.select("symbol", *CANDLE_FIELDS, "write_seq", *within)
    return keep_latest_version(versions, [*within, *CANDLE_KEY], "write_seq")
