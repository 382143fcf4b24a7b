"""Many-to-one joins that handle key skew on the large side."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wickwork.folders import estimate_input_bytes, materialize
from wickwork.functions.times import utc_day
from wickwork.settings import BROADCAST_BYTES, BROADCAST_ROWS, HOT_KEY_ROWS

_ALWAYS_HOT_FACTOR = 20
_MIN_SHARDS = 8
_MAX_RECOUNT_BYTES = 64 * 2**20
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class HotKeys(NamedTuple):
    """The skewed keys with their row counts (``_rows``), and the target number of rows per shard."""

    table: DataFrame
    shard_rows: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column, weight: str | None = None
) -> HotKeys | None:
    """Return the keys large enough to cause straggler tasks, with ``extra_aggs``, or None if there are none.

    Splitting costs extra passes, so a key is hot only if it exceeds one core's share of all rows, clamped to bounds
    derived from ``HOT_KEY_ROWS``. Detection takes one pass over just the key columns. For pre-aggregated input,
    ``weight`` names the column that holds the row counts.
    """
    spark = df.sparkSession
    key_counts = df.groupBy(*keys).agg(
        (F.sum(weight) if weight else count("*")).alias("_rows"), *extra_aggs
    )
    if estimate_input_bytes(df) > _MAX_RECOUNT_BYTES:
        key_counts = materialize(key_counts, "key-sizes")
    total_rows, max_key_rows = key_counts.selectExpr(
        "nvl(sum(_rows), 0)", "nvl(max(_rows), 0)"
    ).first()
    min_threshold = HOT_KEY_ROWS.get(spark)
    threshold = min(
        max(total_rows // spark.sparkContext.defaultParallelism, min_threshold),
        _ALWAYS_HOT_FACTOR * min_threshold,
    )
    if max_key_rows <= threshold:
        return None
    return HotKeys(
        materialize(key_counts.filter(col("_rows") > threshold), "hot-keys"),
        max(threshold // _MIN_SHARDS, 1),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row and byte limits. Complex types are sized as strings."""
    variable_width_cols = [
        df[field.name].cast("string")
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    row_count, size_bytes = df.select(
        count("*"), F.sum(octet_length(concat_ws("", *variable_width_cols)))
    ).first()
    return row_count <= BROADCAST_ROWS.get(df.sparkSession) and (
        size_bytes or 0
    ) <= BROADCAST_BYTES.get(df.sparkSession)


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, using an inner, left, left semi or left anti join.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled, and each hot key is
    salted in proportion to its row count. ``lookup_df`` is evaluated twice, so materialize it first if it is expensive.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    hot_keys = find_hot_keys(df, join_keys)
    if hot_keys is None:
        return df.join(lookup_df, join_keys, how)
    key_counts = (
        broadcast(hot_keys.table) if fits_broadcast(hot_keys.table) else hot_keys.table
    )
    num_shards = coalesce(ceil(col("_rows") / hot_keys.shard_rows), lit(1))
    # Salting by input partition also distributes identical rows, which a content hash can't.
    salted_df = df.join(key_counts, join_keys, "left").withColumn(
        "_salt", pmod(spark_partition_id(), num_shards)
    )
    replicated_df = lookup_df.join(key_counts, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_shards - 1))
    )
    return (
        salted_df.drop("_rows")
        .join(replicated_df.drop("_rows"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def has_hot_day(df: DataFrame, time_col: str = "open_time") -> bool:
    """Return whether any symbol-day is large enough to contain a hot key. False also holds for any subset of ``df``."""
    daily_counts = df.groupBy("symbol", utc_day(time_col)).count()
    return not daily_counts.filter(
        col("count") > HOT_KEY_ROWS.get(df.sparkSession)
    ).isEmpty()


def lookup_by_day(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    time_col: str = "open_time",
    check_skew: bool = True,
) -> DataFrame:
    """Run ``lookup`` against a table that covers only some symbol-days.

    ``join_keys`` must include ``symbol`` and ``time_col``. A lookup table that is too large to broadcast usually
    spans few symbol-days. Rows on other days can't match, so they bypass the shuffle.

    Hot key detection takes a pass over ``df``. Disable ``check_skew`` if ``df`` is unique on the join keys, or if
    ``has_hot_day`` returned False for it.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)

    def shuffle_join(left_df: DataFrame) -> DataFrame:
        return (
            lookup(left_df, lookup_df, join_keys, how)
            if check_skew
            else left_df.join(lookup_df, list(join_keys), how)
        )

    covered_days = materialize(
        lookup_df.select("symbol", utc_day(time_col).alias("_day")).distinct(),
        "covered-days",
    )
    if not fits_broadcast(covered_days):
        return shuffle_join(df)
    dated_df = df.withColumn("_day", utc_day(time_col))
    candidate_df, unmatched_df = (
        dated_df.join(broadcast(covered_days), covered_days.columns, join_type).drop(
            "_day"
        )
        for join_type in ("left_semi", "left_anti")
    )
    joined_df = shuffle_join(candidate_df)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )
