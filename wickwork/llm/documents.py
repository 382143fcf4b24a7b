"""Shared helpers for document operators: tokenization, row keys and checkpointing."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from wickwork.folders import materialize
from wickwork.operators.lookup import lookup
from wickwork.settings import overridden

# Spark's regular expressions treat only the space and ASCII characters 9 to 13 as whitespace.
WORD_PATTERN = r"\S+"

# Maximum number of tasks for a shuffle sized by data volume. Beyond this, each task processes more groups.
MAX_TASKS = 2**17

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def words() -> Column:
    """Split the ``text`` column on whitespace. Null text gives an empty array."""
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that downstream tasks expect."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a join key that uses a text hash to distinguish rows with a duplicate or null ``doc_id``."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for each element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def pack_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add ``extra_cols`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items())
    )


def unpack_rows(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Reverse ``pack_rows`` and add ``result_cols``, replacing any existing columns with the same names."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def anti_join(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``excluded_keys``, a checkpointed single-column table."""
    return unpack_rows(
        lookup(
            pack_rows(docs, key=key), excluded_keys.toDF("key"), ["key"], "left_anti"
        )
    )


def checkpoint_to_storage(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label, compression="zstd", **options)


def task_count(n_items: int, items_per_task: int = 1) -> int:
    """Return the number of shuffle tasks needed for ``n_items``, between 1 and ``MAX_TASKS``."""
    return min(max(math.ceil(n_items / items_per_task), 1), MAX_TASKS)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are all kept."""
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = checkpoint_to_storage(
        counts.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    packed = pack_rows(docs, doc_id=col("doc_id"))
    max_row = max_by("row", struct("row.text", col("row").cast("string"))).alias("row")
    deduplicated = (
        lookup(packed, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return unpack_rows(
        lookup(packed, duplicate_ids, ["doc_id"], "left_anti").unionByName(deduplicated)
    )
