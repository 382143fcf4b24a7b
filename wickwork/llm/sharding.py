"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard holds the rows whose hashes begin with its prefix. Only buckets over the byte limit are split on the next bit.
The shards are therefore a seeded shuffle of the corpus, and as the corpus grows, a row only ever moves from a shard
into one of its children. A shard's id is its prefix with a leading 1 bit, so shard 2 splits into 4 and 5.

A row's size is the UTF-8 length of its text (zero if null) plus eight bytes for its id. A row that exceeds the limit
by itself gets its own shard. Rows with the same ``doc_id`` and text stay together unless they would overflow a shard,
in which case they are salted: redistributed by a hash of all their columns and a copy number. An empty table has no
shards, and empty buckets are omitted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from wickwork.llm.documents import (
    MAX_TASKS,
    pack_rows,
    checkpoint_to_storage,
    unpack_rows,
    text_or_empty,
)
from wickwork.operators.lookup import lookup
from wickwork.validation import require_positive_int

SHARD_BYTES = 16 * 2**20

_ID_BYTES = 8
_PATH_HASH_BITS = 62

# Number of split levels resolved in one pass over the hashes.
_BITS_PER_PASS = 10

# Duplicates of a row are numbered in runs of this length to spread the work across tasks.
_COPIES_PER_RUN = 4096


class Sharding:
    """Assignment of ``docs`` to shards of at most ``max_bytes``."""

    def __init__(self, docs: DataFrame, max_bytes: int = SHARD_BYTES, seed: int = 0):
        require_positive_int("max_bytes", max_bytes)
        row_bytes = octet_length(text_or_empty()).cast("long") + _ID_BYTES
        rows = pack_rows(
            docs,
            path=_hash_path(lit(seed), "doc_id", text_or_empty()),
            row_bytes=row_bytes,
        )
        entries = checkpoint_to_storage(rows.drop("row"), "shard-entries")
        hot_keys = entries.groupBy("path").agg(
            F.sum("row_bytes").alias("bytes"), count("*").alias("rows")
        )
        hot_keys = checkpoint_to_storage(
            hot_keys.filter((col("bytes") > max_bytes) & (col("rows") > 1)).select(
                "path"
            ),
            "piles",
        )
        if not hot_keys.isEmpty():
            salted = _salt_duplicates(lookup(rows, hot_keys, ["path"], "left_semi"))
            rows = lookup(rows, hot_keys, ["path"], "left_anti").unionByName(salted)
            entries = lookup(entries, hot_keys, ["path"], "left_anti").unionByName(
                salted.drop("row")
            )
        self._shards = _split_buckets(entries, max_bytes)
        self._depth = max(self._shards.count() - 1, 0).bit_length()
        with_slot = rows.withColumn(
            "slot", shiftright("path", _PATH_HASH_BITS - self._depth)
        )
        joined = lookup(
            with_slot,
            checkpoint_to_storage(
                _build_directory(self._shards, self._depth), "directory"
            ),
            ["slot"],
        )
        bucket = expr(
            f"filter(buckets, each -> shiftright(path, {_PATH_HASH_BITS} - each.depth) = each.shard)[0]"
        )
        self._rows = joined.withColumn("bucket", bucket).select(
            "row", "row_bytes", "path", "bucket.*"
        )

    def manifest(self) -> DataFrame:
        """Return one row per ``shard`` with its prefix ``depth`` in bits, ``shard_bytes`` and ``shard_rows``."""
        return self._shards

    def assigned(self) -> DataFrame:
        """Return the rows with ``shard`` and ``row_bytes`` added, replacing any existing columns with those names."""
        return _with_shard(self._rows)

    def clustered(self, most_tasks: int = MAX_TASKS) -> DataFrame:
        """Like ``assigned``, but clustered by shard into at most ``most_tasks`` partitions, each shard sorted by hash."""
        partition_bits = min(self._depth, most_tasks.bit_length() - 1)
        partition_id = (
            shiftright("first_slot", self._depth - partition_bits) - 2**partition_bits
        )
        return _with_shard(
            self._rows.repartitionById(
                2**partition_bits, partition_id.cast("int")
            ).sortWithinPartitions("shard", "path")
        )

    def write(self, path: str) -> None:
        """Write one Parquet file per shard to ``path/shard=N``, plus the manifest. ``path`` must not exist."""
        self.clustered().write.partitionBy("shard").parquet(path)
        self._shards.write.parquet(f"{path}/_manifest/shards")


def _with_shard(rows: DataFrame) -> DataFrame:
    return unpack_rows(rows, shard=col("shard"), row_bytes=col("row_bytes"))


def _hash_path(*cols: Column | str) -> Column:
    """Hash the columns and set a leading 1 bit, so that a right shift gives the bucket id at any depth."""
    return shiftrightunsigned(
        xxhash64(lit("shard"), *cols), 64 - _PATH_HASH_BITS
    ).bitwiseOR(lit(1 << _PATH_HASH_BITS))


def _salt_duplicates(rows: DataFrame) -> DataFrame:
    """Salt each duplicate row's hash. Duplicates are indistinguishable, so they are counted and then regenerated."""
    counts = rows.groupBy("row", "path", "row_bytes").agg(count("*").alias("copies"))
    runs = counts.withColumn(
        "first", explode(sequence(lit(1), "copies", lit(_COPIES_PER_RUN)))
    )
    runs = checkpoint_to_storage(
        runs.withColumn("path", xxhash64("path", to_json("row"))), "copies"
    ).repartition("path", "first")
    salts = sequence("first", least(col("first") + _COPIES_PER_RUN - 1, "copies"))
    return runs.withColumn("copy", explode(salts)).select(
        "row", _hash_path("path", "copy").alias("path"), "row_bytes"
    )


def _split_buckets(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets until none remain. Later passes scan only the entries of buckets still oversized."""
    shards = None
    for min_depth in range(0, _PATH_HASH_BITS + 1, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS - 1, _PATH_HASH_BITS)
        buckets = checkpoint_to_storage(
            _find_child_buckets(entries, min_depth, max_depth, max_bytes), "buckets"
        )
        leaf_buckets = buckets.filter("NOT splits").drop("splits")
        shards = leaf_buckets if shards is None else shards.union(leaf_buckets)
        oversized = buckets.filter(col("splits") & (col("depth") == max_depth)).select(
            "shard"
        )
        if oversized.isEmpty():
            break
        assigned = entries.withColumn(
            "shard", shiftright("path", _PATH_HASH_BITS - max_depth)
        )
        entries = checkpoint_to_storage(
            lookup(assigned, oversized, ["shard"], "left_semi").drop("shard"),
            "shard-entries",
        )
    return shards


def _find_child_buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets from ``min_depth`` to ``max_depth`` whose parent splits, and whether each ``splits`` too."""
    agg_funcs = {"shard_bytes": F.sum, "shard_rows": F.sum, "low": F.min, "high": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def should_split(shard_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (shard_bytes > max_bytes) & (min_hash < max_hash)

    cells = entries.selectExpr(
        f"shiftright(path, {_PATH_HASH_BITS - max_depth}) AS cell",
        "row_bytes AS shard_bytes",
        "1 AS shard_rows",
        "path AS low",
        "path AS high",
    )
    ancestors = (
        cells.groupBy("cell")
        .agg(*agg_exprs)
        .withColumn("depth", explode(lit([*range(min_depth, max_depth + 1)])))
    )
    buckets = ancestors.groupBy(
        expr(f"shiftright(cell, {max_depth} - depth)").alias("shard"), "depth"
    ).agg(*agg_exprs)
    sibling_window = Window.partitionBy(shiftright("shard", 1))
    split_cols = ("shard_bytes", "low", "high")
    exists = (col("depth") == 0) | should_split(
        *(agg_funcs[name](name).over(sibling_window) for name in split_cols)
    )
    return (
        buckets.withColumns(
            {"exists": exists, "splits": should_split(*map(col, split_cols))}
        )
        .filter(col("exists"))
        .select("shard", "depth", "shard_bytes", "shard_rows", "splits")
    )


def _build_directory(shards: DataFrame, depth: int) -> DataFrame:
    """Map each ``slot``, a hash prefix of ``depth`` bits, to its ``buckets``.

    A shallower bucket spans several slots. The few deeper ones share a slot instead of doubling the directory, which
    therefore has at most two slots per shard.
    """
    slots = expr(f"""
        IF(depth >= {depth},
           array(shiftright(shard, depth - {depth})),
           sequence(shiftleft(shard, {depth} - depth), shiftleft(shard + 1, {depth} - depth) - 1))
    """)
    with_slot = shards.withColumn("first_slot", slots[0]).withColumn(
        "slot", explode(slots)
    )
    return with_slot.groupBy("slot").agg(
        collect_list(struct("shard", "depth", "first_slot")).alias("buckets")
    )
