"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the word budget in proportion to its weight, capped at ``max_epochs``. The shortfall
from capped sources is redistributed to the others by weight. A target of 1.4 epochs includes every document once, then
samples documents again in seeded hash order until 0.4 of the source's words are reached. Each source is therefore
within half a document of its target, and sampling is deterministic.

A null source is treated like any other, and a null text has no words. A source with no words or no positive weight
contributes nothing. Rows with the same ``doc_id`` and text are counted separately but sampled together. Sources can be
of any number and size: neither the sources nor any one source's documents are ever collected on a single node.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wickwork.llm.documents import (
    pack_rows,
    checkpoint_to_storage,
    unpack_rows,
    text_or_empty,
    words,
)
from wickwork.operators.lookup import lookup
from wickwork.operators.numbering import number_rows
from wickwork.validation import require_positive_int

MAX_SORT_ROWS = 100_000

_DRAW_BITS = 62

# Each pass splits a range of the sampling hash (the "draw" column) into buckets using this many additional bits.
_BUCKET_BITS = 10
_INITIAL_SHIFT = _DRAW_BITS - _BUCKET_BITS


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(), [], [col("source").asc_nulls_last()], "rank"
    )
    weights = lit([float(weight) for weight in pattern])
    return ranked.select(
        "source",
        weights[((col("rank") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``source_size`` and ``weight``.

    If the budget exceeds total capacity, each source stops at its cap. ``sources`` is scanned once per iteration.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * level > cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, (budget - capped_total) / uncapped_weight)
        prev_n_capped = n_capped


class Mixture:
    """A mixture of ``docs`` with ``scale`` times their word count, weighted by a (``source``, ``weight``) table.

    No task sorts more than ``sorted_rows`` documents from one source. This limit does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        scale: float,
        max_epochs: float,
        seed: int = 0,
        sorted_rows: int = MAX_SORT_ROWS,
    ):
        require_positive_int("sorted_rows", sorted_rows)
        if scale < 0 or max_epochs <= 0:
            raise ValueError(
                "scale must not be negative, and max_epochs must be positive"
            )
        self._docs = docs
        self._draw = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _DRAW_BITS
        )
        word_count = F.size(words()).cast("long")
        doc_sizes = docs.select(
            "doc_id", _source_key(), word_count.alias("size"), self._draw.alias("draw")
        )
        self._sizes = checkpoint_to_storage(doc_sizes, "sizes")
        self._plan = checkpoint_to_storage(
            _plan(self._sizes, weights, scale, max_epochs, sorted_rows), "mix-plan"
        )

    def targets(self) -> DataFrame:
        """Return each ``source`` with its ``source_size``, ``weight`` and ``target``."""
        return self._plan.select("key.source", "source_size", "weight", "target")

    def allocation(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and number of ``copies``."""
        with_plan = lookup(self._sizes, self._plan, ["key"])
        return with_plan.select(
            "doc_id",
            "key.source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return each row once per allocated copy, preserving the input columns."""
        with_plan = lookup(
            pack_rows(self._docs, key=_source_key(), draw=self._draw),
            self._plan,
            ["key"],
        )
        return unpack_rows(
            with_plan.withColumn(
                "copy", explode(array_repeat(lit(0), _copy_count().cast("int")))
            )
        )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _copy_count() -> Column:
    return col("epochs") + when(col("draw") < col("cut"), 1).otherwise(0)


def _plan(
    doc_sizes: DataFrame,
    weights: DataFrame,
    scale: float,
    max_epochs: float,
    sorted_rows: int,
) -> DataFrame:
    """Compute each source's target, full ``epochs`` and hash cutoff (``cut``) below which a row gets an extra copy."""
    buckets = checkpoint_to_storage(_bucket_draws(doc_sizes, _INITIAL_SHIFT), "cells")
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = (
        buckets.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    sources = checkpoint_to_storage(
        sources.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))),
        "sources",
    )
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = allocate_targets(sources, scale * total_words, max_epochs).withColumn(
        "epochs", epochs
    )
    remainders = targets.select(
        "key", (col("target") - col("epochs") * col("source_size")).alias("rest")
    )
    return targets.join(
        _find_cutoffs(doc_sizes, buckets, remainders.filter("rest > 0"), sorted_rows),
        "key",
        "left",
    )


def _bucket_draws(doc_sizes: DataFrame, shift: int) -> DataFrame:
    """Count words and ``rows`` per source and hash bucket (``cell``), ignoring the low ``shift`` bits of ``draw``."""
    by_bucket = doc_sizes.groupBy("key", shiftright("draw", shift).alias("cell"))
    return by_bucket.agg(F.sum("size").alias("size"), count("*").alias("rows"))


def _find_cutoffs(
    doc_sizes: DataFrame, buckets: DataFrame, remainders: DataFrame, sorted_rows: int
) -> DataFrame:
    """Find the hash cutoff at which each source's cumulative word count is closest to its remainder (``rest``).

    Uses radix selection. Only the bucket containing the cutoff is split further: into smaller buckets while it has
    more than ``sorted_rows`` rows, and finally into individual hash values.
    """
    remainder = col("rest")
    size = col("size")
    shift = _INITIAL_SHIFT
    words_before = F.sum(size).over(Window.partitionBy("key").orderBy("cell")) - size
    while True:
        cutoff_buckets = (
            buckets.join(remainders, "key")
            .withColumn("rest", remainder - words_before)
            .filter((remainder >= 0) & (remainder < size))
        )
        if shift == 0:
            return cutoff_buckets.select(
                "key",
                (col("cell") + when(remainder > size / 2, 1).otherwise(0)).alias("cut"),
            )
        cutoff_buckets = checkpoint_to_storage(cutoff_buckets, "last-cells")
        candidates = lookup(
            doc_sizes.withColumn("cell", shiftright("draw", shift)),
            cutoff_buckets,
            ["key", "cell"],
            "left_semi",
        )
        shift = (
            0
            if cutoff_buckets.filter(col("rows") > sorted_rows).isEmpty()
            else max(shift - _BUCKET_BITS, 0)
        )
        buckets = _bucket_draws(candidates, shift)
        remainders = cutoff_buckets.select("key", "rest")
