"""Near-duplicate detection: b-bit MinHash signatures, a multi-index Hamming join, and exact Jaccard verification.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. The representatives' signatures are indexed by ``hamming_join.MultiIndex``.
3. Each is first compared with the pivots of its buckets, which connects large duplicate clusters in linear time.
4. The join then reports all pairs within the radius that are not yet connected, so no edge is lost.

Only ASCII letters are lowercased before comparison. A text shorter than one shingle uses its whole word sequence as its
only shingle. A text without words, or a row with a null ``doc_id``, matches nothing and is kept. Rows that share a
``doc_id`` are treated as one document, using their lexicographically greatest text.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    pmod,
    row_number,
    when,
    xxhash64,
)

from wickwork.llm.batches import (
    Words,
    hash_ngrams,
    iter_rows,
    slice_by_size,
    mix64,
    split_text_batches,
)
from wickwork.llm.components import find_connected_components, with_root
from wickwork.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    checkpoint_to_storage,
    anti_join,
)
from wickwork.llm.hamming_join import SLICE_WEIGHT, SYMBOL_DTYPE, MultiIndex
from wickwork.operators.lookup import lookup
from wickwork.validation import require_positive_int

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"
_MAX_PIVOTS = 2
_LINKS_PER_BATCH = 10_000

# Approximate number of shingles compared against a pivot in one tile.
_STAR_WEIGHT = 10_000

# Sized so that a batch stays in the CPU cache while all permutations are applied.
_SHINGLES_PER_BATCH = 32_768


@dataclass(frozen=True)
class Similarity:
    """Two documents match if their ``shingle_words``-gram sets have a Jaccard similarity of at least ``percent``.

    The Hamming radius is the smallest for which a pair exactly at the threshold is missed with a probability of at most
    ``miss_rate``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        for name in ("shingle_words", "percent", "permutations"):
            require_positive_int(name, getattr(self, name))
        if self.percent > 100:
            raise ValueError(f"percent must be 100 or less, got {self.percent}")

    @property
    def radius(self) -> int:
        n = self.permutations
        p_mismatch = 1 - self.percent / 100
        pmf = [
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        ]
        return next(
            radius
            for radius in range(n + 1)
            if sum(pmf[radius + 1 :]) <= self.miss_rate
        )

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per document.

    ``slice_weight`` is about half the number of shingles that a task holds at once. It doesn't change the result.
    """
    return _assign_components(
        select_id_and_text(deduplicate_by_id(docs.select("doc_id", "text"))),
        similarity,
        slice_weight,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with its columns unchanged."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _assign_components(select_id_and_text(docs), similarity, SLICE_WEIGHT)
        .filter("NOT kept")
        .select("doc_id")
    )
    return anti_join(
        docs, col("doc_id"), checkpoint_to_storage(duplicate_ids, "near-copies")
    )


def _assign_components(
    texts: DataFrame, similarity: Similarity, slice_weight: int
) -> DataFrame:
    index = MultiIndex(
        similarity.permutations, similarity.radius, slice_weight=slice_weight
    )
    sketches = checkpoint_to_storage(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, similarity), _SKETCH_SCHEMA
        ),
        "sketches",
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sketches = sketches.withColumn(
        "fingerprint", when(is_matchable, col("fingerprint"))
    )
    exact_groups = (
        sketches.filter(is_matchable)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    with_representative = lookup(
        sketches,
        checkpoint_to_storage(exact_groups.filter("n > 1").drop("n"), "equal-sets"),
        ["fingerprint"],
        "left",
    )
    with_representative = with_representative.withColumn(
        "first", coalesce("first", "doc_id")
    )
    signatures = with_representative.filter(
        is_matchable & (col("first") == col("doc_id"))
    )
    signatures = signatures.select(
        "doc_id", "signature", col("n_shingles").alias("weight")
    )

    bucket_members = index.shared_buckets(signatures)
    candidate_ids = checkpoint_to_storage(
        bucket_members.select("doc_id").distinct(), "involved"
    )
    candidate_texts = checkpoint_to_storage(
        lookup(texts, candidate_ids, ["doc_id"], "left_semi"), "candidate-texts"
    )
    roots = find_connected_components(
        _verify_candidates(
            _find_pivot_candidates(bucket_members), candidate_texts, similarity
        )
    )
    unconnected_pairs = index.close_pairs(
        with_root(bucket_members, roots, "doc_id", "component"), signatures
    )
    roots = find_connected_components(
        _verify_candidates(unconnected_pairs, candidate_texts, similarity), roots
    )

    labelled = with_root(
        with_representative.select("doc_id", "n_shingles", "first"),
        roots,
        "first",
        "component_id",
    )
    is_root = col("doc_id").eqNullSafe(col("component_id"))
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_root.alias("kept")
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = _hash_shingles(
            Words.of(pc.ascii_lower(batch["text"])), similarity.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = np.zeros(
            (len(shingle_sets), similarity.permutations), SYMBOL_DTYPE
        )
        nonempty = np.flatnonzero(sizes)
        for row_slice in slice_by_size(sizes[nonempty], _SHINGLES_PER_BATCH):
            signatures[nonempty[row_slice]] = _compute_minhashes(
                [shingle_sets[row] for row in nonempty[row_slice]],
                similarity.permutations,
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def _hash_shingles(words: Words, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes = words.hashes
    ngram_hashes = hash_ngrams(word_hashes, shingle_words)

    def get_text_shingles(start: int, count: int) -> np.ndarray:
        if count < shingle_words:
            return hash_ngrams(word_hashes[start : start + count], shingle_words)[:1]
        sorted_hashes = np.sort(ngram_hashes[start : start + count - shingle_words + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return list(map(get_text_shingles, words.starts.tolist(), words.counts.tolist()))


def _compute_minhashes(shingle_sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """Return the minimum of each set under each permutation, hashed to a b-bit symbol."""
    elements = np.concatenate(shingle_sets).astype(np.uint32) | 1
    offsets = np.cumsum([0, *map(len, shingle_sets[:-1])])
    multipliers = mix64(np.arange(1, permutations + 1)).astype(np.uint32) | 1
    minhashes = np.stack(
        [
            np.minimum.reduceat(elements * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return mix64(minhashes).astype(SYMBOL_DTYPE)


def _find_pivot_candidates(bucket_members: DataFrame) -> DataFrame:
    """Pair each document with the pivots it shares the most buckets with. Hot pivots are salted across tiles."""
    pairs = (
        bucket_members.filter("doc_id != pivot")
        .repartition("doc_id")
        .groupBy("doc_id", "pivot")
    )
    pairs = pairs.agg(
        F.count("*").alias("shared"),
        ceil(F.max("bucket_weight") / _STAR_WEIGHT).alias("stars"),
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("shared"), "pivot")
    )
    tile = xxhash64("pivot", pmod(xxhash64("doc_id"), "stars")).alias("tile")
    top_pairs = pairs.withColumn("rank", rank).filter(col("rank") <= _MAX_PIVOTS)
    pivot_groups = top_pairs.groupBy(tile, "pivot").agg(
        collect_list("doc_id").alias("guests")
    )
    explode_expr = """inline(concat(
        array(named_struct('doc_id', pivot, 'partners', guests)),
        transform(guests, guest -> named_struct('doc_id', guest, 'partners', CAST(array() AS array<long>)))))"""
    return pivot_groups.selectExpr("tile", explode_expr).withColumn(
        "component", col("doc_id")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Check candidate pairs by exact Jaccard similarity and return enough edges to connect all matches."""

    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("tile", "doc_id", "component", "partners", "text")
        rows = (
            row
            for batch in split_text_batches(batches)
            for row in iter_rows(batch, *columns)
        )
        edges = (
            edge
            for _, tile in groupby(rows, itemgetter(0))
            for edge in _find_spanning_edges(tile, similarity)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
                ["low", "high"],
            )

    tiles = candidates.join(
        texts.withColumn("text", col("text").cast("binary")), "doc_id"
    ).repartition("tile")
    edges = tiles.sortWithinPartitions("tile", "doc_id").mapInArrow(
        verify_tiles, "low long, high long"
    )
    return checkpoint_to_storage(edges, "links")


def _find_spanning_edges(
    tile: Iterable[tuple], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges from a tile's rows in id order, using union-find to skip already connected pairs."""
    parents, pending = {}, defaultdict(list)

    def find_root(component: int) -> int:
        while (parent := parents.get(component, component)) != component:
            parents[component] = component = parents.get(parent, parent)
        return component

    for _, doc_id, component, candidate_ids, text in tile:
        current_doc = (component, similarity.shingles(text))
        for other_component, other_shingles in pending.pop(doc_id, ()):
            low, high = sorted((find_root(other_component), find_root(component)))
            if low != high and similarity.links(other_shingles, current_doc[1]):
                parents[high] = low
                yield low, high
        for candidate_id in candidate_ids:
            pending[candidate_id].append(current_doc)
