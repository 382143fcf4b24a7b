"""Compute corpus-wide n-gram counts for each chunk of text.

Counts are never pruned, so the model grows with the corpus and cannot fit in one task. Instead, each chunk's distinct
n-grams and local counts are partitioned into shards by hash. Each shard sums them and returns the totals to every chunk
in request order. Even the most frequent word therefore costs one entry per chunk, and responses need no join keys.
N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from wickwork.llm.batches import Words, hash_ngrams, run_start_mask, split_text_batches
from wickwork.llm.documents import checkpoint_to_storage, task_count, text_or_empty

# Code of the end-of-text token. It also precedes the first word, as that word's only context.
END_TOKEN = 0
_END_HASH = np.uint64(0x454E44)

CHUNK_BYTES = 4 * 2**20
SHARD_TOKENS = 1_500_000

_CHUNK_SCHEMA = "doc_ids array<long>, training array<boolean>, n_tokens long, train_tokens long, codes binary, words binary"
_COUNTS_SCHEMA = "chunk long, shard int, counts array<long>, n_distinct long"

# These tables have large rows, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class NGrams(NamedTuple):
    """The distinct n-grams of one order in a chunk, sorted by hash."""

    hashes: np.ndarray
    ends: np.ndarray
    at: np.ndarray


@dataclass(frozen=True)
class Chunk:
    """Documents concatenated as token ``codes``, which start with ``END_TOKEN`` and index the hashes in ``words``."""

    codes: np.ndarray
    words: np.ndarray
    training: np.ndarray

    @classmethod
    def decode(cls, rows: pa.RecordBatch | pa.Table, row_idx: int) -> "Chunk":
        n_bytes = 4 * (rows["n_tokens"][row_idx].as_py() + 1)
        byte_planes = np.frombuffer(
            pa.decompress(rows["codes"][row_idx].as_buffer(), n_bytes, "zstd"), np.uint8
        )
        codes = byte_planes.reshape(4, -1).T.copy().view("<i4").ravel()
        words = np.frombuffer(rows["words"][row_idx].as_py(), "<u8")
        return cls(codes, words, np.array(rows["training"][row_idx].as_py()))

    @property
    def bounds(self) -> np.ndarray:
        """The ``END_TOKEN`` positions. Document ``i`` starts after ``bounds[i]`` and ends with ``bounds[i + 1]``."""
        return np.flatnonzero(self.codes == END_TOKEN)

    def ngrams(self, order: int) -> NGrams:
        """Return the distinct n-grams of the given order.

        ``ends`` holds one end position per n-gram; ``at`` holds the index of the n-gram ending at each position, or -1.
        """
        if order == 1:
            positions = np.empty(len(self.words), np.int64)
            positions[self.codes] = np.arange(len(self.codes))
            hash_order = np.argsort(self.words)
            return NGrams(
                self.words[hash_order],
                positions[hash_order],
                np.argsort(hash_order).astype(np.int32)[self.codes],
            )
        is_valid_end = np.arange(len(self.codes)) >= order - 1
        for lag in range(1, order - 1):
            is_valid_end[lag:] &= self.codes[:-lag] != END_TOKEN
        ends = np.flatnonzero(is_valid_end)
        hashes = hash_ngrams(self.words[self.codes], order)[ends - (order - 1)]
        hash_order = np.argsort(hashes)
        hashes = hashes[hash_order]
        ends = ends[hash_order]
        is_run_start = run_start_mask(hashes)
        ngram_indices = np.full(len(self.codes), -1, np.int32)
        ngram_indices[ends] = np.cumsum(is_run_start) - 1
        return NGrams(hashes[is_run_start], ends[is_run_start], ngram_indices)


def encode_chunks(
    docs: DataFrame, is_training: Column, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize the corpus once into a checkpointed table with one row per ``chunk`` of whole documents."""
    texts = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        is_training.alias("training"),
    )
    chunks = texts.mapInArrow(
        lambda batches: map(_encode_chunk, split_text_batches(batches, chunk_bytes)),
        _CHUNK_SCHEMA,
    )
    return checkpoint_to_storage(
        chunks.withColumn("chunk", monotonically_increasing_id()),
        "chunks",
        **_LARGE_ROW_PARQUET_OPTIONS,
    )


def count_ngrams(chunks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return training ``counts`` for each ``chunk``'s n-grams. Sorted by ``shard``, they align with ``Chunk.ngrams``.

    The ``n_distinct`` column sums to the number of distinct n-grams in the training texts.
    """
    requests = chunks.drop("doc_ids").mapInArrow(
        lambda batches: _build_count_requests(batches, order, n_shards),
        "chunk long, shard int, hashes binary, counts array<long>",
    )
    totals = (
        requests.repartitionById(task_count(n_shards), "shard")
        .groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _COUNTS_SCHEMA)
    )
    return checkpoint_to_storage(
        totals.withColumn("order", lit(order)),
        "ngram-counts",
        **_LARGE_ROW_PARQUET_OPTIONS,
    )


def _encode_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(pc.ascii_lower(batch["text"]))
    # To improve compression, give frequent words small codes and store the codes as separate byte planes.
    frequency_order = np.argsort(-np.bincount(words.codes))
    codes = np.append(
        np.insert(
            np.argsort(frequency_order)[words.codes] + 1, words.starts, END_TOKEN
        ),
        END_TOKEN,
    ).astype("<i4")
    is_training = batch["training"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "training": [is_training.tolist()],
            "n_tokens": [len(codes) - 1],
            "train_tokens": [int((words.counts + 1)[is_training].sum())],
            "codes": [
                pa.compress(
                    codes.view(np.uint8).reshape(-1, 4).T.tobytes(),
                    "zstd",
                    asbytes=True,
                )
            ],
            "words": [
                np.append(_END_HASH, words.vocabulary[frequency_order])
                .astype("<u8")
                .tobytes()
            ],
        }
    )


def _build_count_requests(
    batches: Iterable[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            chunk = Chunk.decode(batch, row_idx)
            ngrams = chunk.ngrams(order)
            train_indices = ngrams.at[1:][
                np.repeat(chunk.training, np.diff(chunk.bounds))
            ]
            counts = np.bincount(
                train_indices[train_indices >= 0], minlength=len(ngrams.hashes)
            )
            shard_ids = ((ngrams.hashes >> 32) * np.uint64(n_shards) >> 32).astype(
                np.int32
            )
            shard_starts = np.flatnonzero(run_start_mask(shard_ids))
            offsets = np.append(shard_starts, len(shard_ids)).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets * 8), pa.py_buffer(ngrams.hashes)]
            yield pa.record_batch(
                {
                    "chunk": np.full(
                        len(shard_starts), batch["chunk"][row_idx].as_py()
                    ),
                    "shard": shard_ids[shard_starts],
                    "hashes": pa.Array.from_buffers(
                        pa.binary(), len(shard_starts), buffers
                    ),
                    "counts": pa.ListArray.from_arrays(offsets, counts),
                }
            )


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    partial_counts = asked["counts"].combine_chunks()
    hashes = np.frombuffer(b"".join(asked["hashes"].to_pylist()), np.uint64)
    hash_order = np.argsort(hashes)
    run_starts = np.flatnonzero(run_start_mask(hashes[hash_order]))
    sums = np.add.reduceat(partial_counts.flatten().to_numpy()[hash_order], run_starts)
    totals = np.empty(len(hashes), np.int64)
    totals[hash_order] = sums.repeat(np.diff(run_starts, append=len(hashes)))
    offsets = partial_counts.offsets.to_numpy()
    return pa.table(
        {
            "chunk": asked["chunk"],
            "shard": asked["shard"],
            "counts": pa.ListArray.from_arrays(offsets - offsets[0], totals),
            "n_distinct": np.pad([np.count_nonzero(sums)], (0, len(asked) - 1)),
        }
    )
