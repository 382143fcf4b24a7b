"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Limit the text per batch, because tasks expand it into arrays roughly twenty times its size.
MAX_BATCH_BYTES = 4 * 2**20

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    "right",
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` of ``text`` each. An oversized text stays whole in its own batch."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def iter_rows(batch: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    """Iterate over the selected columns of a batch, with one tuple of Python values per row."""
    return zip(*(batch[name].to_pylist() for name in column_names))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= _GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a text batch. ``codes`` index the 64-bit hashes in ``vocabulary``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(non_empty).dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            np.bincount(text_indices, minlength=len(texts)),
        )

    @property
    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each word n-gram, in order. N-grams never span multiple texts."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), concat_ranges(
            self.starts, ngram_counts
        )
