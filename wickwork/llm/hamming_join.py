"""A multi-index Hamming self-join (Norouzi, Punjani and Fleet, 2012) on signatures of 16-bit symbols.

If two signatures differ in at most ``radius`` symbols and are split into ``radius // (chunk_errors + 1) + 1`` chunks,
at least one chunk has at most ``chunk_errors`` mismatches. Each choice of that many positions in a chunk defines a
*probe*, whose key is the rest of the chunk. Every pair within the radius therefore shares at least one probe key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from wickwork.llm.batches import concat_ranges, run_start_mask, slice_by_size
from wickwork.llm.documents import checkpoint_to_storage, task_count

SYMBOL_DTYPE = np.dtype("<u2")

# Each row assigns a document to a tile and lists its candidate matches there ("partners"), all with greater ids.
CANDIDATES_SCHEMA = "tile long, doc_id long, component long, partners array<long>"

# Buckets are split into slices of about this weight. Each row counts as at least 1/2048 of it.
SLICE_WEIGHT = 400_000
_MIN_WEIGHT = SLICE_WEIGHT // 2048

_KEYS_PER_TASK = 1_000_000
_PAIRS_PER_BATCH = 20_000


@dataclass(frozen=True)
class MultiIndex:
    """A multi-index hashing scheme for signatures of length ``symbols``."""

    symbols: int
    radius: int
    chunk_errors: int = 1
    slice_weight: int = SLICE_WEIGHT

    def __post_init__(self):
        if self.symbols // self._chunks <= self.chunk_errors:
            raise ValueError(
                f"a radius of {self.radius} leaves nothing of {self.symbols} symbols to index"
            )

    @property
    def _chunks(self) -> int:
        return self.radius // (self.chunk_errors + 1) + 1

    @cached_property
    def probes(self) -> list[tuple[int, ...]]:
        """The positions at which two signatures must match, for each probe."""
        chunks = (
            chunk.tolist()
            for chunk in np.array_split(np.arange(self.symbols), self._chunks)
        )
        return [
            probe
            for chunk in chunks
            for probe in combinations(chunk, len(chunk) - self.chunk_errors)
        ]

    def shared_buckets(self, signatures: DataFrame) -> DataFrame:
        """Bucket rows (``doc_id``, ``signature``, ``weight``) by probe key and drop singleton buckets.

        Adds the ``probe``, its ``key``, the ``pivot`` (the smallest id in the bucket) and the ``bucket_weight``.
        """
        # Each row explodes into many keys, so input file size is a poor guide to the number of partitions needed.
        signatures = signatures.repartition(
            task_count(signatures.count() * len(self.probes), _KEYS_PER_TASK), "doc_id"
        )
        max_len = max(map(len, self.probes))
        offsets = [
            [1 + SYMBOL_DTYPE.itemsize * pos for pos in (probe + probe)[:max_len]]
            for probe in self.probes
        ]
        offsets_col = from_json(lit(str(offsets)), "array<array<int>>")
        symbols = (
            substring("signature", col("offsets")[pos], SYMBOL_DTYPE.itemsize)
            for pos in range(max_len)
        )
        keys = signatures.select(
            "*", posexplode(offsets_col).alias("probe", "offsets")
        ).select(
            "doc_id",
            "probe",
            xxhash64("probe", *symbols).alias("key"),
            self._weight().alias("weight"),
        )
        buckets = keys.groupBy("key").agg(
            F.min("doc_id").alias("pivot"),
            count("*").alias("size"),
            F.sum("weight").alias("bucket_weight"),
        )
        shared_buckets = checkpoint_to_storage(
            buckets.filter("size > 1").drop("size"), "buckets"
        )
        return checkpoint_to_storage(keys.join(shared_buckets, "key"), "bucket-members")

    def close_pairs(self, members: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return each cross-``component`` pair within the radius exactly once, as ``CANDIDATES_SCHEMA`` rows.

        Each bucket is split into slices and each tile compares two of them, so a task holds at most two slices at a
        time. Slices of the bucket's largest component are not compared with each other, so the cost of a large,
        already connected cluster scales with the number of rows from other components in its buckets.
        """
        component_weights = members.groupBy("key", "component").agg(
            F.sum("weight").alias("weight")
        )
        bucket_stats = component_weights.groupBy("key").agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            self._slices(F.max("weight")).alias("inner"),
            self._slices(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        in_largest = col("component") == col("largest")
        salt = xxhash64("doc_id")
        own_slice = when(in_largest, col("outer") + pmod(salt, "inner")).otherwise(
            pmod(salt, "outer")
        )
        other_slices = sequence(
            lit(0), col("outer") + when(in_largest, 0).otherwise(col("inner")) - 1
        )
        tiled = (
            members.join(
                checkpoint_to_storage(
                    bucket_stats.filter(col("outer") > 0), "mixed-buckets"
                ),
                "key",
            )
            .join(signatures.select("doc_id", "signature"), "doc_id")
            .select("*", own_slice.alias("own"), explode(other_slices).alias("other"))
            .select(
                xxhash64("key", least("own", "other"), greatest("own", "other")).alias(
                    "tile"
                ),
                signum(col("own") - col("other")).cast("byte").alias("side"),
                *("probe", "doc_id", "component", "signature"),
            )
        )
        return (
            tiled.repartition("tile")
            .sortWithinPartitions("tile", "side")
            .mapInArrow(self._compare, CANDIDATES_SCHEMA)
        )

    def _weight(self) -> Column:
        return greatest("weight", lit(_MIN_WEIGHT))

    def _slices(self, weight: Column) -> Column:
        return ceil(weight / self.slice_weight)

    def _compare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            for left_idx, right_idx in self._close_rows(batch):
                yield _build_candidate_batch(batch, left_idx, right_idx)

    def _close_rows(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of pairs within the radius, in groups of complete tiles.

        Within a tile, side -1 is compared with side 1, and side 0 with itself.
        """
        tile, side, probe, component = (
            batch[name].to_numpy() for name in ("tile", "side", "probe", "component")
        )
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), SYMBOL_DTYPE
        ).reshape(-1, self.symbols)
        tile_starts = np.flatnonzero(run_start_mask(tile))
        tile_sizes = np.diff(tile_starts, append=len(tile))
        stop = np.repeat(tile_starts + tile_sizes, tile_sizes)
        upper_side_start = stop - np.repeat(
            np.add.reduceat(side > 0, tile_starts), tile_sizes
        )
        start = np.select(
            [side == 0, side < 0], [np.arange(len(tile)) + 1, upper_side_start], stop
        )

        def find_pairs(rows: np.ndarray) -> np.ndarray:
            pairs = np.stack(
                [
                    np.repeat(rows, (stop - start)[rows]),
                    concat_ranges(start[rows], (stop - start)[rows]),
                ]
            )
            pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
            return pairs[
                :,
                self._is_reported(
                    signatures[pairs[0]] != signatures[pairs[1]], probe[pairs[0]]
                ),
            ]

        for tile_group in slice_by_size(
            np.add.reduceat(stop - start, tile_starts), _PAIRS_PER_BATCH
        ):
            rows = concat_ranges(tile_starts[tile_group], tile_sizes[tile_group])
            yield np.hstack(
                [
                    find_pairs(rows[part])
                    for part in slice_by_size((stop - start)[rows], _PAIRS_PER_BATCH)
                ]
            )

    def _is_reported(self, mismatches: np.ndarray, probe: np.ndarray) -> np.ndarray:
        """Flag pairs that are within the radius and were found by their first shared probe, to avoid duplicates."""
        should_emit = mismatches.sum(axis=1, dtype=np.uint16) <= self.radius
        probe_errors = mismatches[should_emit].astype(np.float32) @ self._probe_matrix
        should_emit[should_emit] = probe_errors.argmin(axis=1) == probe[should_emit]
        return should_emit

    @cached_property
    def _probe_matrix(self) -> np.ndarray:
        return np.array(
            [[pos in probe for probe in self.probes] for pos in range(self.symbols)],
            np.float32,
        )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(run_start_mask(rows["tile"].to_numpy()))[-1]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _build_candidate_batch(
    batch: pa.RecordBatch, left_idx: np.ndarray, right_idx: np.ndarray
) -> pa.RecordBatch:
    ids = batch["doc_id"].to_numpy()
    min_id_rows = np.where(ids[left_idx] < ids[right_idx], left_idx, right_idx)
    sort_idx = np.argsort(min_id_rows)
    rows = np.union1d(left_idx, right_idx)
    offsets = np.append(np.searchsorted(min_id_rows[sort_idx], rows), len(min_id_rows))
    partners = pa.ListArray.from_arrays(
        offsets, np.maximum(ids[left_idx], ids[right_idx])[sort_idx]
    )
    return (
        batch.select(["tile", "doc_id", "component"])
        .take(rows)
        .append_column("partners", partners)
    )
