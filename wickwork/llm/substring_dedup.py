"""Substring deduplication by relative Lempel-Ziv parsing.

The corpus serves as its own dictionary. It is split into reference blocks, every passage is factorized against the
earlier blocks, and long factors are the duplicate spans. Parsing against every block would be quadratic, so two indexes
prune blocks that cannot contribute a long factor, with no false negatives:

1. Equal windows have the same minimizer (Schleimer, Wilkerson and Aiken, 2003). Text whose minimizers are unique
   is neither a factor nor the source of one, and is excluded from the blocks.
2. Each window of a block links to the last earlier block that contains its hash. Using the last instead of the first
   avoids skew, since no single block becomes the reference for every copy of a passage.

Hashes only select candidate blocks; the parse compares the actual words. "Earlier" means a smaller ``doc_id``, or an
earlier start in the same document. Null and empty texts have no words and are left unchanged. Rows that share a
``doc_id`` are deduplicated, keeping the greatest text. Rows with a null id cannot be ordered, so they are left
unchanged and are never used as a source.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    inline,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wickwork.llm.batches import (
    Words,
    hash_ngrams,
    iter_rows,
    run_start_mask,
    mix64,
    split_text_batches,
)
from wickwork.llm.documents import (
    WORD_PATTERN,
    select_id_and_text,
    deduplicate_by_id,
    pack_rows,
    checkpoint_to_storage,
    unpack_rows,
    text_or_empty,
    words,
)
from wickwork.llm.lempel_ziv import find_long_factors
from wickwork.operators.lookup import lookup
from wickwork.validation import require_positive_int

MIN_WORDS = 20

# Number of windows per block. Consecutive blocks overlap by the window width minus one word.
_BLOCK_WINDOWS = 256
_BLOCK_KEY = ["doc_id", "start"]
_SOURCE_KEY = ["source_doc_id", "source_start"]
_FACTOR_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "end", *_SOURCE_KEY)]
)


def find_factors(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find long factors: words ``start`` to ``end`` (exclusive) of ``doc_id`` that repeat those at ``source_start`` in
    ``source_doc_id``. Factors may overlap, and cover exactly the windows of ``min_words`` that also occur earlier.
    """
    return _compute_factors(deduplicate_by_id(docs.select("doc_id", "text")), min_words)


def remove_duplicate_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate spans from every ``text``, preserving the whitespace after each remaining word.

    Adds the original ``n_words``, ``n_removed`` and the removed ``spans`` (``start`` and ``end`` word offsets),
    replacing any existing columns with those names.
    """
    docs = deduplicate_by_id(docs)
    spans = checkpoint_to_storage(
        _merge_spans(_compute_factors(docs, min_words)), "duplicate-spans"
    )
    rows = lookup(
        pack_rows(docs, doc_id=col("doc_id")), spans, ["doc_id"], "left"
    ).withColumn("text", col("row.text"))
    words_with_whitespace = regexp_extract_all(
        text_or_empty(), lit(rf"{WORD_PATTERN}\s*"), 0
    )
    rows = rows.withColumns(
        {"pieces": words_with_whitespace, "spans": coalesce("spans", array())}
    )
    retained_segments = zip_with(
        array_prepend(col("spans.end"), 0),
        array_append(col("spans.start"), size("pieces")),
        lambda start, end: concat_ws("", F.slice("pieces", start + 1, end - start)),
    )
    return unpack_rows(
        rows,
        text=when(size("spans") > 0, concat_ws("", retained_segments)).otherwise(
            col("text")
        ),
        n_words=size("pieces").cast("long"),
        n_removed=aggregate(
            "spans", lit(0), lambda total, span: total + span["end"] - span["start"]
        ).cast("long"),
        spans=col("spans"),
    )


def _compute_factors(docs: DataFrame, width: int) -> DataFrame:
    require_positive_int("min_words", width)
    blocks = checkpoint_to_storage(
        _build_reference_blocks(select_id_and_text(docs).dropna(), width), "blocks"
    )
    links = checkpoint_to_storage(_link_to_earlier_blocks(blocks, width), "block-links")
    passage = F.slice(
        split("text", " "), col("first") + 1, col("last") - col("first") + width
    )
    targets = links.join(blocks, _BLOCK_KEY).select(
        "doc_id",
        (col("start") + col("first")).alias("start"),
        *_SOURCE_KEY,
        concat_ws(" ", passage).cast("binary").alias("passage"),
    )
    references = blocks.select(*_BLOCK_KEY, col("text").cast("binary")).toDF(
        *_SOURCE_KEY, "text"
    )
    output_schema = ", ".join(f"{name} long" for name in _FACTOR_SCHEMA.names)
    return targets.join(references, _SOURCE_KEY).mapInArrow(
        lambda batches: _factorize_batches(batches, width), output_schema
    )


def _build_reference_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Split the ranges of windows whose minimizers occur more than once into blocks: ``doc_id, start, text``."""
    # Sort so that a retried task gets the same batches, and hence the same keys, regardless of input order.
    runs = texts.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _find_minimizer_runs(batches, width),
        "key long, doc_id long, start int, length int, shared boolean",
    )
    flagged_runs = runs.withColumn(
        "shared", col("shared") | (count("*").over(Window.partitionBy("key")) > 1)
    )
    starts = collect_list("start")
    ends = collect_list(col("start") + col("length"))
    candidate_spans = arrays_zip(
        sort_array(array_except(starts, ends)).alias("start"),
        sort_array(array_except(ends, starts)).alias("end"),
    )
    candidate_spans = checkpoint_to_storage(
        flagged_runs.filter("shared")
        .groupBy("doc_id")
        .agg(candidate_spans.alias("stretches")),
        "stretches",
    )

    def split_into_blocks(span: Column) -> Column:
        def build_block(start: Column) -> Column:
            length = least(span["end"] - start, lit(_BLOCK_WINDOWS)) + width - 1
            return struct(
                start.alias("start"),
                concat_ws(" ", F.slice("words", start + 1, length)).alias("text"),
            )

        return transform(
            sequence(span["start"], span["end"] - 1, lit(_BLOCK_WINDOWS)), build_block
        )

    tokenized = lookup(texts, candidate_spans, ["doc_id"]).select(
        "doc_id", "stretches", words().alias("words")
    )
    return tokenized.select(
        "doc_id", inline(flatten(transform("stretches", split_into_blocks)))
    )


def _link_to_earlier_blocks(blocks: DataFrame, width: int) -> DataFrame:
    """Pair each block with its source blocks, giving the offsets of the ``first`` and ``last`` window linked to each."""
    windows = blocks.mapInArrow(
        lambda batches: _generate_windows(batches, width),
        "key long, doc_id long, start int, offset int, source_doc_id long, source_start int",
    )
    window_spec = Window.partitionBy("key").orderBy(*_BLOCK_KEY)
    linked = windows.withColumns(
        {
            source_col: coalesce(source_col, lag(block_col).over(window_spec))
            for source_col, block_col in zip(_SOURCE_KEY, _BLOCK_KEY)
        }
    )
    return (
        linked.dropna()
        .groupBy(*_BLOCK_KEY, *_SOURCE_KEY)
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    )


def _find_minimizer_runs(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows with the same minimizer; ``shared`` flags possible duplicates within a batch."""
    ngram_size = max(2 * width // 5, 1)
    ngrams_per_window = width - ngram_size + 1
    for batch in split_text_batches(batches):
        tokenized = Words.of(batch["text"])
        row_index, position = tokenized.windows(width)
        if not len(row_index):
            continue
        ngram_hashes = hash_ngrams(tokenized.hashes, ngram_size)
        minimizer = _sliding_minimum(ngram_hashes, ngrams_per_window)[position]
        run_starts = np.flatnonzero(run_start_mask(row_index, minimizer))
        order = np.argsort(minimizer[run_starts])
        length = np.diff(run_starts, append=len(row_index))[order]
        row_index, position, minimizer = (
            values[run_starts[order]] for values in (row_index, position, minimizer)
        )
        doc_id = batch["doc_id"].to_numpy()[row_index]
        is_first = run_start_mask(minimizer)
        in_another_run = ~is_first | np.append(~is_first[1:], False)
        yield pa.record_batch(
            {
                "key": _shuffle_keys(minimizer, is_first, doc_id, position),
                "doc_id": doc_id,
                "start": (position - tokenized.starts[row_index]).astype(np.int32),
                "length": length.astype(np.int32),
                "shared": in_another_run
                | _may_have_duplicate_windows(
                    ngram_hashes, position, length, ngrams_per_window
                ),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _may_have_duplicate_windows(
    ngram_hashes: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    ngrams_per_window: int,
) -> np.ndarray:
    """Flag runs that may contain two equal windows, which would have to start with the same n-gram."""
    is_repeated = np.zeros(len(ngram_hashes), bool)
    for distance in range(1, ngrams_per_window):
        is_repeated[:-distance] |= ngram_hashes[:-distance] == ngram_hashes[distance:]
    prefix_sums = np.append(0, np.cumsum(is_repeated))
    return (length > ngrams_per_window) | (
        prefix_sums[start + length] > prefix_sums[start]
    )


def _generate_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's windows, with the source block set when an earlier occurrence is in the same batch."""
    for batch in split_text_batches(batches):
        batch = batch.sort_by([(name, "ascending") for name in _BLOCK_KEY])
        tokenized = Words.of(batch["text"])
        block, position = tokenized.windows(width)
        hashes = hash_ngrams(tokenized.hashes, width)[position]
        order = np.argsort(hashes, kind="stable")
        source = np.empty_like(block)
        source[order] = np.where(
            run_start_mask(hashes[order]), -1, np.roll(block[order], 1)
        )
        # For consecutive windows with the same known source, only the first and last are needed.
        is_run_start = run_start_mask(block, source)
        emit_mask = (source < 0) | is_run_start | np.append(is_run_start[1:], True)
        block = block[emit_mask]
        source = source[emit_mask]
        position = position[emit_mask]
        block_keys = batch.select(_BLOCK_KEY).take(block)
        source_keys = batch.select(_BLOCK_KEY).take(pa.array(source, mask=source < 0))
        yield pa.record_batch(
            {
                "key": _shuffle_keys(
                    hashes[emit_mask],
                    source < 0,
                    block_keys["doc_id"].to_numpy(),
                    position,
                ),
                **dict(zip(_BLOCK_KEY, block_keys.columns)),
                "offset": (position - tokenized.starts[block]).astype(np.int32),
                **dict(zip(_SOURCE_KEY, source_keys.columns)),
            }
        )


def _shuffle_keys(
    hashes: np.ndarray, is_first: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Use each hash as the shuffle key only for its first row in a batch. The other rows are already resolved and get
    pseudorandom keys, so even a passage that appears in every document does not create a hot key.
    """
    return np.where(
        is_first, hashes, mix64(mix64(doc_id) + position.astype(np.uint64))
    ).view(np.int64)


def _factorize_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        factors = []
        pairs = iter_rows(batch, *_BLOCK_KEY, *_SOURCE_KEY, "passage", "text")
        for doc_id, start, source_id, source_start, passage, block in pairs:
            passage_offset = start - source_start if doc_id == source_id else None
            for factor in find_long_factors(
                passage.split(), block.split(), width, passage_offset
            ):
                span_start = start + factor.start
                factors.append(
                    (
                        doc_id,
                        span_start,
                        span_start + factor.length,
                        source_id,
                        source_start + factor.source,
                    )
                )
        if factors:
            yield pa.record_batch(list(zip(*factors)), _FACTOR_SCHEMA)


def _merge_spans(factors: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent factors into sorted, disjoint ``spans``."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = factors.withColumn(
        "opens", when(col("start") <= prev_max_end, 0).otherwise(1)
    )
    spans = with_start_flag.withColumn(
        "span", F.sum("opens").over(window_spec)
    ).groupBy("doc_id", "span")
    spans = spans.agg(
        F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
