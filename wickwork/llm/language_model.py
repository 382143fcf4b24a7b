"""Score documents with an n-gram model of the corpus, implemented as a weighted backoff automaton.

Each chunk of documents is scored in a single left-to-right pass over the part of the automaton that its texts can
reach. The weights come from corpus-wide counts.

Tokens are words with A-Z lowercased, plus one end token per text; a null or empty text has only the end token. Every
row is scored and every training row is counted, regardless of its ``doc_id`` and including duplicates. Without any
training text, every token maps to the unknown token and all scores are 0.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from wickwork.llm.backoff_automaton import ROOT, BackoffAutomaton
from wickwork.llm.documents import task_count
from wickwork.llm.ngram_counts import (
    CHUNK_BYTES,
    END_TOKEN,
    SHARD_TOKENS,
    Chunk,
    count_ngrams,
    encode_chunks,
)
from wickwork.validation import require_positive_int

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class DirichletSmoothing:
    """Hierarchical Dirichlet smoothing (MacKay and Peto, 1995) of n-grams up to ``order``.

    A word's probability given a history ``h`` is ``(c(h w) + m * p) / (c(h) + m)``, where ``p`` is its probability
    given the next shorter history. The prior mass ``m = strength * c(h) ** growth`` follows Heaps' law for the number
    of distinct words that follow ``h``. Unigrams, including one unknown word, get a pseudocount of ``added``.
    """

    order: int = 3
    added: float = 0.1
    strength: float = 8.0
    growth: float = 0.75

    def __post_init__(self):
        require_positive_int("order", self.order)
        if self.added <= 0 or self.strength <= 0:
            raise ValueError("added and strength must be positive")

    def prior_mass(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * history_counts**self.growth


def score_documents(
    docs: DataFrame,
    is_training: Column,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    chunk_bytes: int = CHUNK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (across the
    corpus), and the text's log10 probability under the unigram model (``base_score``) and the full model (``score``).
    ``chunk_bytes`` and ``shard_tokens`` bound memory use per task and do not affect the result.
    """
    chunks = encode_chunks(docs, coalesce(is_training, lit(False)), chunk_bytes)
    n_chunks, n_tokens, train_tokens = chunks.selectExpr(
        "count(*)", "nvl(sum(n_tokens), 0)", "nvl(sum(train_tokens), 0)"
    ).first()
    n_shards = max(math.ceil(n_tokens / shard_tokens), 1)
    counts = [
        count_ngrams(chunks, order, n_shards) for order in range(1, smoothing.order + 1)
    ]
    vocab_size = counts[0].selectExpr("nvl(sum(n_distinct), 0)").first()[0]
    unigram_total = train_tokens + smoothing.added * (vocab_size + 1)

    def score_chunk(chunk_rows: pa.Table, shard_counts: pa.Table) -> pa.Table:
        chunk, shard_counts = Chunk.decode(chunk_rows, 0), shard_counts.sort_by("shard")
        counts_by_order = [
            pc.list_flatten(
                shard_counts.filter(pc.field("order") == order)["counts"]
            ).to_numpy()
            for order in range(1, smoothing.order + 1)
        ]
        automaton = build_automaton(chunk, counts_by_order, unigram_total, smoothing)
        bounds = chunk.bounds

        def sum_by_document(token_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(token_values[1:], bounds[:-1])

        return pa.table(
            {
                "doc_id": chunk_rows["doc_ids"][0].values,
                "held_out": ~chunk.training,
                "n_tokens": np.diff(bounds),
                "n_known": sum_by_document(counts_by_order[0][chunk.ngrams(1).at] > 0),
                "train_tokens": np.full(len(chunk.training), train_tokens),
                "base_score": sum_by_document(automaton.weights[chunk.codes]),
                "score": sum_by_document(automaton.traverse(chunk.codes)),
            }
        )

    grouped_chunks, grouped_counts = (
        df.repartition(task_count(n_chunks, 2), "chunk").groupBy("chunk")
        for df in (chunks, reduce(DataFrame.union, counts))
    )
    return grouped_chunks.cogroup(grouped_counts).applyInArrow(
        score_chunk, _SCORES_SCHEMA
    )


def build_automaton(
    chunk: Chunk,
    counts: list[np.ndarray],
    unigram_total: float,
    smoothing: DirichletSmoothing,
) -> BackoffAutomaton:
    """Build the states and arcs for the chunk's n-grams that occur in the training data.

    ``counts`` holds one array per order, and ``unigram_total`` normalizes the smoothed unigram counts.
    """
    alphabet_size = len(chunk.words)
    labels = []
    weights = []
    targets = []
    failure_weights = [np.zeros(1)]
    failure_targets = [np.array([ROOT])]
    prev_order = None
    for order, count in enumerate(counts, 1):
        ngrams = chunk.ngrams(order)
        arcs = np.arange(alphabet_size) if prev_order is None else np.flatnonzero(count)
        ends = ngrams.ends[arcs]
        if prev_order is None:
            source = backoff_state = np.full(alphabet_size, ROOT)
            probability = (count + smoothing.added) / unigram_total
        else:
            history = prev_order.at[ends - 1]
            suffix = prev_order.at[ends]
            source = prev_order.state[history]
            backoff_state = prev_order.state[suffix]
            mass = smoothing.prior_mass(prev_order.count[history])
            probability = (count[arcs] + mass * prev_order.probability[suffix]) / (
                prev_order.count[history] + mass
            )

        # An n-gram gets its own state if it can be a history. Otherwise its arc has the same target as its suffix's.
        is_history = (
            (count[arcs] > 0)
            & (order < smoothing.order)
            & ((chunk.codes[ends] != END_TOKEN) | (order == 1))
        )
        target = np.where(
            is_history,
            sum(map(len, failure_targets)) + np.cumsum(is_history) - 1,
            backoff_state,
        )
        history_counts = count[arcs][is_history]
        failure_weights.append(
            -np.log10(1 + history_counts / smoothing.prior_mass(history_counts))
        )
        failure_targets.append(backoff_state[is_history])
        labels.append(source * alphabet_size + chunk.codes[ends])
        weights.append(np.log10(probability))
        targets.append(target)
        prev_order = _OrderState(
            ngrams.at, count, np.zeros(len(count)), np.full(len(count), ROOT)
        )
        prev_order.probability[arcs], prev_order.state[arcs] = probability, target

    sort_idx = np.argsort(np.concatenate(labels))
    arc_arrays = [
        np.concatenate(parts)[sort_idx] for parts in (labels, weights, targets)
    ]
    failure_arrays = map(np.concatenate, (failure_weights, failure_targets))
    return BackoffAutomaton(
        alphabet_size, smoothing.order - 1, *arc_arrays, *failure_arrays
    )


@dataclass(frozen=True)
class _OrderState:
    """Inputs for building the next order: the n-gram ending at each position, and each n-gram's count and arc."""

    at: np.ndarray
    count: np.ndarray
    probability: np.ndarray
    state: np.ndarray
