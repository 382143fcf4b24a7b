"""Quality rules: two fixed base rules, followed by a decision list learned from labelled documents.

All text processing uses built-in expressions, and evaluating the rules requires no shuffle. A null or empty text has no
words, so all its counts are 0 and it fails the base rules. Each row is evaluated on its own text, regardless of its
``doc_id`` or any duplicate rows.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wickwork.llm.decision_list import DecisionList, learn_decision_list
from wickwork.llm.documents import (
    WORD_PATTERN,
    bind_once,
    pack_rows,
    checkpoint_to_storage,
    unpack_rows,
    text_or_empty,
    words,
)
from wickwork.operators.lookup import lookup
from wickwork.validation import require_positive_int

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to the learned rules, as (numerator, denominator) count columns.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

_START_BITS = 31


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> DecisionList:
    """Learn rules that reject documents labelled ``quality`` 0, among those that pass the base rules.

    The list is fitted on the statistics of at most ``max_examples`` labelled documents, sampled by a seeded hash of
    their ids. Null labels are ignored. If an id has several labels, the lowest is used.
    """
    require_positive_int("max_examples", max_examples)
    sample_key = xxhash64(lit(seed), "doc_id")
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = checkpoint_to_storage(
        matched_labels.orderBy(sample_key).limit(max_examples), "labels"
    )
    labelled = lookup(docs.select("doc_id", "text"), sample, ["doc_id"])
    features = (
        _compute_statistics(labelled)
        .filter("NOT base_failed")
        .select("row.doc_id", "row.bad", *_RATIOS)
    )
    rows = features.orderBy(sample_key, *_RATIOS).limit(max_examples).collect()
    examples = {name: np.array([row[name] for row in rows], float) for name in _RATIOS}
    rules = learn_decision_list(examples, np.array([row.bad for row in rows], bool))
    log.info("Quality rules learned from %d documents: %s", len(rows), rules.sql())
    return rules


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``BASE_COUNTS``, ``base_failed``, the number of the learned ``rule`` that fires (or null), and ``kept``.

    Existing columns with the same names are overwritten.
    """
    evaluated = _apply_rules(docs, rules)
    return unpack_rows(
        evaluated,
        **{name: col(name) for name in (*BASE_COUNTS, "base_failed", "kept", "rule")},
    )


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass all rules, with their columns unchanged."""
    return unpack_rows(_apply_rules(docs, rules).filter("kept"))


def _apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    rule = rules.rejecting_rule()
    return _compute_statistics(docs).withColumns(
        {"rule": rule, "kept": ~col("base_failed") & rule.isNull()}
    )


def _compute_statistics(docs: DataFrame) -> DataFrame:
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = pack_rows(docs, text=text_or_empty(), words=words(), lines=lines)
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeat_words(col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_upper": _count_characters(r"\p{Lu}"),
        "n_digits": _count_characters("0-9"),
    }
    # A generator stops the optimizer from recomputing a count in every filter and ratio that references it.
    count_columns = inline(
        array(
            struct(*(count.cast("long").alias(name) for name, count in counts.items()))
        )
    )
    ratios = {
        name: col(num) / greatest(col(denom), lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return tokenized.select("row", count_columns).withColumns(
        {**ratios, "base_failed": base_failed}
    )


def _count_characters(character_class: str) -> Column:
    return length(regexp_replace("text", f"[^{character_class}]+", ""))


def _count_repeat_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting numbers is much cheaper than sorting strings, so only trigrams that share a hash are compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), _START_BITS).bitwiseOR(start)

    def to_trigram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(tokens, start + 1, 3)).alias("text"),
            start.alias("start"),
        )

    packed = transform(sequence(lit(0), size(tokens) - 3), pack_hash_and_start)
    candidates = _filter_duplicates(packed, lambda x: shiftright(x, _START_BITS))
    starts = _filter_duplicates(
        transform(candidates, to_trigram_struct), lambda trigram: trigram["text"]
    )["start"]
    covered = array_distinct(
        flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
    )
    return when(size(tokens) > 3, size(covered)).otherwise(0)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort primarily by that key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, pos: Column) -> Column:
            return (key(item) == key(get(sorted_items, pos - 1))) | (
                key(item) == key(get(sorted_items, pos + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), keep_duplicates)
