import random

import numpy as np

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import frame, edge_case_texts, random_words
from wickwork.llm.decision_list import DecisionList, learn_decision_list
from wickwork.llm.quality import (
    BASE_COUNTS,
    evaluate_quality,
    filter_by_quality,
    learn_rules,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_base_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#<\n", "\n", "é😀\t"], k=length))
        for length in range(0, 300, 3)
    ]
    docs = list(enumerate(edge_case_texts() + random_texts))
    expected = []
    for doc_id, text in docs:
        counts = brute_force.base_counts(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    quality_df = evaluate_quality(frame(spark, docs), DecisionList()).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept"
    )
    assert_same_rows(collect_rows(quality_df), expected)


def test_learned_rules_generalize_to_held_out_documents(spark):
    # Synthetic low-quality text: tables, all caps and columns of numbers.
    junk_formatters = [
        " | ".join,
        lambda words: " ".join(words).upper(),
        lambda words: " 1984 ".join(words),
    ]
    docs = [
        (
            i,
            (junk_formatters[i % 3] if i % 4 == 0 else " ".join)(
                random_words(i, 60 + i % 50)
            ),
        )
        for i in range(400)
    ]
    labels_df = frame(
        spark,
        [(i, int(i % 4 != 0)) for i in range(200)] + [(201, None), (None, 0), (999, 0)],
        LABELS_SCHEMA,
    )
    rules = learn_rules(frame(spark, docs), labels_df, max_examples=150)
    assert 2 <= len(rules.rules) <= 4
    assert rules == learn_rules(
        frame(spark, docs[::-1], partitions=5), labels_df, max_examples=150
    )
    kept_ids = {
        row.doc_id
        for row in filter_by_quality(frame(spark, docs[200:]), rules).collect()
    }
    assert len(kept_ids ^ {i for i in range(200, 400) if i % 4}) <= 2


def test_learns_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "abcd"}
    is_bad = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (features["c"] > 0.9)
    noisy_labels = is_bad ^ (rng.random(3000) < 0.03)
    rules = learn_decision_list(
        {name: values[:2000] for name, values in features.items()}, noisy_labels[:2000]
    )
    assert sum(map(len, rules.rules)) <= 10
    rows = list(
        zip(*(values[2000:].tolist() for values in (*features.values(), is_bad)))
    )
    held_out_df = frame(
        spark, rows, "a double, b double, c double, d double, bad boolean"
    )
    assert (
        held_out_df.filter(
            rules.rejecting_rule().isNotNull() != held_out_df.bad
        ).count()
        < 25
    )


def test_single_class_or_inseparable_examples_yield_no_rules():
    assert not learn_decision_list({"a": np.arange(9.0)}, np.ones(9, bool)).rules
    assert not learn_decision_list({"a": np.arange(9.0)}, np.zeros(9, bool)).rules
    assert not learn_decision_list({"a": np.ones(9)}, np.arange(9) < 4).rules
    assert not learn_decision_list({"a": np.ones(0)}, np.ones(0, bool)).rules
