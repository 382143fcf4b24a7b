import random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import frame, edge_case_texts, random_words
from wickwork.llm.language_model import DirichletSmoothing, score_documents

DOCS_SCHEMA = "doc_id long, text string, trains boolean"


def random_sentences(seed, count):
    phrases = [" ".join(random_words(phrase_seed, 4)) for phrase_seed in range(30)]
    return " ".join(random.Random(seed).choices(phrases, k=count))


@pytest.mark.parametrize(
    ("order", "chunk_bytes", "shard_tokens"),
    [(3, 2**22, 10**6), (1, 900, 40_000), (4, 3000, 30_000)],
)
def test_scores_match_brute_force_across_chunk_and_shard_sizes(
    spark, order, chunk_bytes, shard_tokens
):
    texts = (
        [random_sentences(seed, seed) for seed in range(70)]
        + edge_case_texts()
        + edge_case_texts()[:-1]
    )
    docs = [(i, text, i % 4 != 0) for i, text in enumerate(texts)] + [
        (None, "ONE more", None),
        (1, texts[1], True),
    ]
    scores = score_documents(
        frame(spark, docs, DOCS_SCHEMA),
        col("trains"),
        DirichletSmoothing(order),
        chunk_bytes,
        shard_tokens,
    )
    assert_same_rows(
        collect_rows(scores),
        brute_force.language_model_scores(docs, DirichletSmoothing(order)),
    )


def test_context_improves_held_out_score_unless_words_are_shuffled(spark):
    held_out = random_sentences("unseen", 100).split()
    docs = [(i, random_sentences(i, 50), True) for i in range(100)]
    docs += [
        (-1, " ".join(held_out), False),
        (-2, " ".join(random.Random(0).sample(held_out, len(held_out))), False),
    ]
    shuffled, original = sorted(
        score_documents(frame(spark, docs, DOCS_SCHEMA), col("trains"))
        .filter("held_out")
        .collect()
    )
    assert shuffled.base_score == pytest.approx(original.base_score)
    assert shuffled.score < original.base_score < 1.5 * original.score


@pytest.mark.parametrize(
    "docs", [[(1, "a b c", False)], [(1, None, True)], [(1, "", False), (2, " ", True)]]
)
def test_handles_empty_training_data(spark, docs):
    scores = score_documents(frame(spark, docs, DOCS_SCHEMA), col("trains"))
    assert_same_rows(
        collect_rows(scores),
        brute_force.language_model_scores(docs, DirichletSmoothing()),
    )
