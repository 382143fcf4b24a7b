import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    replace_random_words,
    frame,
    edge_case_texts,
    random_words,
    random_text,
)
from wickwork.llm.components import find_connected_components
from wickwork.llm.hamming_join import SYMBOL_DTYPE, MultiIndex
from wickwork.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)


def make_corpus():
    """Build a corpus with variants above and below the similarity threshold, a transitive chain with
    dissimilar endpoints, exact duplicates, and shared boilerplate.
    """
    base = random_words("base", 150)
    chain = random_words("chain", 400)
    boilerplate = random_words("boilerplate", 100)
    texts = [
        " ".join(replace_random_words(base, seed, seed % 7)) for seed in range(150)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(boilerplate + random_words(seed, 5 + seed)) for seed in range(40)
    ]
    texts += [*edge_case_texts(), *edge_case_texts(), "É a b", "é A B", "É A b"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


def test_components_match_brute_force(spark):
    components = find_near_duplicates(frame(spark, make_corpus()), Similarity(3, 85))
    assert_same_rows(
        collect_rows(components),
        brute_force.find_duplicate_components(make_corpus(), 3, 85),
    )


def test_bucket_slicing_and_shuffle_joins_do_not_affect_results(strained):
    components = find_near_duplicates(frame(strained, make_corpus()), slice_weight=6000)
    assert_same_rows(
        collect_rows(components),
        brute_force.find_duplicate_components(make_corpus(), 5, 80),
    )


@pytest.mark.parametrize(("chunk_errors", "linked"), [(0, 0), (1, 0), (2, 50)])
def test_hamming_join_returns_each_unlinked_pair_within_radius_once(
    spark, chunk_errors, linked
):
    rng = np.random.default_rng(1)
    signatures = np.where(
        rng.random((90, 24)) < 0.2, rng.integers(1, 60_000, (90, 24)), 0
    ).astype(SYMBOL_DTYPE)
    rows = [(i, signature.tobytes(), 1) for i, signature in enumerate(signatures)]
    df = frame(spark, rows, "doc_id long, signature binary, weight long")
    index = MultiIndex(24, 7, chunk_errors, slice_weight=4000)
    members = index.shared_buckets(df).withColumn(
        "component", expr(f"IF(doc_id < {linked}, 0, doc_id)")
    )
    pairs = index.close_pairs(members, df).select("doc_id", explode("partners"))
    unlinked = [(a, b) for a, b in combinations(range(90), 2) if b >= linked]
    expected = [
        (a, b) for a, b in unlinked if (signatures[a] != signatures[b]).sum() <= 7
    ]
    assert len(expected) > 500 and sorted(collect_rows(pairs)) == expected


def test_long_shuffled_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    roots = find_connected_components(
        frame(spark, [*zip(nodes, nodes[1:]), (900, 901)], "low long, high long")
    )
    assert dict(collect_rows(roots.select("node", "root"))) == {
        **dict.fromkeys(range(1, 60), 0),
        901: 900,
    }


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text(1, 80)
    docs = [
        (5, text),
        (5, text),
        (5, "a"),
        (6, text),
        (None, text),
        (7, None),
        (8, None),
        (9, ""),
    ]
    assert_same_rows(
        collect_rows(drop_near_duplicates(frame(spark, docs))), [docs[0], *docs[4:]]
    )
