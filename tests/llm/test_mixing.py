from collections import Counter

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import frame
from wickwork.llm.mixing import Mixture, allocate_targets, assign_cyclic_weights

DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCES_SCHEMA = "source string, source_size long, weight double"


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (0, [0, 0, 0, 0]),
        (30, [15, 10, 5, 0]),
        (80, [20, 40, 20, 0]),
        (170, [20, 60, 90, 0]),
        (9999, [20, 60, 2000, 0]),
    ],
)
def test_excess_budget_is_redistributed_within_source_caps(spark, budget, expected):
    sources = frame(
        spark,
        [("a", 10, 3.0), ("b", 30, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0)],
        SOURCES_SCHEMA,
    )
    targets = allocate_targets(sources, budget, max_epochs=2).select("source", "target")
    assert_same_rows(collect_rows(targets), zip("abcd", map(float, expected)))


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "é", "～", "😀", None]
    weights = assign_cyclic_weights(
        frame(spark, [(1, "x", source) for source in sources * 2], DOCS_SCHEMA),
        (3, 1, 2, 7),
    )
    assert dict(collect_rows(weights)) == dict(zip(sources, [3, 1, 2, 7, 3, 1]))


def test_source_allocation_is_within_half_a_document_of_target(spark, strained):
    sources = ["hot", "hot", "hot", "small", None, "light", "unlisted"]
    docs = [(i, "word " * (i % 41) or None, sources[i % 7]) for i in range(7000)]
    weights = [("hot", 4.0), ("small", 9.0), (None, 1.5), ("light", 0.3)]
    mixture, strained_mixture = (
        Mixture(
            frame(session, docs, DOCS_SCHEMA, partitions),
            frame(session, weights, "source string, weight double"),
            1.2,
            2,
        )
        for session, partitions in ((spark, 2), (strained, 5))
    )
    rows = mixture.allocation().collect()
    assert sorted(rows) == sorted(strained_mixture.allocation().collect()) and len(
        rows
    ) == len(docs)
    targets = {row.source: row.target for row in mixture.targets().collect()}
    assert sum(targets.values()) == pytest.approx(1.2 * sum(row.size for row in rows))
    for source, target in targets.items():
        assert (
            abs(
                sum(row.size * row.copies for row in rows if row.source == source)
                - target
            )
            <= 20
        )
    copies = {
        source: {row.copies for row in rows if row.source == source}
        for source in targets
    }
    assert copies == {
        "hot": {1, 2},
        "small": {2},
        None: {1, 2},
        "light": {0, 1},
        "unlisted": {0},
    }
    output_counts = Counter(row.doc_id for row in mixture.documents().collect())
    assert output_counts == Counter({row.doc_id: row.copies for row in rows})


def test_empty_texts_are_not_repeated_beyond_max_epochs(spark):
    docs = frame(
        spark, [(i, "" if i else "word", "a") for i in range(200)], DOCS_SCHEMA
    )
    assert (
        Mixture(docs, assign_cyclic_weights(docs, [1]), scale=3, max_epochs=2)
        .documents()
        .count()
        == 400
    )


def test_sorted_rows_limit_does_not_affect_allocation(spark):
    rows = [(i, "word " * (i % 5), "hot" if i % 9 else None) for i in range(20_000)] + [
        (7, "a b", "copied")
    ] * 10
    docs = frame(spark, rows, DOCS_SCHEMA)
    weights = frame(
        spark,
        [("hot", 1780.0), (None, 220.0), ("copied", 1.0)],
        "source string, weight double",
    )
    single_pass, multi_pass = (
        sorted(Mixture(docs, weights, 1.4, 2, sorted_rows=limit).allocation().collect())
        for limit in (len(rows), 1)
    )
    assert single_pass == multi_pass and {row.copies for row in multi_pass} == {1, 2}
