import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    replace_random_words,
    frame,
    edge_case_texts,
    random_words,
    random_text,
)
from wickwork.llm.lempel_ziv import find_long_factors
from wickwork.llm.substring_dedup import find_factors, remove_duplicate_spans

sequences = st.text("ab", max_size=50)


def make_corpus():
    """Build a corpus of overlapping passages, near-duplicates, periodic texts and texts with a two-word vocabulary."""
    rng = random.Random(0)
    source_words = random_words("source", 900)

    def make_passage():
        start = rng.randrange(800)
        num_copied = rng.choice([5, 19, 20, 21, 35, 300])
        num_new = rng.choice([0, 0, 1, 30])
        return source_words[start : start + num_copied] + random_words(
            rng.random(), num_new
        )

    texts = [
        " ".join(make_passage() + make_passage() + make_passage()) for _ in range(80)
    ]
    texts += [
        "\n".join(replace_random_words(source_words, seed, 12)) for seed in range(8)
    ]
    for period, extra in product(range(1, 25), (19, 20, 23)):
        cycle = [f"w{period}-{extra}-{i % period}" for i in range(period + extra)]
        texts += [
            " ".join(cycle),
            " ".join(
                [
                    *random_words(rng.random(), 9),
                    *map(str.upper, cycle),
                    *random_words(rng.random(), 9),
                ]
            ),
        ]
    texts += (
        [" ".join(rng.choices("ab", k=1500)) for _ in range(3)]
        + edge_case_texts()
        + [random_text("long", 100_000)]
    )
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@given(sequences, sequences, st.integers(1, 6), st.booleans())
def test_factors_cover_exactly_the_matching_windows(
    target, reference, width, self_match
):
    reference = target if self_match else reference
    factors = list(
        find_long_factors(target, reference, width, 0 if self_match else None)
    )
    assert all(
        target[pos : pos + length] == reference[source_pos : source_pos + length]
        for pos, source_pos, length in factors
    )
    source_positions = [
        reference.find(target[pos : pos + width])
        for pos in range(len(target) - width + 1)
    ]
    match_starts = [
        pos
        for pos, source_pos in enumerate(source_positions)
        if source_pos >= 0 and (source_pos < pos or not self_match)
    ]
    covered = {i for pos, _, length in factors for i in range(pos, pos + length)}
    assert covered == {pos + offset for pos in match_starts for offset in range(width)}


@pytest.mark.parametrize(
    ("session", "width"), [("spark", 20), ("strained", 20), ("spark", 4)]
)
def test_duplicate_span_removal_matches_brute_force(request, session, width):
    docs = make_corpus()
    expected_words = brute_force.deduplicate_substrings(docs, width)
    rows = remove_duplicate_spans(
        frame(request.getfixturevalue(session), docs), width
    ).collect()
    assert {row.doc_id: brute_force.words(row.text) for row in rows} == expected_words
    word_counts = {doc_id: len(brute_force.words(text)) for doc_id, text in docs}
    assert all(
        row.n_words
        == word_counts[row.doc_id]
        == row.n_removed + len(expected_words[row.doc_id])
        for row in rows
    )


def test_every_factor_references_an_identical_earlier_span(spark):
    words = {doc_id: brute_force.words(text) for doc_id, text in make_corpus()}
    factors = find_factors(frame(spark, make_corpus())).collect()
    assert len(factors) > 300
    for doc_id, start, end, source_id, source_start in factors:
        assert end - start >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            words[doc_id][start:end]
            == words[source_id][source_start : source_start + end - start]
        )


def test_preserves_whitespace_and_handles_null_or_duplicate_ids(spark):
    passage = random_text(1, 20)
    docs = [
        (1, f"  {passage}"),
        (1, f"  {passage}"),
        (2, f"a\n\nb\t{passage}\nc\n"),
        (None, passage),
        (3, None),
    ]
    deduplicated_df = remove_duplicate_spans(frame(spark, docs)).select(
        "doc_id", "text", "n_removed"
    )
    expected = [
        (1, f"  {passage}", 0),
        (2, "a\n\nb\tc\n", 20),
        (None, passage, 0),
        (3, None, 0),
    ]
    assert_same_rows(collect_rows(deduplicated_df), expected)
