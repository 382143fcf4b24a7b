"""Test the built-in queries and the pipeline on the sample corpus against SQL and brute-force references."""

import hashlib
import os
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm import brute_force
from wickwork.llm import queries
from wickwork.llm.language_model import DirichletSmoothing

DATA_DIR = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
QUERIES_WITH_SQL = [queries.repeated_passage_removal, queries.near_duplicate_components]
QUERIES_WITHOUT_SQL = [
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.pseudonymized_documents,
    queries.source_mix,
    queries.token_counts,
    queries.shard_assignment,
    queries.language_model_scores,
    queries.secret_spans,
]


def read_column_by_key(table, column, key="doc_id"):
    return {
        row[key]: row[column]
        for row in pq.read_table(f"{DATA_DIR}/{table}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts():
    return read_column_by_key("documents", "text")


@pytest.fixture(scope="module")
def result(spark):
    with ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, DATA_DIR).collect(), query
            )
            for query in [corpus_pipeline.run, *QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL]
        }
    return lambda query: futures[query].result()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{DATA_DIR}/documents.parquet").create_view("documents")
        assert_same_rows(
            result(query), conn.sql(queries.read_reference_sql(query)).fetchall()
        )


def test_flags_documents_with_benchmark_contamination(result, texts):
    def extract_ngrams(text):
        return set(
            brute_force.windows(re.findall(r"[^\W_]+", (text or "").lower()), 13)
        )

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams, read_column_by_key("benchmark", "text", "item_id").values()
        )
    )
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if benchmark_ngrams & extract_ngrams(text)
    }
    assert expected_ids and expected_ids == {
        row.doc_id
        for row in result(queries.benchmark_contamination)
        if row.contaminated
    }


def test_quality_verdicts_match_labels(result, texts):
    rows = result(queries.quality_verdicts)
    labels = read_column_by_key("labels", "quality")
    assert_same_rows(
        [row[:6] for row in rows],
        [(i, *brute_force.base_counts(text)) for i, text in texts.items()],
    )
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_pseudonymization_replaces_pii_and_preserves_other_text(result, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+|(?i:[0-9a-f]{40})"
    )
    for row in result(queries.pseudonymized_documents):
        pii_values = pii_pattern.findall(texts[row.doc_id])
        assert len(pii_values) == row.n_entities and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", texts[row.doc_id])


def test_each_source_meets_its_water_filling_target(result, texts):
    rows = result(queries.source_mix)
    assert {row.doc_id: row.size for row in rows} == {
        i: len(brute_force.words(text)) for i, text in texts.items()
    }
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    weights = [(3, 1, 2)[i % 3] for i in range(len(sources))]
    water_level = max(target / weight for (*_, target), weight in zip(sources, weights))
    assert sum(target for *_, target in sources) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for (source, size, target), weight in zip(sources, weights):
        source_rows = [row for row in rows if row.source == source]
        assert size == sum(row.size for row in source_rows) and target == pytest.approx(
            min(2 * size, water_level * weight)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken <= 2 * row.size for row in rows)


def test_token_counts_match_tokenizers_library(result, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    counts = {
        i: len(tokenizer.encode(text, add_special_tokens=False))
        for i, text in texts.items()
    }
    expected = [
        (i, len(texts[i].encode()), count, count > 1024) for i, count in counts.items()
    ]
    assert_same_rows(result(queries.token_counts), expected)


def test_each_document_is_written_to_exactly_one_shard(result, texts):
    assert sorted(row.doc_id for row in result(queries.shard_assignment)) == sorted(
        texts
    )


def test_scores_match_brute_force_and_beat_unigram_baseline_on_held_out_text(
    result, texts
):
    rows = result(queries.language_model_scores)
    docs = [
        (i, text, zlib.crc32(str(i).encode()) % 10 != 0) for i, text in texts.items()
    ]
    assert_same_rows(
        rows, brute_force.language_model_scores(docs, DirichletSmoothing())
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_strong_secrets_match_brute_force(result, texts):
    for row in result(queries.secret_spans):
        spans = brute_force.strong_secrets(texts[row.doc_id])
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_pipeline_keeps_only_documents_that_pass_every_stage(result, texts):
    quality_docs = [
        (row.doc_id, texts[row.doc_id])
        for row in result(queries.quality_verdicts)
        if row.kept
    ]
    deduplicated_ids = {
        doc_id
        for doc_id, *_, is_kept in brute_force.find_duplicate_components(
            quality_docs, 5, 80
        )
        if is_kept
    }
    clean_ids = deduplicated_ids - {
        row.doc_id
        for row in result(queries.benchmark_contamination)
        if row.contaminated
    }
    rows = result(corpus_pipeline.run)
    copy_counts = Counter(row.doc_id for row in rows)
    assert copy_counts.keys() <= clean_ids < deduplicated_ids and set(
        copy_counts.values()
    ) == {1, 2}
    assert all(row.text == texts[row.doc_id] and row.shard for row in rows)
    word_counts = {
        doc_id: len(brute_force.words(texts[doc_id])) for doc_id in clean_ids
    }
    assert sum(
        word_counts[doc_id] for doc_id in copy_counts.elements()
    ) == pytest.approx(1.5 * sum(word_counts.values()), rel=0.02)
