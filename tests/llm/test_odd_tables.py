"""Test every operator and pipeline stage with empty input, edge-case rows and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

import pytest
from pyspark.sql.functions import col, lit

from corpus_pipeline import STAGES
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    frame,
    edge_case_texts,
    random_text,
)
from wickwork.llm import quality
from wickwork.llm.credentials import scan_secrets
from wickwork.llm.decontamination import flag_contaminated
from wickwork.llm.language_model import score_documents
from wickwork.llm.near_dedup import find_near_duplicates
from wickwork.llm.pii import pseudonymize
from wickwork.llm.queries import read_table, standard_mixture, standard_vocabulary
from wickwork.llm.sharding import Sharding
from wickwork.llm.substring_dedup import remove_duplicate_spans
from wickwork.llm.token_counts import count_tokens

DOCS_SCHEMA = "doc_id long, text string, source string"
BENCHMARK_TEXT = random_text("benchmark", 30)

# The email address and token are fake test data.
DUPLICATE_ROW = (
    20,
    f"{random_text(20, 70)} jo@mail.example.com token=00ff00ff00ff00ff",
    "a",
)
ROWS = [
    *((i, text, "ab"[i % 2]) for i, text in enumerate(edge_case_texts())),
    *[DUPLICATE_ROW] * 3,
    (21, DUPLICATE_ROW[1], None),
    (22, f"{random_text(22, 70)} {BENCHMARK_TEXT}", None),
    (None, random_text(23, 70), "b"),
    (None, None, None),
]

vocabulary = cache(standard_vocabulary)

# Maps each name to (callable with the pipeline stage signature, expected output row count for ROWS).
OPERATORS = {
    "flags": (
        lambda spark, docs, data_dir: flag_contaminated(
            docs, read_table(spark, data_dir, "benchmark")
        ),
        17,
    ),
    "verdicts": (
        lambda spark, docs, data_dir: quality.evaluate_quality(
            docs, learn_quality_rules(spark, docs, data_dir)
        ),
        17,
    ),
    "surrogates": (lambda spark, docs, data_dir: pseudonymize(docs, b"key"), 17),
    "repeats": (lambda spark, docs, data_dir: remove_duplicate_spans(docs), 15),
    "allocation": (
        lambda spark, docs, data_dir: standard_mixture(docs).allocation(),
        17,
    ),
    "tokens": (lambda spark, docs, data_dir: count_tokens(docs, vocabulary()), 17),
    "shards": (lambda spark, docs, data_dir: Sharding(docs, 2000).assigned(), 17),
    "scores": (
        lambda spark, docs, data_dir: score_documents(docs, col("doc_id") > 2),
        17,
    ),
    "secrets": (lambda spark, docs, data_dir: scan_secrets(docs), 17),
    "components": (lambda spark, docs, data_dir: find_near_duplicates(docs), 15),
    **{
        name: (stage, row_count)
        for (name, stage), row_count in zip(STAGES, (7, 13, 16, None, 17))
    },
}


def learn_quality_rules(spark, docs, data_dir):
    return quality.learn_rules(docs, read_table(spark, data_dir, "labels"))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    frame(
        spark, [(0, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    frame(
        spark, [(20, 1), (20, 1), (21, None)], "doc_id long, quality int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    edge_cases = frame(spark, ROWS, DOCS_SCHEMA)
    tables = {
        "empty": frame(spark, [], DOCS_SCHEMA),
        "odd": edge_cases,
        "clashing": edge_cases.withColumns(
            {n: lit(n) for n in CONFLICTING_COLUMN_NAMES}
        ),
    }

    def run_operator(operator, docs):
        result = operator(spark, docs, data_dir)
        return [dict(zip(result.columns, row)) for row in collect_rows(result)]

    with ThreadPoolExecutor(6) as pool:
        return {
            (name, table): pool.submit(partial(run_operator, operator, docs))
            for name, (operator, _) in OPERATORS.items()
            for table, docs in tables.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_nulls_duplicates_and_long_texts_return_expected_row_count(results, name):
    row_count = len(results[name, "odd"].result())
    expected = OPERATORS[name][1]
    assert (
        row_count == expected if expected else len(ROWS) <= row_count <= 2 * len(ROWS)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_unmodified_and_do_not_affect_results(results, name):
    baseline, with_extras = (
        results[name, table].result() for table in ("odd", "clashing")
    )
    assert_same_rows(
        *(
            [[row[column] for column in baseline[0]] for row in rows]
            for rows in (with_extras, baseline)
        )
    )
    assert all(
        row[column] == column
        for row in with_extras
        for column in row.keys() - baseline[0].keys()
    )
