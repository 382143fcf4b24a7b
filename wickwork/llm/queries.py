"""Predefined queries that run each operator with its production parameters on a folder of ``<name>.parquet`` tables.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``) and ``benchmark``
(``item_id``, ``text``).
"""

import logging
import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from wickwork.folders import (
    estimate_input_bytes,
    limit_listing_parallelism,
    create_scratch_folder,
)
from wickwork.llm import quality
from wickwork.llm.credentials import STRONG_KINDS, scan_secrets
from wickwork.llm.decontamination import flag_contaminated
from wickwork.llm.documents import text_or_empty, words
from wickwork.llm.language_model import score_documents
from wickwork.llm.mixing import Mixture, assign_cyclic_weights
from wickwork.llm.near_dedup import Similarity, find_near_duplicates
from wickwork.llm.pii import pseudonymize
from wickwork.llm.sharding import Sharding
from wickwork.llm.substring_dedup import remove_duplicate_spans
from wickwork.llm.token_counts import ProvenVocabulary, count_tokens
from wickwork.operators.lookup import lookup

log = logging.getLogger(__name__)

# Spark redacts the values of config keys that contain "secret".
SURROGATE_SECRET_CONF = "spark.wickwork.surrogateSecret"

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus. A single small file is repartitioned across all cores, as it would otherwise run in one task."""
    docs = read_table(spark, folder, "documents")
    if estimate_input_bytes(docs) <= _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_reference_sql(query: Callable) -> str:
    """Read a query's DuckDB reference SQL from this package. Only queries expressible in SQL have one."""
    return (files(__package__) / f"{query.__name__}.sql").read_text("utf-8")


def standard_vocabulary(tokenizer_dir: str | None = None) -> ProvenVocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ProvenVocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with cyclic source weights 3, 1, 2, a budget of 150% of the corpus and a two-epoch cap."""
    return Mixture(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), scale=1.5, max_epochs=2
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share 13 consecutive tokens with a benchmark item, allowing two substitutions."""
    return flag_contaminated(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base counts and whether it passes the base rules and the rules learned from the labels."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    evaluated = quality.evaluate_quality(
        docs, quality.learn_rules(docs, read_table(spark, folder, "labels"))
    )
    return evaluated.select(
        "doc_id", *quality.BASE_COUNTS, "base_failed", "kept", "rule"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mixture samples from each document, including repeats."""
    allocation = standard_mixture(read_documents(spark, folder)).allocation()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocation.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards, then read the files back to report each document's shard."""
    sharding = Sharding(read_documents(spark, folder))
    path = create_scratch_folder(spark, "shards") / "corpus"
    sharding.write(path)
    with limit_listing_parallelism(spark):
        written = spark.read.schema("doc_id long, row_bytes long, shard long").parquet(
            path
        )
    assignments = lookup(written, sharding.manifest(), ["shard"])
    return assignments.select(
        "doc_id", "shard", "depth", "row_bytes", "shard_bytes", "shard_rows"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking those whose 3-word shingle sets are at least 85% similar."""
    return find_near_duplicates(
        read_documents(spark, folder), Similarity(shingle_words=3, percent=85)
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each text with surrogates, keyed by the secret set in ``SURROGATE_SECRET_CONF``."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_SECRET_CONF,
        )
    docs = read_documents(spark, folder).select("doc_id", "text")
    return pseudonymize(docs, (secret or "public").encode())


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word windows that also occur earlier, and return word counts and a hash of each remaining text."""
    cleaned = remove_duplicate_spans(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", words()), 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's size in bytes and standard-vocabulary tokens, and whether it exceeds the context length."""
    return count_tokens(
        read_documents(spark, folder).select("doc_id", "text"), standard_vocabulary()
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under trigram and unigram models trained on 90% of the corpus."""
    return score_documents(
        read_documents(spark, folder), crc32(col("doc_id").cast("string")) % 10 != 0
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of those that need no paired match."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
