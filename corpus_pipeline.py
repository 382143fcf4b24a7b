"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their
names. All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wickwork.folders import create_scratch_folder, scratch_scope
from wickwork.llm.decontamination import decontaminate
from wickwork.llm.near_dedup import drop_near_duplicates
from wickwork.llm.quality import filter_by_quality, learn_rules
from wickwork.llm.queries import read_documents, read_table, standard_mixture
from wickwork.llm.sharding import Sharding
from wickwork.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter each row independently with the base and learned quality rules. Null and empty texts are dropped."""
    return filter_by_quality(
        docs, learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster of near-duplicates.

    Documents are linked at 80% similarity of their 5-word shingles. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Null and empty texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, emitting each row 0, 1 or 2 times. Null counts as a separate source."""
    return standard_mixture(docs).documents()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``row_bytes`` to every row, including duplicates, and cluster the rows by shard."""
    return Sharding(docs).clustered()


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory and reading it back."""
    docs = read_documents(spark, sf_dir)
    checkpoint_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(checkpoint_dir / name)
        docs = spark.read.schema(stage_df.schema).parquet(checkpoint_dir / name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    run(build_session(fixed_width=False), args.tables).write.parquet(
        args.output, partitionBy="shard"
    )


if __name__ == "__main__":
    main()
