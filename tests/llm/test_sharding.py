from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import frame
from wickwork.llm.sharding import Sharding


def ancestors(shard):
    return [shard >> shift for shift in range(1, shard.bit_length())]


def assert_valid_shards(sharding, max_bytes):
    """Assert that multi-row shards fit in max_bytes, only oversized buckets were split and the manifest is accurate."""
    rows = sharding.assigned().collect()
    shard_sizes = Counter()
    ancestor_sizes = Counter()
    row_counts = Counter(row.shard for row in rows)
    for row in rows:
        assert row.row_bytes == len((row.text or "").encode()) + 8
        shard_sizes[row.shard] += row.row_bytes
        ancestor_sizes.update(dict.fromkeys(ancestors(row.shard), row.row_bytes))
    assert all(
        size <= max_bytes or row_counts[shard] == 1
        for shard, size in shard_sizes.items()
    )
    assert (
        all(size > max_bytes for size in ancestor_sizes.values())
        and not ancestor_sizes.keys() & shard_sizes.keys()
    )
    expected = [
        (shard, shard.bit_length() - 1, size, row_counts[shard])
        for shard, size in shard_sizes.items()
    ]
    assert_same_rows(collect_rows(sharding.manifest()), expected)
    return rows


def test_only_oversized_buckets_split_and_rows_only_move_to_descendant_shards(
    spark, strained
):
    docs = [(i, "é" * (i % 97) or None) for i in range(4000)] + [(-1, "x" * 5000)]
    before = {
        row.doc_id: row.shard
        for row in assert_valid_shards(Sharding(frame(spark, docs[:300]), 400), 400)
    }
    after = {
        row.doc_id: row.shard
        for row in assert_valid_shards(Sharding(frame(strained, docs), 400), 400)
    }
    assert len(after) == len(docs) and max(after.values()).bit_length() > 12
    assert all(
        shard in [after[doc_id], *ancestors(after[doc_id])]
        for doc_id, shard in before.items()
    )


def test_duplicate_rows_are_spread_across_shards_without_loss(spark):
    docs = (
        [(7, "same", "a")] * 5000
        + [(7, "same", None)] * 300
        + [(None, None, None)] * 900
        + [(8, "pair", "b")] * 2
    )
    rows = assert_valid_shards(
        Sharding(frame(spark, docs, "doc_id long, text string, source string"), 2000),
        2000,
    )
    assert Counter(tuple(row[:3]) for row in rows) == Counter(docs)


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs = [(i, "word " * (i % 50)) for i in range(300)]
    Sharding(frame(spark, docs), 8000).write(f"{tmp_path}/out")
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/out").select("doc_id", "text")),
        docs,
    )
    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("out/shard=*/*.parquet")
    )
    manifest = spark.read.parquet(f"{tmp_path}/out/_manifest/shards").collect()
    assert len(file_counts) > 4 and file_counts == {
        f"shard={row.shard}": 1 for row in manifest
    }


def test_each_shard_stays_in_one_partition_when_tasks_are_capped(spark):
    sharding = Sharding(
        frame(spark, [(i, "word " * (i % 50)) for i in range(600)]), 2000
    )
    assignments = (
        sharding.clustered(most_tasks=4)
        .select("shard", spark_partition_id().alias("task"))
        .collect()
    )
    assert len(assignments) == 600 and {row.task for row in assignments} == {0, 1, 2, 3}
    assert len(set(assignments)) == sharding.manifest().count() > 32


def test_shard_row_order_is_independent_of_input_order_and_partitioning(
    spark, tmp_path
):
    docs = [(i, "word " * (i % 50)) for i in range(300)]

    def write_and_read_ids(rows, num_partitions):
        output_dir = tmp_path / str(num_partitions)
        Sharding(frame(spark, rows, partitions=num_partitions), 5000).write(
            str(output_dir)
        )
        return {
            path.parent.name: pq.read_table(path)["doc_id"].to_pylist()
            for path in output_dir.glob("*=*/*.parquet")
        }

    assert write_and_read_ids(docs, 2) == write_and_read_ids(docs[::-1], 5) != {}
