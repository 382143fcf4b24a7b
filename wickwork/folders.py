"""File system utilities for the jobs, using whichever file system Spark is configured for."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from wickwork.settings import overridden

CHECKPOINT_DIR = "spark.checkpoint.dir"

_UNKNOWN_BYTES = 2**63 - 1
_SMALL_INPUT_BYTES = 32 * 2**20

# Prices and amounts have high cardinality, and attempting to dictionary-encode them takes a third of the write time.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#symbol": "true",
}

# Options for candle tables. Parquet v2 delta-encodes timestamps and counters, and small row groups let a file be
# split across tasks.
COMPACT_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 * 2**20),
}


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a folder path is required")
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths under this folder that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        )

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders."""
        self._fs.createNewFile(self._child(name))

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. It is the only kind of folder that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._location)

    def delete(self, first: str | None = None) -> None:
        """Delete the folder recursively, starting with the file named by ``first``, if given."""
        if first:
            self._fs.delete(self._child(first), False)
        self._fs.delete(self._location, True)

    def delete_on_exit(self) -> None:
        self._fs.deleteOnExit(self._location)


class _ScratchScope(threading.local):
    """Tracks the scratch folders of each thread's innermost active scope."""

    folders: list[ManagedFolder] | None = None

    def __reduce__(self):
        """Pickle as an empty instance so that tasks don't inherit the active scope."""
        return _ScratchScope, ()


_scratch_scope = _ScratchScope()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit."""
    outer_folders, _scratch_scope.folders = _scratch_scope.folders, []
    try:
        yield
    finally:
        created_folders, _scratch_scope.folders = _scratch_scope.folders, outer_folders
        for folder in created_folders:
            folder.delete()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a folder in the shared checkpoint directory. It is deleted when its scope or the application exits."""
    folder = ManagedFolder(spark, _get_checkpoint_dir(spark), f"wickwork-{label}")
    if _scratch_scope.folders is None:
        folder.delete_on_exit()
    else:
        _scratch_scope.folders.append(folder)
    return folder


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed once and survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer size statistics.
    """
    path = create_scratch_folder(df.sparkSession, label).path
    df.write.options(**PARQUET_OPTIONS, **options).parquet(path, "append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from plan statistics, without running a job. Unknown sizes are skipped."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to parallelize expensive work if the input is small enough to be read by one task."""
    if estimate_input_bytes(df) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, for use inside a task."""
    scheme, _, remainder = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), remainder
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{remainder}")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel partition discovery to one task per core instead of one per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickwork-"))
    return sc.getCheckpointDir()
