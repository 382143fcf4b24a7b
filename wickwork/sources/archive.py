"""Read and write single-machine collector archives: one file per symbol and day, ``YYYY/SYMBOL_YYYYMMDD.TYPE``."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.csv import CSVWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    monotonically_increasing_id,
    substring_index,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wickwork.folders import (
    Folder,
    materialize,
    resolve_arrow_path,
    limit_listing_parallelism,
)
from wickwork.operators.recurrence import group_starts
from wickwork.schema import (
    CANDLE_FIELDS,
    CANDLE_TYPES,
    DATE,
    FILE_TYPES,
    LONG,
    STRING,
    SYMBOL_DAY,
    make_schema,
)
from wickwork.sources.catalog import (
    FILE_SYMBOL_PATTERN,
    parse_file_name,
    is_day_file_name,
    list_files,
)
from wickwork.validation import require_choice

_FILE_SCHEMA = make_schema(**CANDLE_TYPES)
_ROW_SCHEMA = make_schema(symbol=STRING, day=DATE, write_seq=LONG, **CANDLE_TYPES)

# Matches the hidden paths that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*/)"

_TASK_BYTES = 32 * 2**20
_CHUNK_ROWS = 2048
_CHUNKS_PER_BATCH = 64


def write_archive(
    df: DataFrame,
    root: str,
    file_type: str = "parquet",
    columns: Sequence[str] = CANDLE_FIELDS,
) -> int:
    """Write ``columns`` to one file per ``symbol`` and ``day``, and return the number of files written.

    Spark's writer doesn't support custom file names, so each task streams its sorted rows to the files directly.
    Versions of a candle are ordered by ``write_seq``, if present. Symbols that aren't valid in a file name are skipped.
    As with any table, ``root`` must be on storage shared by all executors.
    """
    require_choice("file_type", file_type, FILE_TYPES)
    folder = Folder(df.sparkSession, root)
    location = folder.path
    writer_cls = pq.ParquetWriter if file_type == "parquet" else CSVWriter

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_arrow_path(location)
        for path, chunks in groupby(
            _split_batches_by_file(batches),
            key=lambda chunk: _build_file_path(chunk, file_type),
        ):
            year_folder = f"{base}/{path.partition('/')[0]}"
            filesystem.create_dir(year_folder)
            # Use a unique hidden temp file so retried or speculative tasks don't collide, and rename it once complete.
            temp_path = f"{year_folder}/.{uuid.uuid4().hex}.tmp"
            first_chunk = next(chunks).select(columns)
            with filesystem.open_output_stream(temp_path) as sink, writer_cls(
                sink, first_chunk.schema
            ) as writer:
                for chunk in chain([first_chunk], chunks):
                    writer.write_batch(chunk.select(columns))
            filesystem.move(temp_path, f"{base}/{path}")
            yield pa.record_batch({"path": [path]})

    valid_df = df.where(col("symbol").rlike(rf"\A{FILE_SYMBOL_PATTERN}\z"))
    sort_columns = [name for name in ("open_time", "write_seq") if name in df.columns]
    sorted_df = valid_df.repartition(*SYMBOL_DAY).sortWithinPartitions(
        *SYMBOL_DAY, *sort_columns
    )
    file_count = (
        sorted_df.select(*SYMBOL_DAY, *columns)
        .mapInArrow(write_files, "path string")
        .count()
    )
    folder.touch("_SUCCESS")
    return file_count


def read_archive(
    spark: SparkSession, root: str, file_type: str = "parquet"
) -> DataFrame:
    """Read all day files in the archive, adding the ``symbol`` and ``day`` parsed from each file name.

    ``write_seq`` increases with row position, so the later version of a candle within a file takes precedence.
    """
    require_choice("file_type", file_type, FILE_TYPES)
    if not Folder(spark, root).has(""):
        raise FileNotFoundError(f"there is no archive at {root}")
    df = (
        _read_parquet_files(spark, root)
        if file_type == "parquet"
        else _read_csv_files(spark, root)
    )
    return df.select(*_ROW_SCHEMA.names)


def _read_csv_files(spark: SparkSession, root: str) -> DataFrame:
    options = {"header": True, "multiLine": True, "mode": "FAILFAST"}
    with limit_listing_parallelism(spark):
        df = spark.read.csv(
            str(root),
            _FILE_SCHEMA,
            recursiveFileLookup=True,
            pathGlobFilter="*.csv",
            **options,
        )
    name = col("_metadata.file_name")
    row_id = monotonically_increasing_id()
    # A metadata-only filter is pushed down to the file listing, so files with other names are never opened.
    parsed_df = df.where(is_day_file_name(name)).withColumns(
        {"file": parse_file_name(name), "write_seq": row_id}
    )
    return parsed_df.select("file.symbol", "file.day", "write_seq", *CANDLE_FIELDS)


def _read_parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the many small day files with PyArrow. Spark would hold the listing on the driver and open each slowly."""
    location = Folder(spark, root).path
    schema = to_arrow_schema(_ROW_SCHEMA)

    def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_arrow_path(location)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = f"{base}/{entry['file_path']}"
            try:
                with filesystem.open_input_file(path) as file:
                    yield from _read_day_file_batches(
                        pq.ParquetFile(file), entry["symbol"], entry["day"], schema
                    )
            except pa.ArrowException as error:
                raise ValueError(f"{path} can't be read as a day file") from error

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_iter = read_chunks(batches)
        while chunks := list(islice(chunk_iter, _CHUNKS_PER_BATCH)):
            yield from pa.Table.from_batches(chunks).combine_chunks().to_batches()

    name = substring_index("file_path", "/", -1)
    files = list_files(spark, root).where(
        (col("size_bytes") > 0) & ~col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    )
    files = files.where(is_day_file_name(name) & name.endswith(".parquet"))
    files = materialize(
        files.select("file_path", "size_bytes", inline(array(parse_file_name(name)))),
        "day-files",
    )
    total_bytes = files.select(zeroifnull(F.sum("size_bytes"))).first()[0]
    num_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES)
    return files.repartition(num_tasks, "file_path").mapInArrow(read_files, _ROW_SCHEMA)


def _read_day_file_batches(
    file: pq.ParquetFile, symbol: str, day: date, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a day file's record batches. As in Spark, column names are case-insensitive and missing columns are null."""
    offset = 0
    for batch in file.iter_batches(_CHUNK_ROWS, use_threads=False):
        num_rows, columns = len(batch), dict(
            zip(map(str.lower, batch.schema.names), batch.columns)
        )
        columns |= {
            "symbol": pa.repeat(pa.scalar(symbol, pa.string()), num_rows),
            "day": pa.repeat(pa.scalar(day, pa.date32()), num_rows),
            "write_seq": pa.array(np.arange(offset, offset + num_rows)),
        }
        arrays = [
            (
                columns[field.name]
                if field.name in columns
                else pa.nulls(num_rows, field.type)
            )
            for field in schema
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
        offset += num_rows


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for start, end in pairwise([*group_starts(batch, SYMBOL_DAY), len(batch)]):
            yield batch.slice(start, end - start)


def _build_file_path(chunk: pa.RecordBatch, file_type: str) -> str:
    symbol, day = (chunk[name][0].as_py() for name in SYMBOL_DAY)
    date_str = day.isoformat().replace("-", "")
    return f"{date_str[:4]}/{symbol}_{date_str}.{file_type}"
