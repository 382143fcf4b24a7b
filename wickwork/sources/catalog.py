"""List and classify files in folders with one file per symbol and day: ``ROOT/YYYY/SYMBOL_YYYYMMDD.TYPE``."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wickwork.folders import Folder, resolve_arrow_path
from wickwork.functions.evaluation import evaluate_once
from wickwork.functions.times import day_label
from wickwork.schema import STORED_FILES_SCHEMA, create_null_row_df

FILE_SYMBOL_PATTERN = "[A-Z0-9]+"
_FILE_NAME_PATTERN = rf"{FILE_SYMBOL_PATTERN}_(?!0000)[0-9]{{8}}\.(?:parquet|csv)\z"
_FILE_PATH_PATTERN = (
    rf"(?:raw|features)/([0-9]{{4}})/(?={FILE_SYMBOL_PATTERN}_\1){_FILE_NAME_PATTERN}"
)
_NAME_PARTS = ("symbol", "day", "file_type")

# Number of folder levels (table, year and day) to expand before distributing the recursive listing across tasks.
_PARALLEL_LISTING_DEPTH = 3


def day_file_path(symbol_col: str, day_col: str, file_type: str) -> Column:
    """Build the path ``YYYY/SYMBOL_YYYYMMDD.TYPE`` from the three named columns."""
    year = substring(col(day_col).cast("string"), 1, 4)
    return concat(year, lit("/"), day_label(symbol_col, day_col), lit("."), file_type)


def is_day_file_name(name: Column) -> Column:
    """Check whether a file name matches ``SYMBOL_YYYYMMDD.TYPE`` and has a valid date."""
    return (
        name.rlike(rf"\A{_FILE_NAME_PATTERN}")
        & parse_file_name(name)["day"].isNotNull()
    )


def parse_file_name(name: Column) -> Column:
    """Parse a day file name into a struct of ``symbol``, ``day`` and ``file_type``. Invalid dates become null."""
    suffix = substring_index(name, "_", -1)
    day = concat_ws(
        "-", suffix.substr(1, 4), suffix.substr(5, 2), suffix.substr(7, 2)
    ).try_cast("date")
    symbol = substring_index(name, "_", 1)
    file_type = substring_index(name, ".", -1)
    return struct(
        symbol.alias("symbol"), day.alias("day"), file_type.alias("file_type")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative path, size and modification time of every file under ``folder``.

    Spark's built-in listing skips empty and hidden files, so the tasks list the folders directly.
    """
    location = Folder(spark, folder).path
    schema = to_arrow_schema(STORED_FILES_SCHEMA)

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        """Replace each folder entry, identified by a null size, with its contents."""

        def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base = resolve_arrow_path(location)
            for batch in batches:
                yield batch.filter(batch["size_bytes"].is_valid()).cast(schema)
                for path in (
                    batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
                ):
                    selector = FileSelector(
                        f"{base}/{path}" if path else base,
                        allow_not_found=True,
                        recursive=recursive,
                    )
                    infos = filesystem.get_file_info(selector)
                    rows = [
                        (info.path[len(base) + 1 :], info.size, info.mtime)
                        for info in infos
                    ]
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(schema.names, row)) for row in rows], schema
                    )

        return entries.mapInArrow(list_folders, STORED_FILES_SCHEMA)

    entries = create_null_row_df(spark, STORED_FILES_SCHEMA)
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = expand_folders(entries, recursive=False)
    return expand_folders(
        entries.repartition(spark.sparkContext.defaultParallelism, "file_path"),
        recursive=True,
    )


def classify_files(listing: DataFrame) -> DataFrame:
    """Classify each file as ``day_file``, ``temporary`` or ``stray``, and parse day file paths into components."""
    path = col("file_path")
    parsed_name = when(
        path.rlike(rf"\A{_FILE_PATH_PATTERN}"),
        parse_file_name(substring_index(path, "/", -1)),
    )
    part_exprs = {
        "root": "substring_index(file_path, '/', 1)",
        **{name: f"named.{name}" for name in _NAME_PARTS},
    }
    return listing.withColumn("named", evaluate_once(parsed_name)).selectExpr(
        "file_path",
        "nvl2(named.day, 'day_file', if(endswith(file_path, '.tmp'), 'temporary', 'stray')) AS kind",
        *(
            f"nvl2(named.day, {expr}, NULL) AS {name}"
            for name, expr in part_exprs.items()
        ),
        "size_bytes",
        "modified_at",
    )


def day_files(
    listing: DataFrame, root: str, file_type: str | None = "parquet"
) -> DataFrame:
    """Return the day files under ``root`` with the given ``file_type``, or of any type if it is None."""
    candidates = listing.where(col("file_path").like(f"{root}/%{file_type or ''}"))
    return classify_files(candidates).where(col("kind") == "day_file")
