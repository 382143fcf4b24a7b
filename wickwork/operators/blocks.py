"""Split long series into blocks of consecutive rows that tasks can process independently.

The order column is bucketed into narrow slices, and one pass over the key columns counts the rows per slice.
Cumulative counts give each row an approximate rank within its series. That is enough to assign it to a block and
replicate it to every other block whose window frames may include it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    sequence,
)

from wickwork.folders import materialize
from wickwork.functions.times import HOUR_MS
from wickwork.operators.lookup import find_hot_keys, lookup
from wickwork.operators.versions import keep_latest_version

BLOCK_COLUMN = "_block"

# Per-row metadata: its block ID, the rank bounds of its slice, and the largest slice size in its series.
BLOCK_METADATA_COLUMNS = (BLOCK_COLUMN, "_slice_start", "_slice_end", "_fullest_slice")

_SLICES_PER_BLOCK = 32

# A partition-local transform, called with a DataFrame and its partition columns.
LocalTransform = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True, eq=False)
class Blocks:
    """Rows with ``BLOCK_METADATA_COLUMNS``, plus pending partition-local transforms that share one shuffle."""

    rows: DataFrame
    keys: tuple[str, ...]
    size: int
    changes: tuple[LocalTransform, ...] = ()
    before: int = 0
    after: int = 0

    def then(self, transform: LocalTransform, before: int = 0, after: int = 0) -> Self:
        """Queue a transform that reads at most ``before`` preceding and ``after`` following rows for each row."""
        return replace(
            self,
            changes=(*self.changes, transform),
            before=self.before + before,
            after=self.after + after,
        )

    def frame(self) -> DataFrame:
        """Return a DataFrame with all queued transforms applied."""
        df = self.rows
        if self.before or self.after:
            # A block's last slice may extend past its nominal end, by less than the largest slice size.
            first_rank = (
                f"_slice_start - {self.after} - _fullest_slice"
                if self.after
                else "_slice_start"
            )
            last_rank = (
                f"_slice_end + {self.before} - 1" if self.before else "_slice_start"
            )
            df = df.withColumn(
                BLOCK_COLUMN,
                explode(
                    sequence(self._block_of(first_rank), self._block_of(last_rank))
                ),
            )
        for transform in self.changes:
            df = transform(df, [*self.keys, BLOCK_COLUMN])
        return df.filter(col(BLOCK_COLUMN) == self._block_of("_slice_start"))

    def frame_for_several_passes(self) -> DataFrame:
        """Materialize ``frame`` so that each later pass reads only the columns it needs and avoids recomputation."""
        return materialize(self.frame(), "blocks")

    def after_passes(self, df: DataFrame) -> "Blocks":
        return Blocks(df, self.keys, self.size)

    def _block_of(self, rank_expr: str) -> Column:
        return expr(f"greatest({rank_expr}, 0) div {self.size}")


def compute_key_stats(
    df: DataFrame, keys: Sequence[str], order: str = "open_time"
) -> DataFrame:
    """Compute each key's row count (``_rows``) and its min and max ``order`` values (``_first``, ``_last``)."""
    bounds = F.min(order).alias("_first"), F.max(order).alias("_last")
    return df.groupBy(*keys).agg(count("*").alias("_rows"), *bounds)


def split_long_series(
    df: DataFrame,
    keys: tuple[str, ...],
    order: str,
    version: str | None,
    predicate: Column,
    key_stats: DataFrame | None = None,
) -> tuple[DataFrame, Blocks | None]:
    """Return the short series as a DataFrame and the long series as ``Blocks`` (None if there are none)."""
    if key_stats is None:
        group_keys = keys
        hot_keys = find_hot_keys(df, keys, _span(order, order))
    else:
        group_keys = [name for name in keys if name in key_stats.columns]
        hot_keys = find_hot_keys(
            key_stats, group_keys, _span("_first", "_last"), weight="_rows"
        )
    if hot_keys is None:
        return df, None

    # Size slices to a small fraction of a block on average, capping the width so dense periods can't inflate them.
    slice_width = least(
        col("_span") / col("_rows") * (hot_keys.shard_rows / _SLICES_PER_BLOCK),
        lit(HOUR_MS),
    )
    widths = hot_keys.table.select(
        *group_keys, greatest(slice_width, lit(1)).alias("_width")
    )
    sliced_df = lookup(df, widths, group_keys).withColumn(
        "_slice", floor(col(order) / col("_width"))
    )
    slices = _rank_slices(sliced_df, keys, order, version, predicate)
    slices = materialize(
        slices.withColumn(
            BLOCK_COLUMN, floor(col("_slice_start") / hot_keys.shard_rows)
        ),
        "slices",
    )

    # Deduplication and filtering normally run within blocks. Run them early if the extra rows would overload a block.
    surplus_counts = slices.groupBy(*keys, BLOCK_COLUMN).agg(
        F.sum("_surplus").alias("_surplus")
    )
    if not surplus_counts.filter(col("_surplus") > hot_keys.shard_rows).isEmpty():
        sliced_df = (
            keep_latest_version(sliced_df, [*keys, order], version)
            if version
            else sliced_df
        ).filter(predicate)
    long_df = lookup(sliced_df, slices, [*keys, "_slice"]).select(
        *df.columns, *BLOCK_METADATA_COLUMNS
    )
    return lookup(df, widths, group_keys, "left_anti").select(*df.columns), Blocks(
        long_df, keys, hot_keys.shard_rows
    )


def _span(start_col: str, end_col: str) -> Column:
    return (F.max(end_col).cast("double") - F.min(start_col)).alias("_span")


def _rank_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: str,
    version: str | None,
    predicate: Column,
) -> DataFrame:
    """Compute each slice's rank bounds and its count of superseded or filtered-out rows (``_surplus``).

    An ``order`` value is ranked only if its latest version satisfies ``predicate``.
    """
    if version:
        positions = sliced_df.groupBy(*keys, "_slice", order).agg(
            max_by(predicate, version).alias("_ranks"), count("*").alias("_versions")
        )
    else:
        positions = sliced_df.withColumns({"_ranks": predicate, "_versions": lit(1)})
    ranked_count = count_if("_ranks")
    series_window = Window.partitionBy(*keys)
    cumulative_count = F.sum(ranked_count).over(series_window.orderBy("_slice"))
    return positions.groupBy(*keys, "_slice").agg(
        (cumulative_count - ranked_count).alias("_slice_start"),
        cumulative_count.alias("_slice_end"),
        F.max(ranked_count).over(series_window).alias("_fullest_slice"),
        (F.sum("_versions") - ranked_count).alias("_surplus"),
    )
