"""Ordered computation over many time series, any of which may be too large for a single task.

A window partitioned by symbol processes a symbol's entire history in one task. ``Series`` first counts the rows per
key, then handles short and long series separately:

* Short series need one shuffle and one sort, shared by deduplication, windows and recurrences.
* Long series are split into blocks of roughly equal size. Rows that a window frame needs from neighbouring blocks
  are replicated; running aggregates and recurrences propagate one summary from block to block.

Both paths produce the same results, up to floating-point rounding.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lead, lit, zeroifnull

from wickwork.functions.rolling import TEMP_COLUMN_PREFIX, WindowStep
from wickwork.operators.blocks import (
    BLOCK_COLUMN,
    BLOCK_METADATA_COLUMNS,
    Blocks,
    LocalTransform,
    split_long_series,
)
from wickwork.operators.lookup import lookup
from wickwork.operators.recurrence import Recurrence, scan_blocks, scan_series
from wickwork.validation import require_columns


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over all preceding rows, or all following rows if ``backward``. Excludes the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False

    @classmethod
    def max(cls, value: Column, backward: bool = False) -> Self:
        """Create a running maximum, which is null until a value is seen."""
        return cls(value, F.max, greatest, backward)

    @classmethod
    def sum(cls, value: Column, backward: bool = False) -> Self:
        """Create a running sum, which is 0 until a value is seen."""
        return cls(
            value,
            F.sum,
            lambda left, right: zeroifnull(left) + zeroifnull(right),
            backward,
        )

    def over(self, value: Column, partition_cols: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(order) if self.backward else order
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True, eq=False)
class Series:
    """A dataset with one series per key, ordered by an integer column. Create one with ``Series.of``."""

    keys: tuple[str, ...]
    order: str
    short: DataFrame
    long: Blocks | None = None
    together: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: str = "open_time",
        version: str | None = None,
        where: Column | None = None,
        together: Sequence[str] = (),
        tally: DataFrame | None = None,
    ) -> Self:
        """Create a ``Series`` from ``df``. This triggers one job over the key columns to detect long series.

        If ``version`` is set, rows are deduplicated to the latest version per key and ``order`` value, and the version
        column is dropped; otherwise they must already be unique. The ``where`` filter is applied afterwards. Short
        series are partitioned by ``together``, a subset of the keys, so the task that computes them can also write them.

        If ``tally`` is given (the output of ``compute_key_stats``), the job reads it instead of ``df``. It may omit keys
        that are functionally dependent on the others, and may contain several partial counts per series.
        """
        keys = tuple(keys)
        require_columns(
            df.columns, [*keys, order, *filter(None, [version])], "a series"
        )
        predicate = lit(True) if where is None else where

        def deduplicate_and_filter(
            series_df: DataFrame, partition_cols: Sequence[str]
        ) -> DataFrame:
            if version:
                next_position = lead(order).over(
                    Window.partitionBy(*partition_cols).orderBy(order, version)
                )
                flagged_df = series_df.withColumn(
                    "_superseded", next_position.eqNullSafe(col(order))
                )
                series_df = flagged_df.filter("NOT _superseded").drop(
                    "_superseded", version
                )
            return series_df.filter(predicate)

        short_df, long_blocks = split_long_series(
            df, keys, order, version, predicate, tally
        )
        short_df = short_df.repartition(*together) if together else short_df
        return cls(keys, order, short_df, long_blocks, tuple(together))._changed(
            deduplicate_and_filter
        )

    @classmethod
    def bounded(cls, df: DataFrame, keys: Sequence[str], order: str) -> Self:
        """Create a ``Series`` without skew detection, for data whose frequency bounds its size (e.g. hourly rows)."""
        return cls(tuple(keys), order, df)

    @property
    def columns(self) -> list[str]:
        return self.short.columns

    def to_frame(self) -> DataFrame:
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.frame().drop(*BLOCK_METADATA_COLUMNS))
        )

    def select(self, *columns: str) -> Self:
        """Select the given columns, which must include the key and order columns."""
        return self._changed(
            lambda df, partition_cols: df.select(
                *columns,
                *(BLOCK_METADATA_COLUMNS if BLOCK_COLUMN in partition_cols else ())
            )
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add columns that depend only on the current row."""
        return self._changed(lambda df, partition_cols: df.withColumns(dict(columns)))

    def with_attributes(self, lookup_df: DataFrame, by: Sequence[str] = ()) -> Self:
        """Inner join a lookup table that is unique on the keys, or on the subset ``by``. Drops unmatched series."""
        return self._changed(
            lambda df, partition_cols: lookup(df, lookup_df, by or self.keys)
        )

    def windowed(self, *steps: WindowStep, before: int = 0, after: int = 0) -> Self:
        """Add window expressions that together span at most ``before`` preceding and ``after`` following rows.

        A step may read columns added by earlier steps. Each step is a pass over the rows, so use as few as possible.
        """

        def apply_steps(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(self.order)
            for step in steps:
                columns = dict(step(window))
                df = df.withColumns(columns) if columns else df
            return df.drop(
                *(name for name in df.columns if name.startswith(TEMP_COLUMN_PREFIX))
            )

        return self._changed(apply_steps, before, after)

    def running(
        self, aggregates: Mapping[str, RunningAggregate], within: Sequence[str] = ()
    ) -> Self:
        """Add unbounded running aggregates over each series, optionally subpartitioned by the ``within`` columns."""
        group_keys = [*self.keys, *within]

        def add_aggregates(
            df: DataFrame,
            partition_cols: Sequence[str],
            get_carry: Callable[[str], Column],
        ) -> DataFrame:
            totals = {
                name: agg.combine(
                    agg.over(agg.value, partition_cols, self.order), get_carry(name)
                )
                for name, agg in aggregates.items()
            }
            return df.withColumns(totals)

        short_df = add_aggregates(self.short, group_keys, lambda name: lit(None))
        if self.long is None:
            return replace(self, short=short_df)
        long_df = self.long.frame_for_several_passes()
        block_keys = [*group_keys, BLOCK_COLUMN]
        block_aggs = (
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        )
        block_totals = long_df.groupBy(*block_keys).agg(*block_aggs)
        carry_df = block_totals.withColumns(
            {
                name: agg.over(col(name), group_keys, BLOCK_COLUMN)
                for name, agg in aggregates.items()
            }
        )
        long_df = add_aggregates(long_df.join(carry_df, block_keys), block_keys, col)
        return replace(self, short=short_df, long=self.long.after_passes(long_df))

    def scan(self, recurrences: Sequence[Recurrence], drop: Sequence[str] = ()) -> Self:
        """Add the recurrences' output columns in one Arrow stage, omitting the ``drop`` columns from its output."""
        keep_cols = [name for name in self.columns if name not in drop]
        short_df = scan_series(
            self.short, self.keys, self.order, recurrences, keep_cols, self.together
        )
        if self.long is None:
            return replace(self, short=short_df)
        long_df = self.long.frame_for_several_passes()
        long_df = scan_blocks(
            long_df,
            self.keys,
            BLOCK_COLUMN,
            self.order,
            recurrences,
            [*keep_cols, *BLOCK_METADATA_COLUMNS],
        )
        return replace(self, short=short_df, long=self.long.after_passes(long_df))

    def _changed(
        self, transform: LocalTransform, before: int = 0, after: int = 0
    ) -> Self:
        long_blocks = (
            None if self.long is None else self.long.then(transform, before, after)
        )
        return replace(self, short=transform(self.short, self.keys), long=long_blocks)


def candle_series(
    candles: DataFrame, *fields: str, where: Column | None = None
) -> Series:
    """Build a time series per symbol with the given fields, keeping the latest version of each candle."""
    columns = list(dict.fromkeys(["symbol", "open_time", *fields, "write_seq"]))
    require_columns(candles.columns, columns, "a candle series")
    return Series.of(candles.select(*columns), version="write_seq", where=where)


def priced_series(candles: DataFrame, *fields: str) -> Series:
    """Build a ``candle_series`` filtered to positive closes, so that returns are defined between any two candles."""
    return candle_series(candles, "close", *fields, where=col("close") > 0)
