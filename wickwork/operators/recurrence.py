"""Recurrences: columns where each value depends on the previous one, which Spark SQL has no function for.

Short series are scanned in batches. A long series is scanned in parallel blocks: each block is summarized, the
summaries are folded to get each block's initial state, and each block is then computed from that state.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise, zip_longest
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from wickwork.settings import HOT_KEY_ROWS

Values = np.ndarray | pa.Array


class Bars:
    """An Arrow-backed view of consecutive rows, used as input to a recurrence."""

    def __init__(self, table: pa.Table):
        self._table = table

    def __len__(self) -> int:
        return self._table.num_rows

    def __getitem__(self, name: str) -> np.ndarray:
        """Return a numeric column as a float64 array, with nulls as NaN."""
        return self._table[name].to_numpy().astype(np.float64, copy=False)

    def first(self, name: str) -> Any:
        """Return a column's value in the first row."""
        return self._table[name][0].as_py()

    def between(self, start: int, end: int) -> "Bars":
        return Bars(self._table.slice(start, end - start))


class Recurrence:
    """A computation that carries a small state from row to row. The state is None at the start of a series."""

    # Number of summary passes needed for exact states: one, plus one for each time a summary itself depends on
    # part of the state.
    passes = 1

    @property
    def reads(self) -> Sequence[str]:
        """The names of the required input columns."""
        raise NotImplementedError(f"{type(self).__name__} must define reads")

    @property
    def yields(self) -> Mapping[str, DataType]:
        """The names and data types of the output columns."""
        raise NotImplementedError(f"{type(self).__name__} must define yields")

    def run(self, bars: Bars, state: Any) -> Mapping[str, Values]:
        """Compute a block's output columns from its initial ``state``. NaN is converted to null."""
        raise NotImplementedError(
            f"{type(self).__name__} defines no computation: implement run()"
        )

    def summarize(self, bars: Bars, state: Any) -> Any:
        """Return a compact summary of a block's effect on any state. ``state`` is the previous pass's estimate."""
        raise NotImplementedError(
            f"{type(self).__name__} can't run over a long series: implement summarize()"
        )

    def advance(self, state: Any, summary: Any) -> Any:
        """Return a block's final state, given its initial state and its summary."""
        raise NotImplementedError(
            f"{type(self).__name__} can't run over a long series: implement advance()"
        )

    def run_many(self, bars: Bars, starts: np.ndarray) -> Mapping[str, Values]:
        """Compute the output columns for multiple complete series that begin at the row offsets ``starts``."""
        results = [
            self.run(bars.between(start, end), None)
            for start, end in pairwise([*starts, len(bars)])
        ]
        return {
            name: pa.concat_arrays([_to_arrow(result[name]) for result in results])
            for name in self.yields
        }


def scan_series(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    recurrences: Sequence[Recurrence],
    keep_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Run recurrences with each series in a single task, returning ``keep_cols`` and the output columns.

    A task buffers at most about ``HOT_KEY_ROWS`` rows; longer series are processed in chunks. Series with the same
    ``partition_cols`` values are colocated in one task.
    """
    chunk_size = HOT_KEY_ROWS.get(df.sparkSession)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = []
        for table, has_more in _rebatch_by_series(batches, keys, chunk_size):
            bars = Bars(table)
            if states or has_more:
                recurrence_states = list(zip_longest(recurrences, states))
                results = [
                    recurrence.run(bars, state)
                    for recurrence, state in recurrence_states
                ]
                states = [
                    recurrence.advance(state, recurrence.summarize(bars, state))
                    for recurrence, state in recurrence_states
                    if has_more
                ]
            else:
                starts = group_starts(table, keys)
                results = [
                    recurrence.run_many(bars, starts) for recurrence in recurrences
                ]
            yield from _append_results(
                table.select(keep_cols), recurrences, results
            ).to_batches()

    input_df = _select_inputs(df, [*keys, order, *keep_cols], recurrences)
    sorted_df = input_df.repartition(*(partition_cols or keys)).sortWithinPartitions(
        *keys, order
    )
    return sorted_df.mapInArrow(
        scan_partition, _result_schema(df, recurrences, keep_cols)
    )


def scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order: str,
    recurrences: Sequence[Recurrence],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Run recurrences over series split into numbered blocks, propagating state across block boundaries."""
    block_keys = [*keys, block_col]
    carry_schema = StructType(
        [*(df.schema[name] for name in block_keys), StructField("carry", BinaryType())]
    )
    initial_states = [None] * len(recurrences)

    def deserialize_states(carry_table: pa.Table | None) -> list[Any]:
        return (
            cloudpickle.loads(carry_table["carry"][0].as_py())
            if carry_table
            else initial_states
        )

    def build_carry_table(blocks: pa.Table, carries: Iterable[Any]) -> pa.Table:
        return blocks.select(block_keys).append_column(
            "carry", pa.array(map(cloudpickle.dumps, carries), pa.binary())
        )

    def summarize_block(table: pa.Table, carry_table: pa.Table | None) -> pa.Table:
        bars = Bars(table.sort_by(order))
        summaries = [
            recurrence.summarize(bars, state)
            for recurrence, state in zip(recurrences, deserialize_states(carry_table))
        ]
        return build_carry_table(table.slice(0, 1), [summaries])

    def fold_summaries(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by(block_col)
        states = [initial_states]
        for serialized in blocks["carry"][:-1]:
            steps = zip(recurrences, states[-1], cloudpickle.loads(serialized.as_py()))
            states.append(
                [
                    recurrence.advance(state, summary)
                    for recurrence, state, summary in steps
                ]
            )
        return build_carry_table(blocks, states)

    def run_block(table: pa.Table, carry_table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        results = [
            recurrence.run(Bars(table), state)
            for recurrence, state in zip(recurrences, deserialize_states(carry_table))
        ]
        return _append_results(table.select(keep_cols), recurrences, results)

    def compute_start_states(summaries: DataFrame):
        return (
            summaries.groupBy(*keys)
            .applyInArrow(fold_summaries, carry_schema)
            .groupBy(*block_keys)
        )

    inputs = _select_inputs(df, [*block_keys, order], recurrences).groupBy(*block_keys)
    states = compute_start_states(
        inputs.applyInArrow(lambda table: summarize_block(table, None), carry_schema)
    )
    for _ in range(max(recurrence.passes for recurrence in recurrences) - 1):
        states = compute_start_states(
            inputs.cogroup(states).applyInArrow(summarize_block, carry_schema)
        )
    blocks = _select_inputs(df, [*block_keys, order, *keep_cols], recurrences).groupBy(
        *block_keys
    )
    return blocks.cogroup(states).applyInArrow(
        run_block, _result_schema(df, recurrences, keep_cols)
    )


def group_starts(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the row offset at which each key group starts. The input must be sorted and non-empty."""
    is_start = np.zeros(table.num_rows, dtype=bool)
    is_start[0] = True
    for key in keys:
        current = table[key][1:]
        previous = table[key][:-1]
        key_changed = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(pc.is_null(current), pc.is_null(previous)),
        )
        is_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_start)


def _rebatch_by_series(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], chunk_size: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Rebatch sorted input into tables that hold either complete series or one chunk of a single series.

    Yields ``(table, has_more)``, where ``has_more`` means the series continues in the next table. Chunks are aligned
    to the start of their series, so results don't depend on the input batch boundaries.
    """
    buffer, is_chunked = None, False
    for batch in filter(len, batches):
        search_start = len(buffer) - 1 if buffer else 0
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        starts = (group_starts(buffer[search_start:], keys)[1:] + search_start).tolist()
        offset = 0
        first_series_end = starts[0] if starts else len(buffer)
        while first_series_end - offset > chunk_size:
            yield buffer[offset : offset + chunk_size], True
            offset, is_chunked = offset + chunk_size, True
        if starts and is_chunked:
            yield buffer[offset:first_series_end], False
            offset, is_chunked = first_series_end, False
        if starts and starts[-1] > offset:
            yield buffer[offset : starts[-1]], False
            offset = starts[-1]
        buffer = buffer[offset:]
    if buffer:
        yield buffer, False


def _select_inputs(
    df: DataFrame, columns: Sequence[str], recurrences: Sequence[Recurrence]
) -> DataFrame:
    return df.select(
        *dict.fromkeys(
            [
                *columns,
                *(name for recurrence in recurrences for name in recurrence.reads),
            ]
        )
    )


def _result_schema(
    df: DataFrame, recurrences: Sequence[Recurrence], keep_cols: Sequence[str]
) -> StructType:
    output_fields = [
        StructField(name, data_type)
        for recurrence in recurrences
        for name, data_type in recurrence.yields.items()
    ]
    return StructType([*(df.schema[name] for name in keep_cols), *output_fields])


def _append_results(
    table: pa.Table,
    recurrences: Sequence[Recurrence],
    results: Sequence[Mapping[str, Values]],
) -> pa.Table:
    for recurrence, columns in zip(recurrences, results):
        for name, data_type in recurrence.yields.items():
            table = table.append_column(
                name, _to_arrow(columns[name]).cast(to_arrow_type(data_type))
            )
    return table


def _to_arrow(values: Values) -> pa.Array:
    return (
        values if isinstance(values, pa.Array) else pa.array(values, from_pandas=True)
    )
