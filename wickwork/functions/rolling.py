"""Rolling aggregates over an ordered window."""

import operator
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, collect_list, expr, lag

# One step of a window computation: takes the ordered window and returns new columns by name.
WindowStep = Callable[[WindowSpec], Mapping[str, Column]]

# Prefix for intermediate columns, which are dropped after the last step.
TEMP_COLUMN_PREFIX = "__"

# Number of partial means combined into one at the next level. A power of two, so that scaling by it is exact.
_FAN_IN = 8

# Spark generates code for an unrolled sum but interprets ``aggregate``. Only a short sum fits in a generated method.
_MAX_UNROLLED_SIZE = 32


def partial_mean_steps(*col_names: str, longest: int) -> list[WindowStep]:
    """Return the steps that must run before any ``rolling_mean`` of these columns over at most ``longest`` rows."""

    def build_partial_means(size: int, window: WindowSpec) -> Mapping[str, Column]:
        return {
            _partial_mean_name(name, size): _combine_partial_means(
                name, [size // _FAN_IN] * _FAN_IN, window
            )
            for name in col_names
        }

    return [partial(build_partial_means, size) for size in _part_sizes(longest)[1:]]


def rolling_mean(col_name: str, window_size: int, window: WindowSpec) -> Column:
    """Return the mean of a column's last ``window_size`` values, or null if any of them is missing.

    Spark recomputes a sliding frame's sum for every row. This instead combines a few partial means of 8, 64, ... rows
    from ``partial_mean_steps``, shared by all means of the column. Values outside the frame cannot affect the result.
    """
    sizes = []
    for size in reversed(_part_sizes(window_size)):
        sizes += [size] * ((window_size - sum(sizes)) // size)
    return _combine_partial_means(col_name, sizes, window)


def trailing_values(col_name: str, window_size: int, window: WindowSpec) -> Column:
    """Collect a column's values from the last ``window_size`` rows into an array. Intended for short frames.

    Array functions on the result are several times faster than aggregates over the sliding frame itself.
    """
    return collect_list(col_name).over(
        window.rowsBetween(1 - window_size, Window.currentRow)
    )


def array_sum(array_col: str, size: int, sql_template: str) -> Column:
    """Sum ``sql_template`` over an array of ``size`` doubles, with ``{0}`` as the placeholder for each element."""
    if size > _MAX_UNROLLED_SIZE:
        return expr(
            f"aggregate({array_col}, 0D, (total, element) -> total + {sql_template.format('element')})"
        )
    return expr(
        " + ".join(
            sql_template.format(f"get({array_col}, {index})") for index in range(size)
        )
    )


def _part_sizes(window_size: int) -> list[int]:
    sizes = [1]
    while sizes[-1] * _FAN_IN < window_size:
        sizes.append(sizes[-1] * _FAN_IN)
    return sizes


def _combine_partial_means(
    col_name: str, sizes: list[int], window: WindowSpec
) -> Column:
    """Return the weighted mean of adjacent partial means, scaling them down before summing to avoid overflow."""
    scale = 2 ** (sum(sizes) - 1).bit_length()
    terms = []
    for index, size in enumerate(sizes):
        partial_mean = col(f"`{_partial_mean_name(col_name, size)}`")
        terms.append(
            (
                lag(partial_mean, sum(sizes[:index])).over(window)
                if index
                else partial_mean
            )
            * (size / scale)
        )
    return reduce(operator.add, terms) / (sum(sizes) / scale)


def _partial_mean_name(col_name: str, size: int) -> str:
    return col_name if size == 1 else f"{TEMP_COLUMN_PREFIX}mean{size}_{col_name}"
