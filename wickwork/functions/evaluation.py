"""Helpers that prevent Spark from evaluating an expression repeatedly."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, get


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a generator so that it is evaluated once per row. Use at most once per ``select``.

    The optimizer inlines a column's expression into every filter that references it, which multiplies the cost of
    parsing. A generator acts as an optimization barrier.
    """
    return explode(array(column))


def null_unless(column: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``column`` if it satisfies ``predicate``, otherwise null. Unlike ``when``, this evaluates it only once."""
    return get(F.filter(array(column), predicate), 0)
