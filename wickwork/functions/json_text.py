"""Strict JSON parsing with built-in functions, for text that may be truncated or malformed."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    forall,
    from_json,
    get,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from wickwork.functions.evaluation import null_unless
from wickwork.schema import CANDLE_TYPES, LONG, STRING

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*)"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_CANDLE_PATTERN = (
    r"\A"
    + ",".join(
        _INTEGER_PATTERN if dtype == LONG else _NUMBER_PATTERN
        for dtype in CANDLE_TYPES.values()
    )
    + r"\z"
)
_INDEXED_FIELD_TYPES = list(enumerate(CANDLE_TYPES.items()))
_SENTINEL_KEY = "end_of_text"


def parse_rows(text: Column) -> Column:
    """Parse a JSON array of arrays, keeping values as strings. Return null unless all of ``text`` is such an array."""
    rows = _from_json_strict(
        text,
        ArrayType(ArrayType(STRING)),
        "[[",
        "]]",
        lambda sentinel: get(get(sentinel, 0), 0),
    )
    return null_unless(rows, lambda parsed: forall(parsed, lambda row: row.isNotNull()))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object. Return null unless all of ``text`` is an object matching ``schema``."""
    extended_schema = StructType([*schema, StructField(_SENTINEL_KEY, STRING)])
    return _from_json_strict(
        text,
        extended_schema,
        f'{{"{_SENTINEL_KEY}":',
        "}",
        lambda sentinel: sentinel[_SENTINEL_KEY],
    )


def is_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object."""
    return parse_object(text, StructType()).isNotNull()


def has_object(text: Column, key: str) -> Column:
    """Return whether ``text`` is a JSON object with a nested object under ``key``."""
    return parse_object(text, StructType([StructField(key, MapType(STRING, STRING))]))[
        key
    ].isNotNull()


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent. Return null for any other text."""
    return when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("long"))


def candle_fields(array_col: str) -> dict[str, Column]:
    """Cast a string array column to the twelve typed candle fields. Use ``is_candle`` to validate them."""
    return {
        name: expr(cast_expr)
        for name, cast_expr in _field_cast_exprs(array_col).items()
    }


def is_candle(array_col: str, allow_nulls: bool) -> Column:
    """Return whether the array holds twelve JSON numbers that fit their field types. The result is never null.

    ``open_time`` is always required. The row must already have the columns from ``candle_fields``.
    """
    return expr(
        _candle_predicate_sql(
            array_col, {name: f"`{name}`" for name in CANDLE_TYPES}, allow_nulls
        )
    )


def all_candles(rows_col: str) -> Column:
    """Return whether every nested array in the column satisfies ``is_candle``, with nulls allowed."""
    return expr(
        f"forall({rows_col}, row -> {_candle_predicate_sql('row', _field_cast_exprs('row'), allow_nulls=True)})"
    )


def _field_cast_exprs(array_col: str) -> dict[str, str]:
    return {
        name: f"try_cast(get({array_col}, {index}) AS {dtype.simpleString()})"
        for index, (name, dtype) in _INDEXED_FIELD_TYPES
    }


def _candle_predicate_sql(
    array_col: str, field_exprs: Mapping[str, str], allow_nulls: bool
) -> str:
    checks = [f"size({array_col}) = {len(CANDLE_TYPES)}"]
    for index, (name, dtype) in _INDEXED_FIELD_TYPES:
        check = (
            f"{field_exprs[name]} IS NOT NULL"
            if dtype == LONG
            else f"abs({field_exprs[name]}) < double('infinity')"
        )
        checks.append(
            f"({check} OR get({array_col}, {index}) IS NULL)"
            if allow_nulls and name != "open_time"
            else check
        )
    return f"nvl({' AND '.join(checks)} AND array_join({array_col}, ',', '0') RLIKE r'{_CANDLE_PATTERN}', false)"


def _from_json_strict(
    text: Column,
    schema: DataType,
    sentinel_prefix: str,
    sentinel_suffix: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse like ``from_json``, but reject trailing content after the value.

    Spark stops reading after the first value, so the text is wrapped in an array whose second element holds the
    text's hash as a sentinel. The parser finds the sentinel there only if the text is exactly one value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit("," + sentinel_prefix), sentinel, lit(sentinel_suffix + "]")
    )
    pair = from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)
    return get(
        null_unless(
            pair,
            lambda parsed: (size(parsed) == 2)
            & (get_sentinel(get(parsed, 1)) == sentinel),
        ),
        0,
    )
