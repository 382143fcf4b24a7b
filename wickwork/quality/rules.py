"""Validation rules for candle values and timestamps."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    greatest,
    least,
    size,
    try_add,
    when,
)

from wickwork.operators.lookup import lookup
from wickwork.operators.versions import current_candles
from wickwork.schema import CANDLE_FIELDS
from wickwork.sources.day_table import overwrite_day_table
from wickwork.sources.feeds import get_feed_steps
from wickwork.sources.report_table import save_report

_PRICE_COLUMNS = ("open", "high", "low", "close")
_AMOUNT_COLUMNS = (
    "volume",
    "quote_volume",
    "num_trades",
    "taker_buy_base",
    "taker_buy_quote",
)


class CandleValidationResult(NamedTuple):
    """The clean and quarantine tables written by ``split_by_rules``."""

    clean: DataFrame
    quarantined: DataFrame


def get_value_rules() -> dict[str, Column]:
    """Return violation conditions for rules that use only candle fields. Null comparisons are not violations."""
    return {
        "null_field": _any_of(
            col(name).isNull() for name in CANDLE_FIELDS if name != "ignore"
        ),
        "price_not_positive": least(*_PRICE_COLUMNS) <= 0,
        "price_order": (col("high") < greatest(*_PRICE_COLUMNS))
        | (col("low") > least(*_PRICE_COLUMNS)),
        "negative_amount": _any_of(col(name) < 0 for name in _AMOUNT_COLUMNS),
        "taker_exceeds_total": expr(
            "taker_buy_base > volume OR taker_buy_quote > quote_volume"
        ),
    }


def get_time_rules() -> dict[str, Column]:
    """Return violation conditions for rules that require the feed's ``step_ms``."""
    return {
        "off_grid": col("open_time") % col("step_ms") != 0,
        "bad_close_time": col("close_time")
        != try_add(col("open_time"), col("step_ms") - 1),
    }


def has_valid_values() -> Column:
    """Return a condition that is true when a candle passes every rule in ``get_value_rules``."""
    return ~_any_of(get_value_rules().values())


def with_rule_violations(feeds: DataFrame, candles: DataFrame) -> DataFrame:
    """Deduplicate the candles and add a ``broken_rules`` array listing the rules each one violates."""
    rules = get_value_rules() | get_time_rules()
    violations = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    candles_with_step = lookup(
        current_candles(candles), get_feed_steps(feeds), ["symbol"], "left"
    )
    return candles_with_step.withColumn("broken_rules", violations).drop("step_ms")


def split_by_rules(
    feeds: DataFrame, candles: DataFrame, clean_root: str, quarantine_root: str
) -> CandleValidationResult:
    """Deduplicate the candles, write valid ones to the clean table, and quarantine the rest with their violations."""
    validated = with_rule_violations(feeds, candles)
    is_valid = size("broken_rules") == 0
    return CandleValidationResult(
        overwrite_day_table(
            validated.filter(is_valid).drop("broken_rules"), clean_root
        ),
        save_report(validated.filter(~is_valid), quarantine_root),
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
