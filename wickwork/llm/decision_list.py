"""Decision lists learned by sequential covering, with incremental reduced-error pruning.

See Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994), and Cohen, "Fast Effective Rule Induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

Examples = Mapping[str, np.ndarray]

_PRUNE_EVERY = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on a statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.statistic] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first match rejects a row; unmatched rows are kept."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def sql(self) -> str:
        """Return a SQL expression for the 1-based index of the first matching rule, or null if none matches."""
        branches = [
            f"WHEN {' AND '.join(condition.sql() for condition in rule)} THEN {number}"
            for number, rule in enumerate(self.rules, 1)
        ]
        return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS INT)"

    def rejecting_rule(self) -> Column:
        return expr(self.sql())


def learn_decision_list(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_covered: int = 2,
) -> DecisionList:
    """Learn rules that reject the examples flagged by ``is_bad``. Examples must be in random order.

    Each rule is grown on two thirds of the uncovered examples and pruned on the other third. Learning stops at the
    first rule that rejects fewer than ``min_covered`` bad examples or has a precision below ``min_precision``.
    Returns an empty decision list if all examples belong to one class.
    """
    rules, uncovered = [], np.ones(len(is_bad), bool)
    while (uncovered & is_bad).any():
        prune_mask = np.zeros(len(is_bad), bool)
        for class_mask in (uncovered & is_bad, uncovered & ~is_bad):
            prune_mask[np.flatnonzero(class_mask)[_PRUNE_EVERY - 1 :: _PRUNE_EVERY]] = (
                True
            )
        grown_rule = _grow_rule(examples, is_bad, uncovered & ~prune_mask)
        candidates = [
            rule
            for rule in (
                grown_rule[:length] for length in range(1, len(grown_rule) + 1)
            )
            if (labels := is_bad[_coverage_mask(rule, examples, uncovered)]).sum()
            >= min_covered
            and labels.mean() >= min_precision
        ]
        if not candidates:
            break
        rules.append(
            max(
                candidates,
                key=lambda rule: _laplace_precision(
                    is_bad[_coverage_mask(rule, examples, prune_mask)]
                ),
            )
        )
        uncovered &= ~_coverage_mask(rules[-1], examples, uncovered)
    return DecisionList(tuple(rules))


def _coverage_mask(
    rule: Sequence[Condition], examples: Examples, subset_mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [subset_mask, *(condition.holds(examples) for condition in rule)]
    )


def _laplace_precision(labels: np.ndarray) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers no good examples or no gain is positive."""
    rule = []
    while (covered & ~is_bad).any():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(
                name, examples[name][covered], is_bad[covered]
            )
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(examples)
    return tuple(rule)


def _find_best_splits(
    statistic: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the split with the highest FOIL gain in each direction, as (gain, relative gap width, condition)."""
    distinct_values, value_indices = np.unique(values, return_inverse=True)
    if len(distinct_values) < 2:
        return []
    rows_below = np.bincount(value_indices).cumsum()[:-1]
    bad_below = np.bincount(value_indices, is_bad).cumsum()[:-1]
    splits = []
    for above, row_counts, bad_counts in (
        (False, rows_below, bad_below),
        (True, len(is_bad) - rows_below, is_bad.sum() - bad_below),
    ):
        gains = bad_counts * np.log2(
            np.maximum(bad_counts, 1) / row_counts / is_bad.mean()
        )
        low, high = distinct_values[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(statistic, above, _round_threshold(low, high)),
            )
        )
    return splits


def _round_threshold(low: float, high: float) -> float:
    """Return a threshold near the midpoint of ``low`` and ``high``, using as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if value < high and abs(value - midpoint) <= (high - low) / 8
        ),
        float(low),
    )
