"""Ordered threshold rules, learned by sequential covering (Cohen 1995)."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    """A conjunction of threshold conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self, features: Mapping):
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` expression that returns the first matching rule's text, or null."""
    cases = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        cases = cases.when(rule.holds(features), str(rule))
    return cases


def learn_rules(
    features: Features,
    target: np.ndarray,
    min_precision: float = 0.8,
    min_rows: int = 3,
) -> list[Rule]:
    """Learn rules that predict the rows where ``target`` is true. Rows must be in random order.

    Each rule is grown on two thirds of the uncovered rows and pruned on the held-out third. To
    avoid fitting label noise, learning stops at the first rule that covers fewer than ``min_rows``
    positive rows or whose precision is below ``min_precision``, either on all uncovered rows or on
    the holdout set.
    """
    rules: list[Rule] = []
    while target.any():
        holdout = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3 == 0
        conditions = _grow_rule(_select_rows(features, ~holdout), target[~holdout])
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _select_rows(features, holdout), target[holdout], min_precision
        )
        covered = rule.holds(features)
        holdout_labels = target[covered & holdout]
        if target[covered].sum() < min_rows or not len(holdout_labels):
            break
        if min(target[covered].mean(), holdout_labels.mean()) < min_precision:
            break
        rules.append(rule)
        features = _select_rows(features, ~covered)
        target = target[~covered]
    return rules


def _select_rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(features: Features, target: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only positives remain or there is no gain."""
    conditions = []
    while target.any() and not target.all():
        candidates = [
            split
            for name in features
            for split in _find_best_splits(name, features[name], target)
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, target = _select_rows(features, covered), target[covered]
    return tuple(conditions)


def _find_best_splits(
    name: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split per direction, with its FOIL gain and relative margin (tie-breaker)."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(target[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not len(splits):
        return []
    sides = {
        False: (cum_positives[splits], splits + 1),
        True: (cum_positives[-1] - cum_positives[splits], len(values) - splits - 1),
    }
    candidates = []
    for above, (positives, total) in sides.items():
        gains = positives * np.log2(np.maximum(positives, 1) / total / target.mean())
        low, high = values[splits[gains.argmax()] + np.arange(2)]
        condition = Condition(name, above, float(low + high) / 2)
        candidates.append(
            (float(gains.max()), float((high - low) / values.std()), condition)
        )
    return candidates


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Features,
    target: np.ndarray,
    min_precision: float,
) -> Rule:
    """Return the shortest prefix of ``conditions`` with the best score on the holdout set.

    A trailing condition is dropped if the rows that only it excludes reach ``min_precision``.
    """

    def score(rule: Rule) -> float:
        return (target[rule.holds(features)] - min_precision).sum()

    return max((Rule(conditions[: n + 1]) for n in range(len(conditions))), key=score)
