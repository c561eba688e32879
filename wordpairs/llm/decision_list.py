"""Learns an ordered list of threshold rules by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on either NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def _select_rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _best_condition(features: Features, labels: np.ndarray) -> Condition | None:
    """Return the condition with the highest positive FOIL gain over all split points between adjacent values."""
    best, best_gain = None, 1e-9
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        splits = np.flatnonzero(np.diff(values[order]))
        positives_below = np.cumsum(labels[order])[splits]
        counts_by_side = {
            False: (positives_below, splits + 1),
            True: (labels.sum() - positives_below, len(values) - splits - 1),
        }
        for above, (n_positive, n_covered) in counts_by_side.items():
            gains = n_positive * np.log2(
                np.maximum(n_positive, 1) / n_covered / labels.mean()
            )
            if len(splits) and gains.max() > best_gain:
                split = splits[gains.argmax()]
                best = Condition(
                    name, above, float(values[order[split : split + 2]].mean())
                )
                best_gain = gains.max()
    return best


def _grow_rule(features: Features, labels: np.ndarray) -> list[Condition]:
    """Greedily add conditions until only positive rows are covered or no condition has a positive gain."""
    conditions = []
    while labels.any() and (condition := _best_condition(features, labels)):
        conditions.append(condition)
        covered = condition.holds(features)
        features = _select_rows(features, covered)
        labels = labels[covered]
    return conditions


def _error_reduction(rule: Rule, features: Features, labels: np.ndarray) -> int:
    """Return the rule's net error reduction: true positives minus false positives."""
    covered_labels = labels[rule.holds(features)]
    return int(2 * covered_labels.sum() - len(covered_labels))


def learn_rules(
    features: Features, labels: np.ndarray, min_error_reduction: int = 3
) -> list[Rule]:
    """Learn rules that cover the positive rows in `labels`. Rows must be in random order.

    Each rule is grown on two thirds of the uncovered rows, then pruned to the prefix that performs best on the held-out
    third. Learning stops when a rule increases the holdout error or reduces the overall error count by less than
    `min_error_reduction`.
    """
    rules: list[Rule] = []
    while True:
        is_holdout = np.arange(len(labels)) % 3 == 2
        conditions = _grow_rule(
            _select_rows(features, ~is_holdout), labels[~is_holdout]
        )
        if not conditions:
            return rules
        prefixes = [
            Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
        ]
        error_reductions = [
            _error_reduction(
                prefix, _select_rows(features, is_holdout), labels[is_holdout]
            )
            for prefix in prefixes
        ]
        rule = prefixes[np.argmax(error_reductions)]
        if (
            max(error_reductions) < 0
            or _error_reduction(rule, features, labels) < min_error_reduction
        ):
            return rules
        rules.append(rule)
        uncovered = ~rule.holds(features)
        features, labels = _select_rows(features, uncovered), labels[uncovered]
