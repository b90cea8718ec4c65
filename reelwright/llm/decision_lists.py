"""Learn an ordered list of threshold rules by sequential covering, and compile it to a Spark ``CASE`` expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

_MAX_CONDITIONS = 4
_GAP_BONUS = 0.1


@dataclass(frozen=True)
class Condition:
    """A comparison of one statistic against a threshold."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<'} {self.threshold!r}"

    def holds(self, examples: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in a structured array that satisfy the condition."""
        values = examples[self.statistic]
        return values > self.threshold if self.above else values < self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its match count and precision on training examples no earlier rule covers."""

    conditions: tuple[Condition, ...]
    matched: int = 0
    precision: float = 1.0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules evaluated in order. Examples that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def sql(self, struct_column: str) -> str:
        """Build SQL that returns the text of the first rule matching the statistics in ``struct_column``, or null."""
        branches = [
            "WHEN "
            + " AND ".join(
                f"{struct_column}.{condition}" for condition in rule.conditions
            )
            + f" THEN '{rule}'"
            for rule in self.rules
        ]
        return (
            "\n  ".join(["CASE", *branches]) + "\nEND"
            if branches
            else "CAST(NULL AS STRING)"
        )


def learn_decision_list(
    examples: np.ndarray,
    labels: np.ndarray,
    *,
    min_precision: float = 0.9,
    min_matched: int = 3,
) -> DecisionList:
    """Learn rules that cover the positive examples, given a shuffled structured array and boolean ``labels``.

    Each rule is grown on two thirds of the uncovered examples and pruned on the held-out third. A candidate is grown
    from the best threshold on each statistic, because the highest-gain first condition may not lead to a precise rule.
    Among candidates that match at least ``min_matched`` examples with ``min_precision``, the one with the best score
    per condition is selected.
    """

    def score_rule(rule: Rule) -> float:
        return rule.matched * (rule.precision - min_precision) / len(rule.conditions)

    rules = []
    fp_cost = min_precision / (1 - min_precision)
    while labels.any() and not labels.all():
        is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        train, holdout = (
            (examples[mask], labels[mask]) for mask in (~is_holdout, is_holdout)
        )
        pruned = (
            _prune_rule(_grow_rule(first, *train), *holdout, fp_cost)
            for first in _find_best_conditions(*train)
        )
        candidates = (
            _build_scored_rule(conditions, examples, labels) for conditions in pruned
        )
        eligible = [
            rule
            for rule in candidates
            if rule.matched >= min_matched and rule.precision >= min_precision
        ]
        if not eligible:
            break
        rules.append(max(eligible, key=score_rule))
        uncovered = ~_match_conditions(rules[-1].conditions, examples)
        examples, labels = examples[uncovered], labels[uncovered]
    return DecisionList(tuple(rules))


def _match_conditions(
    conditions: Sequence[Condition], examples: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples) for condition in conditions]
    )


def _build_scored_rule(
    conditions: Sequence[Condition], examples: np.ndarray, labels: np.ndarray
) -> Rule:
    matched_labels = labels[_match_conditions(conditions, examples)]
    strictest_conditions = {
        (condition.statistic, condition.above): condition for condition in conditions
    }
    return Rule(
        tuple(strictest_conditions.values()),
        len(matched_labels),
        float(matched_labels.mean()),
    )


def _grow_rule(
    first_condition: Condition, examples: np.ndarray, labels: np.ndarray
) -> list[Condition]:
    conditions = [first_condition]
    while len(conditions) < _MAX_CONDITIONS:
        mask = conditions[-1].holds(examples)
        examples, labels = examples[mask], labels[mask]
        if not (candidates := _find_best_conditions(examples, labels)):
            break
        conditions.append(candidates[0])
    return conditions


def _find_best_conditions(examples: np.ndarray, labels: np.ndarray) -> list[Condition]:
    """Return the condition with the highest positive FOIL gain, if any, per statistic and direction, best first.

    A threshold in a wide gap between examples is more robust than one in a dense region, so it gets a small bonus.
    """
    if labels.all():
        return []
    candidates = []
    for statistic, above in product(examples.dtype.names, (True, False)):
        order = np.argsort(-examples[statistic] if above else examples[statistic])
        values = examples[statistic][order]
        true_positives = np.cumsum(labels[order])[:-1]
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / np.arange(1, len(values)) / labels.mean()
        )
        gaps = np.abs(np.diff(values)) / np.maximum(
            np.abs(values[:-1]) + np.abs(values[1:]), 1e-300
        )
        scores = np.where(gaps > 1e-9, gains * (1 + _GAP_BONUS * gaps), 0)
        if scores[best_index := scores.argmax()] > 0:
            threshold = _choose_threshold(
                *sorted(values[best_index : best_index + 2].tolist())
            )
            candidates.append(
                (scores[best_index], Condition(statistic, above, threshold))
            )
    return [
        condition for _, condition in sorted(candidates, key=lambda entry: -entry[0])
    ]


def _choose_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 8)


def _prune_rule(
    conditions: list[Condition],
    examples: np.ndarray,
    labels: np.ndarray,
    fp_cost: float,
) -> list[Condition]:
    """Return the shortest rule prefix with the best holdout score, where each false positive costs ``fp_cost``."""

    def score_prefix(prefix: list[Condition]) -> float:
        return np.where(labels, 1, -fp_cost)[_match_conditions(prefix, examples)].sum()

    return max(
        (conditions[:length] for length in range(1, len(conditions) + 1)),
        key=score_prefix,
    )
