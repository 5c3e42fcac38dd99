"""Decision lists by sequential covering, based on Cohen, "Fast Effective Rule Induction" (1995).

Each rule is grown on two thirds of the uncovered examples by greedily adding the threshold with the
highest FOIL gain, then pruned on the remaining third. The examples it covers are removed, and the
next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]

_GROW_SET_FRACTION = 2 / 3


class Condition(NamedTuple):
    """A predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with the number of examples ``covered`` and its precision."""

    conditions: tuple[Condition, ...]
    covered: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_all(rule.conditions, features), str(rule)
            )
        return case_expr


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_coverage: int = 3,
    min_precision: float = 0.8,
    seed: int = 0,
    negative_weight: float = 1.0,
) -> DecisionList:
    """Learn rules for the positive class until the next rule's coverage or precision is too low.

    ``negative_weight`` corrects for classes sampled at different rates. It is the weight of a
    negative example relative to a positive one when computing a rule's precision.
    """
    rng, rules = np.random.default_rng(seed), []
    while labels.sum() >= min_coverage:
        grow_mask = _stratified_split(labels, rng)
        unpruned = _grow_rule(_subset(examples, grow_mask), labels[grow_mask])
        if not unpruned:
            break
        conditions = _prune_rule(
            unpruned, _subset(examples, ~grow_mask), labels[~grow_mask], negative_weight
        )
        covered = _matches_all(conditions, examples)
        tp = int(labels[covered].sum())
        fp = int((~labels[covered]).sum())
        rule = Rule(conditions, tp + fp, tp / (tp + negative_weight * fp))
        if rule.covered < min_coverage or rule.precision < min_precision:
            break
        rules.append(rule)
        examples = _subset(examples, ~covered)
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _matches_all(conditions: Sequence[Condition], features):
    return reduce(and_, (condition.holds(features) for condition in conditions))


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {feature: values[mask] for feature, values in examples.items()}


def _stratified_split(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a mask for the grow set, sampling the same fraction of each class."""
    grow_mask = np.zeros(len(labels), bool)
    for indices in (np.flatnonzero(labels), np.flatnonzero(~labels)):
        grow_mask[
            rng.permutation(indices)[: round(len(indices) * _GROW_SET_FRACTION)]
        ] = True
    return grow_mask


def _grow_rule(examples: Examples, labels: np.ndarray) -> tuple[Condition, ...]:
    conditions = []
    while not labels.all():
        candidates = [
            split
            for name in examples
            for split in _find_best_splits(name, examples[name], labels)
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, labels = _subset(examples, covered), labels[covered]
    return tuple(conditions)


def _find_best_splits(feature: str, values: np.ndarray, labels: np.ndarray):
    """Yield (gain, margin, condition) for the best split in each direction. Margin breaks ties."""
    levels, inverse = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return
    cum_counts = np.cumsum([np.bincount(inverse, labels), np.bincount(inverse)], axis=1)
    for above, (tp, covered) in (
        (False, cum_counts[:, :-1]),
        (True, cum_counts[:, -1:] - cum_counts[:, :-1]),
    ):
        gains = tp * np.log2(np.maximum(tp, 1) / covered / labels.mean())
        best = gains.argmax()
        low, high = levels[best : best + 2].tolist()
        margin = (high - low) / (levels[-1] - levels[0])
        yield round(gains[best], 9), margin, Condition(
            feature, above, _round_between(low, high)
        )


def _round_between(low: float, high: float) -> float:
    """Return a number with few significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    examples: Examples,
    labels: np.ndarray,
    negative_weight: float,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of a rule that maximizes smoothed precision on the prune set."""
    weights = np.where(labels, 1.0, negative_weight)

    def score_prefix(length: int) -> float:
        covered = _matches_all(conditions[:length], examples)
        return (labels[covered].sum() + 1) / (weights[covered].sum() + 2)

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix)]
