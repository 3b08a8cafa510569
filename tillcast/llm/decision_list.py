"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the uncovered examples by information gain and pruned on the other third
(Cohen, "Fast Effective Rule Induction", 1995). Covered examples are removed before the next rule is learned.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A predicate: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping | Column):
        """Evaluate the condition on a feature table or a struct column of features."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


def _matches_rule(rule: Conjunction, features: Mapping | Column):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order, each a conjunction of conditions."""

    rules: tuple[Conjunction, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a CASE expression over a feature struct that returns the first matching rule as text, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule, features), " AND ".join(map(str, rule))
            )
        return case_expr


def _find_best_condition(features: pd.DataFrame, target: pd.Series) -> Condition | None:
    """Find the condition with the highest information gain, weighted up to 2x by the margin at its threshold.

    The weighting keeps a few noisy labels from shifting a threshold away from a clear gap in the values.
    """
    best, best_score = None, 1e-9
    for name, column in features.items():
        counts_by_value = target.groupby(column).agg(["sum", "size"])
        values, (cum_pos, cum_n) = (
            counts_by_value.index.to_numpy(float),
            counts_by_value.cumsum().to_numpy(float).T,
        )
        if len(values) < 2:
            continue
        margins = np.diff(values) / (values[-1] - values[0])
        for above, n_pos, n in (
            (False, cum_pos[:-1], cum_n[:-1]),
            (True, cum_pos[-1] - cum_pos[:-1], cum_n[-1] - cum_n[:-1]),
        ):
            scores = (
                n_pos
                * np.log2(np.maximum(n_pos, 1) / n / target.mean())
                * (1 + margins)
            )
            if scores[idx := scores.argmax()] > best_score:
                best = Condition(name, above, float(values[idx] + values[idx + 1]) / 2)
                best_score = scores[idx]
    return best


def _grow_rule(
    features: pd.DataFrame, target: pd.Series, max_conditions: int
) -> Conjunction:
    rule = ()
    while (
        len(rule) < max_conditions
        and target.any()
        and (condition := _find_best_condition(features, target))
    ):
        rule = (*rule, condition)
        covered = condition.holds(features)
        features = features[covered]
        target = target[covered]
    return rule


def _prune_rule(
    rule: Conjunction, features: pd.DataFrame, target: pd.Series
) -> Conjunction:
    """Return the most accurate prefix of the rule, preferring the shortest on ties."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: (2 * target[_matches_rule(prefix, features)] - 1).sum(),
    )


def learn_decision_list(
    features: pd.DataFrame,
    target: pd.Series,
    max_rules: int = 20,
    max_conditions: int = 4,
    min_precision: float = 0.75,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that predict a true ``target``. The examples must be in random order and contain no nulls.

    Training stops at the first rule that covers fewer than ``min_support`` positives or is below ``min_precision``.
    """
    rules = []
    while len(rules) < max_rules and target.any():
        is_holdout = target.groupby(target).cumcount() % 3 == 2
        unpruned_rule = _grow_rule(
            features[~is_holdout], target[~is_holdout], max_conditions
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, features[is_holdout], target[is_holdout])
        covered = _matches_rule(rule, features)
        if (
            target[covered].sum() < min_support
            or target[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        features = features[~covered]
        target = target[~covered]
    return DecisionList(tuple(rules))
