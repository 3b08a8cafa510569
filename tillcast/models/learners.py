"""Hyperparameters for the four tree learners. All of them minimise squared error."""

import math
from dataclasses import dataclass, replace

# Maximum number of quantile bins per feature.
MAX_BINS = 256


@dataclass(frozen=True)
class DecisionTree:
    """A single regression tree."""

    max_depth: int = 12
    min_samples_split: int = 5
    min_samples_leaf: int = 2
    max_bins: int = MAX_BINS
    seed: int = 42


@dataclass(frozen=True)
class RandomForest:
    """An average of trees fitted on bootstrap samples, with feature subsampling at each node."""

    n_trees: int = 200
    max_depth: int = 12
    min_samples_split: int = 5
    min_samples_leaf: int = 2
    feature_share: float = 1.0
    max_bins: int = MAX_BINS
    seed: int = 42


@dataclass(frozen=True)
class AdaBoost:
    """AdaBoost.R2 with linear loss (Drucker, 1997): the weighted median of trees that focus on high-error rows."""

    n_rounds: int = 200
    max_depth: int = 3
    learning_rate: float = 1.0
    max_bins: int = MAX_BINS
    seed: int = 42

    def vote(self, mean_error: float, max_error: float) -> float | None:
        """Return a tree's weight in the median, or ``None`` to stop boosting if its mean loss is 0 or at least 0.5."""
        loss = mean_error / max_error if max_error else 0.0
        return (
            self.learning_rate * math.log((1 - loss) / loss) if 0 < loss < 0.5 else None
        )


@dataclass(frozen=True)
class GradientBoosting:
    """An initial tree followed by trees fitted to the residuals and scaled by the learning rate.

    Rows and features are subsampled independently in each round.
    """

    n_rounds: int = 400
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    max_leaves: int | None = None
    max_bins: int = MAX_BINS
    seed: int = 42


Learner = DecisionTree | RandomForest | AdaBoost | GradientBoosting

# Presets: the shallow baseline tree that other models must beat, untuned boosting, and its leaf-limited variant.
BASELINE_TREE = DecisionTree(max_depth=3, min_samples_split=20, min_samples_leaf=10)
UNTUNED_BOOSTING = GradientBoosting(n_rounds=200, row_share=1.0, feature_share=1.0)
MAIN_BOOSTING = replace(UNTUNED_BOOSTING, max_leaves=31)


@dataclass(frozen=True)
class Learners:
    """The models compared in the experiment and the full run. Field names are used as model names."""

    decision_tree: DecisionTree = DecisionTree()
    random_forest: RandomForest = RandomForest()
    adaboost: AdaBoost = AdaBoost()
    boosted_trees: GradientBoosting = GradientBoosting()

    def by_name(self) -> dict[str, Learner]:
        """Return the learners keyed by model name."""
        return dict(vars(self))
