"""Tests for the tree learners against reference implementations and held-out rows."""

import math
import re
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from tillcast.concurrency import map_concurrently
from tillcast.models.baseline_tree import BaselineTree
from tillcast.models.learners import (
    AdaBoost,
    DecisionTree,
    GradientBoosting,
    Learners,
    RandomForest,
)
from tillcast.models.trees import LEAF, build_feature_array
from tillcast.sources.literals import create_local_df

FEATURES = ["a", "b", "c", "constant"]
UNSAMPLED_BOOSTING = GradientBoosting(
    n_rounds=4, max_depth=3, learning_rate=0.5, row_share=1.0, feature_share=1.0
)
LEARNERS = {
    "tree": DecisionTree(max_depth=5, min_samples_split=40, min_samples_leaf=7),
    "forest": RandomForest(n_trees=10, max_depth=5),
    "adaboost": AdaBoost(n_rounds=4),
    "boosting": replace(UNSAMPLED_BOOSTING, row_share=0.9, feature_share=0.75),
}


@pytest.fixture(scope="module")
def arrays():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.integers(0, 40, (900, 3)) - 10.0, np.ones(900)])
    return x, 20 * x[:, 0] + 300 * (x[:, 1] > 5) + x[:, 0] * x[:, 2] / 4 + rng.normal(
        0, 10, 900
    )


@pytest.fixture(scope="module")
def examples(spark, arrays):
    """Build examples for two horizons; the second has negated labels and fewer rows. Zero features are stored as nulls."""
    x, y = arrays
    rows = [
        (
            horizon,
            row_id,
            *(value or None for value in x[row_id].tolist()),
            sign * float(y[row_id]),
        )
        for horizon, sign, n_rows in [(1, 1, 900), (2, -1, 600)]
        for row_id in range(n_rows)
    ]
    return create_local_df(
        spark,
        rows,
        "horizon int, id int, a double, b double, c double, constant double, y double",
    )


def assemble_features(df):
    return df.select(build_feature_array(FEATURES), F.col("y").alias("label"))


def expected_forecast(tree, row, feature_subset=range(4), node=0):
    """Return the tree's prediction, marginalizing features outside ``feature_subset`` weighted by training row counts."""
    feature = tree.feature[node]
    children = (tree.left[node], tree.right[node])
    if feature == LEAF:
        return tree.value[node]
    if feature in feature_subset:
        return expected_forecast(
            tree,
            row,
            feature_subset,
            children[int(row[feature] > tree.threshold[node])],
        )
    return (
        sum(
            tree.n_rows[child] * expected_forecast(tree, row, feature_subset, child)
            for child in children
        )
        / tree.n_rows[node]
    )


def fit_greedy_tree(x, y, max_depth, min_samples_split, min_samples_leaf):
    """Fit a greedy regression tree by exhaustive split search and return the fitted values."""
    candidate_splits = [
        x[:, feature] <= threshold
        for feature in range(x.shape[1])
        for threshold in np.unique(x[:, feature])
    ]
    valid_splits = [
        left
        for left in candidate_splits
        if min(left.sum(), (~left).sum()) >= min_samples_leaf
    ]
    fitted_values = np.full(len(y), y.mean())
    if max_depth and valid_splits and len(y) >= min_samples_split:
        best_split = min(
            valid_splits,
            key=lambda left: round(
                left.sum() * y[left].var() + (~left).sum() * y[~left].var(), 6
            ),
        )
        for mask in (best_split, ~best_split):
            fitted_values[mask] = fit_greedy_tree(
                x[mask], y[mask], max_depth - 1, min_samples_split, min_samples_leaf
            )
    return fitted_values


def test_default_learners_share_max_bins_and_forest_uses_all_features():
    assert {learner.max_bins for learner in Learners().by_name().values()} == {256}
    assert RandomForest().feature_share == 1


def leaf_depths(tree, node=0):
    if tree.feature[node] == LEAF:
        return [0]
    return [
        depth + 1
        for child in (tree.left[node], tree.right[node])
        for depth in leaf_depths(tree, child)
    ]


def test_first_failure_cancels_concurrent_fits(spark):
    started = threading.Event()

    def fit(should_fail):
        if should_fail and started.wait():
            raise ValueError("made to fail")
        for _ in range(2000):
            started.set()
            spark.range(10**7).selectExpr("max(xxhash64(id))").collect()

    with pytest.raises(ValueError, match="made to fail"):
        map_concurrently(spark, fit, [False, True])


@pytest.fixture
def tree_inputs(monkeypatch):
    """Record the optimized plan and partition count of each DataFrame passed to ``DecisionTreeRegressor.fit``."""
    calls = []
    original_fit = DecisionTreeRegressor.fit

    def fit_spy(regressor, df):
        calls.append(
            (
                df._jdf.queryExecution().optimizedPlan().toString(),
                df.rdd.getNumPartitions(),
            )
        )
        return original_fit(regressor, df)

    monkeypatch.setattr(DecisionTreeRegressor, "fit", fit_spy)
    return calls


def test_baseline_tree_caches_prepared_training_data(examples, tree_inputs):
    BaselineTree(examples, FEATURES, DecisionTree(max_depth=1))
    [(plan, _)] = tree_inputs
    assert plan.startswith("InMemoryRelation")
