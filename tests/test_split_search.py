"""Tests that the bucketed split search matches a brute-force search over all thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_sorted_rows
from tillcast.operators import split_search
from tillcast.operators.split_search import (
    find_best_splits,
    grow_exact_tree,
    with_gain_rank,
)
from tillcast.sources.literals import create_local_df


def brute_force_best_split(x, y, min_leaf=1):
    """Evaluate every threshold and return (threshold, n_left, weighted_mse) for the best split."""
    values = np.unique(x)
    best_split = (None, None, None)
    for threshold in (values[:-1] + values[1:]) / 2:
        left, right = y[x <= threshold], y[x > threshold]
        weighted_mse = float(
            (len(left) * left.var() + len(right) * right.var()) / len(y)
        )
        if min(len(left), len(right)) >= min_leaf and (
            best_split[2] is None or weighted_mse < best_split[2] * (1 - 1e-9)
        ):
            best_split = float(threshold), len(left), weighted_mse
    return best_split


def create_node_rows(spark, y, **features):
    schema = ", ".join(
        ["node_id int", "y double", *(f"{name} double" for name in features)]
    )
    return create_local_df(
        spark, [(1, *map(float, row)) for row in zip(y, *features.values())], schema
    )


@pytest.mark.parametrize("min_leaf", [1, 40])
def test_best_splits_match_brute_force_on_edge_case_features(spark, min_leaf):
    rng = np.random.default_rng(min_leaf)
    features = {
        "spread": rng.normal(0, 1e4, 400),
        "crowded": 1e6 + rng.random(400),
        "hot_value": np.where(rng.random(400) < 0.4, 0, rng.lognormal(5, 2, 400)),
        "noise": rng.integers(-3, 3, 400),
        "constant": np.ones(400),
    }
    y = (
        1e5
        + 50 * (features["crowded"] > 1e6 + 0.3)
        + features["spread"] / 300
        + rng.standard_t(2, 400) * 10
    )
    splits_df = find_best_splits(
        create_node_rows(spark, y, **features), list(features), min_leaf_rows=min_leaf
    )
    expected = [
        (name, *brute_force_best_split(x, y, min_leaf)) for name, x in features.items()
    ]
    assert_rows(
        splits_df.select("feature", "threshold", "n_left", "weighted_mse"), expected
    )


def test_sorts_only_values_near_best_split(spark, monkeypatch):
    def spy_with_preceding(
        distinct_df, *args, original=split_search.with_preceding, **kwargs
    ):
        sorted_row_counts.append(distinct_df.count())
        return original(distinct_df, *args, **kwargs)

    sorted_row_counts = []
    rng = np.random.default_rng(3)
    monkeypatch.setattr(split_search, "with_preceding", spy_with_preceding)
    x = rng.uniform(1000, 1200, 5000)
    y = x / 100 + rng.normal(size=len(x))
    splits_df = find_best_splits(create_node_rows(spark, y, x=x), ["x"])
    assert_rows(
        splits_df.select("threshold", "n_left", "weighted_mse"),
        [brute_force_best_split(x, y)],
    )
    assert sum(sorted_row_counts) < len(x) / 3


@pytest.mark.parametrize(
    "options", [{"quality": 0.7}, {"per_feature": False, "min_leaf_rows": 700}]
)
def test_narrowing_candidate_buckets_preserves_splits(spark, monkeypatch, options):
    rng = np.random.default_rng(5)
    features = {"a": rng.normal(-100, 5, 2000), "b": rng.normal(100, 5, 2000).round(1)}
    df = create_node_rows(
        spark, np.abs(features["a"] + 102) + rng.standard_t(3, 2000), **features
    )
    monkeypatch.setattr(split_search, "_NARROWING_SHARE", 1)
    expected = collect_sorted_rows(find_best_splits(df, list(features), **options))
    monkeypatch.setattr(split_search, "_NARROWING_SHARE", 0)
    assert_rows(find_best_splits(df, list(features), **options), expected)


def test_mostly_null_feature_does_not_trigger_third_scan(spark):
    n_rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: n_rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    mostly_null_rows = [(1, None, 1.0)] * 97 + [
        (1, 0.0002, 5.0),
        (1, 0.01, 5.0),
        (1, 9.0, 5.0),
    ]
    df = create_local_df(spark, mostly_null_rows, "node_id int, x double, y double")
    assert_rows(
        find_best_splits(df.where(count_row_udf()), ["x"]).select(
            "threshold", "n_left"
        ),
        [(0.0001, 97)],
    )
    assert n_rows_read.value == 200


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_null_features_duplicates_constant_labels_and_empty_input(spark):
    def find_split(*pairs):
        df = create_local_df(
            spark, [(1, *pair) for pair in pairs], "node_id int, x double, y double"
        )
        return find_best_splits(df, ["x"]).select("threshold", "n_left", "weighted_mse")

    assert_rows(
        find_split(*[(None, 1.0), (0.002, 3.0), (0.004, 9.0), (0.006, 9.0)] * 2),
        [(0.003, 4, 0.5)],
    )
    assert_rows(find_split((None, 1.0), (None, 3.0)), [(None, None, None)])
    assert_rows(
        find_split(*((1000 + step / 8, 0.1) for step in range(30))),
        [(1000.0625, 1, 0.0)],
    )
    assert_rows(find_split(), [])


def test_ties_break_by_feature_name_then_lowest_threshold(spark):
    df = create_node_rows(
        spark, [0.1, 0.7, 0.7, 0.1], b=[1, 2, 3, 4], a=[400, 300, 200, 100]
    )
    assert collect_sorted_rows(
        find_best_splits(df, ["b", "a"], per_feature=False).select(
            "feature", "threshold"
        )
    ) == [("a", 150.0)]
    assert collect_sorted_rows(
        with_gain_rank(find_best_splits(df, ["b", "a"])).select("feature", "gain_rank")
    ) == [("a", 1), ("b", 2)]


def test_tree_stops_splitting_on_constant_labels(spark):
    df = create_node_rows(spark, [0.1] * 30 + [0.7] * 30, x=range(60))
    tree = grow_exact_tree(df, ["x"], max_depth=3, min_split_rows=4, min_leaf_rows=2)
    assert_rows(
        tree,
        [
            (1, 0, 60, 0.4, 0.09, "x", 29.5),
            (2, 1, 30, 0.1, 0.0, None, None),
            (3, 1, 30, 0.7, 0.0, None, None),
        ],
    )
