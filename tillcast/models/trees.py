"""Array-based decision tree representation: conversion from Spark ML, pruning, and SQL evaluation."""

import heapq
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.statistics import feature_value

# One entry per node, with the root first.
_NODE_ARRAYS_SCHEMA = """
    feature array<int>, threshold array<double>, left array<int>, right array<int>,
    value array<double>, n_rows array<bigint>
"""
# One row per tree. A model predicts the weighted sum of its trees, or their weighted median if ``by_median``.
TREE_SCHEMA = f"""
    model_name string, features array<string>, by_median boolean, max_depth int, tree int, weight double, {_NODE_ARRAYS_SCHEMA}
"""

LEAF = -1


def build_feature_array(
    features: Sequence[str], available_features: Sequence[str] | None = None
) -> Column:
    """Build the feature array column ``x``, using 0 for nulls and for features not in ``available_features``.

    If there are no features, the array holds one constant so that a tree can still predict the mean.
    """
    values = [
        (
            feature_value(name)
            if available_features is None or name in available_features
            else F.lit(0.0)
        )
        for name in features
    ]
    return F.array(*(values or [F.lit(0.0)])).alias("x")


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Replace the feature array ``x`` with the ``features`` vector column that Spark ML expects."""
    return df.withColumn("features", array_to_vector("x")).drop("x")


def build_leaf_index_sql(
    tree_expr: str, features_expr: str, max_depth: str | int
) -> str:
    """Build a SQL expression that traverses a tree struct with a feature array and returns the leaf's node index."""
    goes_left = f"get({features_expr}, {tree_expr}.feature[node]) <= {tree_expr}.threshold[node]"
    next_node = f"IF({goes_left}, {tree_expr}.left[node], {tree_expr}.right[node])"
    return f"aggregate(array_repeat(0, {max_depth}), 0, (node, level) -> {next_node})"


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node.

    Rows go ``left`` if their ``feature`` is at most the ``threshold``. A leaf's child indices point to itself.
    """

    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    value: list[float]
    n_rows: list[int]

    @classmethod
    def of(cls, model: DecisionTreeRegressionModel) -> "Tree":
        """Parse the splits and leaf values of a fitted model. ``with_counts`` fills in the rest."""
        nodes = []

        def parse_node(lines: Iterator[str]) -> int:
            index, line = len(nodes), next(lines).strip()
            if line.startswith("Predict: "):
                nodes.append(
                    (LEAF, 0.0, index, index, float(line.removeprefix("Predict: ")), 0)
                )
                return index
            nodes.append(None)
            feature, threshold = re.fullmatch(
                r"If \(feature (\d+) <= (\S+)\)", line
            ).groups()
            left = parse_node(lines)
            _ = next(lines)
            right = parse_node(lines)
            nodes[index] = int(feature), float(threshold), left, right, 0.0, 0
            return index

        parse_node(iter(model.toDebugString.splitlines()[1:]))
        return cls(*map(list, zip(*nodes, strict=True)))

    def with_counts(self, leaf_counts: Mapping[int, int]) -> "Tree":
        """Return a copy with the training row count of every node and the mean value of every internal node."""
        value = list(self.value)
        n_rows = [leaf_counts.get(node, 0) for node in range(len(self.value))]
        for node in reversed(range(len(value))):
            if self.feature[node] != LEAF:
                children = self.left[node], self.right[node]
                n_rows[node] = sum(n_rows[child] for child in children)
                value[node] = (
                    sum(n_rows[child] * value[child] for child in children)
                    / n_rows[node]
                )
        return self._replace(value=value, n_rows=n_rows)

    def pruned(self, max_leaves: int) -> "Tree":
        """Return a copy pruned to at most ``max_leaves`` leaves, keeping the splits best-first growth would make.

        Node indices are preserved. Descendants of a new leaf become unreachable and inherit its value.
        """

        def push_candidate(node: int) -> None:
            if self.feature[node] != LEAF:
                left, right = self.left[node], self.right[node]
                gain_weight = self.n_rows[left] * self.n_rows[right] / self.n_rows[node]
                heapq.heappush(
                    candidates,
                    (-gain_weight * (self.value[left] - self.value[right]) ** 2, node),
                )

        candidates, retained_splits = [], set()
        push_candidate(0)
        while candidates and len(retained_splits) + 1 < max_leaves:
            _, node = heapq.heappop(candidates)
            retained_splits.add(node)
            push_candidate(self.left[node])
            push_candidate(self.right[node])

        tree = Tree(*map(list, self))
        for node in sorted(set(range(len(self.value))) - retained_splits):
            tree.value[self.left[node]] = tree.value[self.right[node]] = tree.value[
                node
            ]
            tree.feature[node], tree.left[node], tree.right[node] = LEAF, node, node
        return tree

    def leaves(self) -> list[int]:
        """Return the leaf node indices from left to right, matching Spark ML's leaf order."""
        return [node for node, feature in enumerate(self.feature) if feature == LEAF]
