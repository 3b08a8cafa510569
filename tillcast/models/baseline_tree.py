"""The baseline regression tree: a small Spark ML model that is evaluated and inspected, but not persisted."""

import re
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.cluster_fit import fit_estimator, get_partition_count
from tillcast.models.learners import DecisionTree
from tillcast.models.trees import build_feature_array


class BaselineTree:
    """A tree fitted across the cluster to the label ``y``, with null features treated as 0.

    With an empty training set, no tree is fitted: predictions are null and all feature importances are 0.
    Pass ``n_rows`` if the training row count is already known.
    """

    def __init__(
        self,
        train: DataFrame,
        features: Sequence[str],
        learner: DecisionTree,
        n_rows: int | None = None,
    ):
        self.features = list(features)
        n_rows = train.count() if n_rows is None else n_rows
        # Partition and sort by row hash so that the same rows always produce the same tree.
        examples_df = train.select(
            build_feature_array(features), F.col("y").alias("label")
        )
        row_hash = F.xxhash64("x", "label")
        n_partitions = get_partition_count(
            n_rows, train.sparkSession.sparkContext.defaultParallelism
        )
        partitioned_df = examples_df.repartition(
            n_partitions, row_hash
        ).sortWithinPartitions(row_hash)
        self._model = fit_estimator(partitioned_df, learner) if n_rows else None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the tree's prediction as ``y_pred``."""
        if self._model is None:
            return df.withColumn("y_pred", F.lit(None).cast("double"))
        scored_df = self._model.transform(
            df.withColumn(
                "features", array_to_vector(build_feature_array(self.features))
            )
        )
        return scored_df.select(*df.columns, F.col("prediction").alias("y_pred"))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total squared error reduction, in descending order."""
        scores = (
            self._model.featureImportances.toArray().tolist()
            if self._model
            else [0.0] * len(self.features)
        )
        return dict(
            sorted(zip(self.features, scores), key=lambda item: (-item[1], item[0]))
        )

    def rules(self) -> str:
        """Format the tree as indented text with feature names."""
        if self._model is None:
            return "No tree: there were no train rows.\n"
        _, nodes = self._model.toDebugString.split("\n", 1)
        return re.sub(
            r"feature (\d+)", lambda match: self.features[int(match[1])], nodes
        )
