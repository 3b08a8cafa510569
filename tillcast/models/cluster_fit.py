"""Distributed training of a single model with Spark ML. Each task processes only a slice of the training data."""

import math
import uuid
from collections.abc import Iterable

from pyspark.ml import Model
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.concurrency import MAX_CONCURRENT_JOBS
from tillcast.models.learners import (
    AdaBoost,
    DecisionTree,
    GradientBoosting,
    Learner,
    RandomForest,
)
from tillcast.models.rounds import Round, adaboost_rounds, gradient_rounds
from tillcast.models.trees import LEAF, TREE_SCHEMA, Tree, with_feature_vector
from tillcast.sources.literals import create_local_df
from tillcast.sources.scratch import new_scratch_folder

# Each tree level runs as one job, so small datasets get few partitions and large ones as many as they need.
_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 500_000
# A single task may read already sorted partitions sequentially, up to this many rows.
_MAX_TASK_ROWS = 5_000_000

# Cached row budget shared by all concurrent fits, and the approximate size of a row.
_CACHED_ROWS_PER_CORE = 2_500_000
_ROW_BYTES = 400
# For each tree, a forest also caches a row's bootstrap count and three generations of its node id.
_FOREST_ROW_BYTES_PER_TREE = 16

# Histogram memory limit per task. Several forests are fitted concurrently.
_FOREST_HISTOGRAM_MB = 64

# The subset of Spark ML's saved tree schema that is read back.
_SAVED_NODE_SCHEMA = """
    id int, prediction double, rawCount bigint, leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
"""


def get_partition_count(n_rows: int, cores: int) -> int:
    """Return the partition count for a training set with this many dedicated cores."""
    return max(
        1,
        min(cores, math.ceil(n_rows / _MIN_PARTITION_ROWS)),
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
    )


def get_task_count(n_rows: int, cores: float) -> int:
    """Return the fewest tasks that split a dataset and keep its cores busy. Each shuffles a histogram per tree node."""
    return max(2, math.ceil(cores), math.ceil(n_rows / _MAX_TASK_ROWS))


def max_concurrent_fits(
    spark: SparkSession, n_rows: int, learner: Learner | None = None
) -> int:
    """Return how many fits of this size can run concurrently without evicting each other's cached data."""
    cache_bytes = (
        spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE * _ROW_BYTES
    )
    row_overhead = (
        learner.n_trees * _FOREST_ROW_BYTES_PER_TREE
        if isinstance(learner, RandomForest)
        else 0
    )
    return max(
        1,
        min(
            MAX_CONCURRENT_JOBS,
            cache_bytes // max(1, n_rows * (_ROW_BYTES + row_overhead)),
        ),
    )


def build_estimator(
    learner: DecisionTree | RandomForest | GradientBoosting,
) -> DecisionTreeRegressor | RandomForestRegressor | GBTRegressor:
    """Build the Spark ML estimator for a learner. Spark ML has no ``min_samples_split`` or ``max_leaves``."""
    common_params = {
        "maxDepth": learner.max_depth,
        "maxBins": learner.max_bins,
        "seed": learner.seed,
    }
    match learner:
        case DecisionTree():
            return DecisionTreeRegressor(
                minInstancesPerNode=learner.min_samples_leaf, **common_params
            )
        case RandomForest():
            return RandomForestRegressor(
                numTrees=learner.n_trees,
                minInstancesPerNode=learner.min_samples_leaf,
                featureSubsetStrategy=str(float(learner.feature_share)),
                cacheNodeIds=True,
                maxMemoryInMB=_FOREST_HISTOGRAM_MB,
                **common_params,
            )
        case GradientBoosting():
            # Spark ML fits each tree to twice the residuals, so halve the step size to match the learning rate.
            step_size = learner.learning_rate / 2
            return GBTRegressor(
                maxIter=learner.n_rounds,
                stepSize=step_size,
                subsamplingRate=learner.row_share,
                **common_params,
            )


def fit_estimator(
    train_df: DataFrame, learner: DecisionTree | RandomForest | GradientBoosting
) -> Model:
    """Fit a Spark ML model on ``x`` and ``label``. The input is cached because Spark ML scans it three times."""
    # Identical plans share a cache entry, which the first fit to finish would unpersist. A unique id prevents this.
    vectors_df = (
        with_feature_vector(train_df)
        .withColumn("fit_id", F.lit(uuid.uuid4().hex))
        .persist()
    )
    try:
        return build_estimator(learner).fit(vectors_df)
    finally:
        vectors_df.unpersist()


def fit_on_cluster(train_df: DataFrame, learner: Learner) -> DataFrame:
    """Fit a model on ``x`` and ``label``, and return each tree's index, weight and node arrays.

    The method depends only on the learner: settings that no Spark ML ensemble supports are fitted round by round.
    """
    spark = train_df.sparkSession
    if isinstance(learner, AdaBoost):
        return trees_to_df(spark, adaboost_rounds(train_df, learner))
    if isinstance(learner, GradientBoosting) and (
        learner.feature_share < 1 or learner.max_leaves
    ):
        return trees_to_df(spark, gradient_rounds(train_df, learner))

    model = fit_estimator(train_df, learner)
    model_dir = new_scratch_folder(spark)
    model.save(model_dir)
    if isinstance(learner, DecisionTree):
        nodes_df = (
            spark.read.schema(_SAVED_NODE_SCHEMA)
            .parquet(f"{model_dir}/data")
            .withColumn("tree", F.lit(0))
        )
        return _group_nodes_by_tree(nodes_df, learner.min_samples_split).withColumn(
            "weight", F.lit(1.0)
        )
    saved_df = spark.read.schema(
        f"treeID int, nodeData struct<{_SAVED_NODE_SCHEMA}>"
    ).parquet(f"{model_dir}/data")
    nodes_df = saved_df.select(F.col("treeID").alias("tree"), "nodeData.*")
    if isinstance(learner, RandomForest):
        # A tiny training set can yield an empty bootstrap sample. Drop such trees, which would predict 0.
        trees_df = _group_nodes_by_tree(nodes_df, learner.min_samples_split).where(
            "n_rows[0] > 0"
        )
        return trees_df.withColumn("weight", 1 / trees_df.agg(F.count("*")).scalar())
    return _group_nodes_by_tree(nodes_df).withColumn(
        "weight", F.when(F.col("tree") > 0, model.getStepSize()).otherwise(1.0)
    )


def trees_to_df(spark: SparkSession, rounds: Iterable[Round]) -> DataFrame:
    """Build a DataFrame with the index, weight and node arrays of each round's tree."""
    tree_schema = StructType.fromDDL(TREE_SCHEMA)
    schema = StructType(
        [tree_schema[name] for name in ("tree", "weight", *Tree._fields)]
    )
    return create_local_df(
        spark,
        [(i, round_.weight, *round_.tree) for i, round_ in enumerate(rounds)],
        schema,
    )


def _group_nodes_by_tree(nodes_df: DataFrame, min_samples_split: int = 0) -> DataFrame:
    """Aggregate saved nodes into per-tree arrays, turning undersized nodes into leaves. Depth bounds the array size."""
    is_leaf = (F.col("leftChild") < 0) | (F.col("rawCount") < min_samples_split)
    node = F.struct(
        "id",
        F.when(is_leaf, LEAF).otherwise(F.col("split.featureIndex")).alias("feature"),
        F.zeroifnull(F.get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        F.when(is_leaf, F.col("id")).otherwise(F.col("leftChild")).alias("left"),
        F.when(is_leaf, F.col("id")).otherwise(F.col("rightChild")).alias("right"),
        F.col("prediction").alias("value"),
        F.col("rawCount").alias("n_rows"),
    )
    trees_df = nodes_df.groupBy("tree").agg(
        F.sort_array(F.collect_list(node)).alias("nodes")
    )
    return trees_df.select(
        "tree", *(F.col("nodes")[name].alias(name) for name in Tree._fields)
    )
