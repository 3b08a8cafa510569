"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import coalesce_small_partitions, stage, materialize_to_parquet
from tillcast.operators.combining import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``id`` and ``other``, label each ``id`` with the smallest id in its ``component``.

    The root (smallest id) of each component is omitted. In each iteration, a node's parent is its smallest
    neighbour. An edge to the parent is redirected to the grandparent, and any other edge to the parents of its
    endpoints (after Liu and Tarjan, 2019). The edge count never grows, and paths halve until only stars remain.
    """
    endpoints = [
        F.greatest("id", "other").alias("id"),
        F.least("id", "other").alias("other"),
    ]
    edges, n_edges = stage(edges.where("id <> other").select(*endpoints))
    while True:
        parents, n_parents = stage(
            coalesce_small_partitions(
                edges.groupBy("id").agg(F.min("other").alias("parent")), n_edges
            )
        )
        joined = join_lookup(edges, parents, ["id"], "inner", n_parents)
        joined = join_lookup(
            joined, parents.toDF("other", "above"), ["other"], "left", n_parents
        )
        is_parent_edge = F.col("other") == F.col("parent")
        redirected = joined.select(
            F.when(is_parent_edge, F.col("id")).otherwise(F.col("parent")).alias("id"),
            F.coalesce("above", "other").alias("other"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("has_moved"),
        )
        deduped = (
            redirected.where("id <> other")
            .groupBy(*endpoints)
            .agg(F.max("has_moved").alias("has_moved"))
        )
        edges = materialize_to_parquet(coalesce_small_partitions(deduped, n_edges))
        if edges.where("has_moved").isEmpty():
            return edges.select("id", F.col("other").alias("component"))
