"""Join and union helpers shared across operators."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.limits import MAX_BROADCAST_ROWS, MAX_GROUPED_ROWS_PER_TASK
from tillcast.sources.scratch import materialize_with_counts

# Rows are counted per hash bucket, so the collected counts stay small regardless of key cardinality.
_KEY_HASH_BUCKETS = 1024


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_rows: int | None = None,
) -> DataFrame:
    """Join a lookup table with one row per key to a fact table whose join keys may be skewed.

    The lookup is materialized and counted, unless the caller has done so and passes ``n_rows``. It is
    broadcast only if it is small. Otherwise both sides feed a sort-merge join directly from a shuffle, the
    only plan shape in which adaptive query execution splits a hot key. If ``keys`` is empty, the lookup's
    single row is attached as a scalar subquery.
    """
    if not keys:
        row = lookup.select(F.struct("*")).scalar()
        return facts.withColumn("_row", row).select(*facts.columns, "_row.*")
    if n_rows is None:
        lookup, n_rows = materialize_with_counts(lookup, F.count("*"))
    can_broadcast = n_rows <= MAX_BROADCAST_ROWS.of(facts.sparkSession)
    return facts.join(
        lookup.hint("broadcast" if can_broadcast else "merge"), list(keys), how
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large DataFrame by ``keys`` before a high-cardinality grouping that includes them.

    Such a grouping holds all rows of a task in memory, and Spark sizes its tasks by compressed bytes. This
    scales the number of partitions with the row count instead, so ``df`` should be cheap to count.
    """
    spark, n_rows = df.sparkSession, df.count()
    limit = MAX_GROUPED_ROWS_PER_TASK.of(spark)
    if n_rows <= limit:
        return df
    # With fewer partitions than the shuffle default, a downstream join would shuffle these rows again.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        (
            max(shuffle_partitions, math.ceil(n_rows / limit))
            if limit
            else shuffle_partitions
        ),
        *keys
    )


def analyze_key_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, Column]:
    """Return the partition count needed to repartition by ``keys``, and a predicate for rows with a hot key.

    Only the key columns are read. Keys that share a hash bucket with a hot key are also flagged as hot.
    """
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_HASH_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    limit = MAX_GROUPED_ROWS_PER_TASK.of(spark)
    is_hot = bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > max(limit, 2 * n_rows / _KEY_HASH_BUCKETS)
        ]
    )
    if n_rows <= limit:
        return 1, is_hot
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = (
        max(shuffle_partitions, math.ceil(n_rows / limit))
        if limit
        else shuffle_partitions
    )
    return n_partitions, is_hot


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_labelled_rows(
    label_column: str, rows_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Explode each row into one row per mapping entry, with the entry's key in ``label_column``."""
    structs = [
        F.struct(
            F.lit(label).alias(label_column),
            *(value.alias(column) for column, value in values.items())
        )
        for label, values in rows_by_label.items()
    ]
    return F.inline(F.array(*structs))


def explode_segments(**segments: Column) -> Column:
    """Explode each row into one (``dimension``, ``segment``) row per keyword argument."""
    return explode_labelled_rows(
        "dimension", {name: {"segment": segment} for name, segment in segments.items()}
    )
