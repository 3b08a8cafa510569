"""DataFrame helpers shared by the operators: checkpointing, lookup joins, temporary columns and text UDFs."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillcast.operators.combining import join_lookup
from tillcast.sources.scratch import materialize_with_counts, new_scratch_folder

# Bytes of text processed at a time. Bounds task memory and keeps the working set in the CPU cache.
SLICE_BYTES = 1 << 20

_ROWS_PER_TASK = 8_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash, so that it works for null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def coalesce_small_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce the partitions of a DataFrame of about ``n_rows`` rows, but not below the default parallelism.

    Shuffle partitions are sized for the documents, which far outnumber edges and candidates.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, min(n_rows // _ROWS_PER_TASK, 2**31 - 1)))


def stage(df: DataFrame, *aggregates: Column) -> tuple[DataFrame, *tuple[int, ...]]:
    """Checkpoint a DataFrame to shared storage and return it with its row count and the ``aggregates`` values.

    Upstream shuffle files can never be reused after the checkpoint, so they are cleaned up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        staged, n_rows, *aggregate_values = materialize_with_counts(
            df, F.count("*"), *aggregates
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return coalesce_small_partitions(staged, n_rows), n_rows, *aggregate_values


def join_staged(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Stage and count a lookup table, then use a broadcast join if it is small or a skew-aware join otherwise."""
    staged, n_rows = stage(lookup)
    return join_lookup(facts, staged, keys, how, n_rows)


def sample_by_hash(df: DataFrame, n_rows: int, key: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows out of about ``n_rows``, taking the smallest ``key`` hashes in order.

    Prefiltering on a hash range avoids sending every partition's top rows to a single node.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(2**62))
    fraction = min(1.0, (1.1 * limit + 100) / max(n_rows, 1))
    return (
        df.where(key_hash < int(fraction * 2**62))
        .distinct()
        .orderBy(key_hash, *df.columns)
        .limit(limit)
    )


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    Unlike a checkpoint, this resets the planner's size estimate, which every join in a loop would square.
    """
    path = new_scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def add_temp_column(docs: DataFrame, expr: Column) -> tuple[DataFrame, str]:
    """Add an expensive expression as a temporary column. ``explode`` keeps filters from re-evaluating it."""
    temp_col = unique_column_name(docs, "held")
    return docs.withColumn(temp_col, F.explode(F.array(expr))), temp_col


def join_lookup_value(
    docs: DataFrame, key: Column, lookup: DataFrame, n_rows: int
) -> tuple[DataFrame, str]:
    """Left-join a staged lookup table of ``n_rows`` rows on ``key``, adding its ``value`` as a temporary column."""
    key_col = unique_column_name(docs, "key")
    value_col = unique_column_name(docs, "value")
    renamed = lookup.select(
        F.col("key").alias(key_col), F.col("value").alias(value_col)
    )
    return (
        join_lookup(
            docs.withColumn(key_col, key), renamed, [key_col], "left", n_rows
        ).drop(key_col),
        value_col,
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices of text, unless the session already configures a batch size.

    By default a batch can reach 64 MB, and each task holds several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts. A slice may exceed ``max_bytes`` by less than its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    split_points = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply a vectorized function to the ``text`` column as an Arrow UDF, one slice of rows at a time."""
    use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice]).cast(arrow_type)
                for row_slice in iter_text_slices(texts)
            ]
        )

    return F.arrow_udf(process_batch, spark_type)(text_or_empty())
