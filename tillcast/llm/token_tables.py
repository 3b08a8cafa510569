"""Count the tokens in a corpus and sum per-token values for each document.

Token frequencies are highly skewed, so counts are pre-aggregated in each task before the shuffle. For the
sums, a bounded number of the most frequent tokens is broadcast, and only the long tail is joined.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import (
    SLICE_BYTES,
    apply_text_udf,
    iter_text_slices,
    stage,
    use_small_batches,
    text_or_empty,
)
from tillcast.llm.words import RaggedArray, to_list_array, to_struct_array

Tokenizer = Callable[[pa.Array], RaggedArray]

# A task merges its buffered counts above this limit, and flushes them if the buffer is still over half full.
_COUNTS_PER_TASK = 1_000_000


class TokenTable(NamedTuple):
    """A lookup table with one row per ``token`` from ``tokenize``: its corpus count ``n_all`` and double ``values``."""

    tokenize: Tokenizer
    rows: DataFrame
    values: Sequence[str]


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    by_token = pa.concat_tables(counts).group_by("token", use_threads=False)
    totals = by_token.aggregate([("n_train", "sum"), ("n_all", "sum")])
    return totals.rename_columns({"n_train_sum": "n_train", "n_all_sum": "n_all"})


def _count_partition_tokens(
    tokenize: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = []
    for batch in batches:
        for is_training in (True, False):
            texts = batch["text"].filter(
                batch["is_training"].to_numpy(zero_copy_only=False) == is_training
            )
            for row_slice in iter_text_slices(texts, 2 * SLICE_BYTES):
                tokens, n_all = np.unique(
                    tokenize(texts[row_slice]).values, return_counts=True
                )
                counts.append(
                    pa.table(
                        {
                            "token": tokens,
                            "n_train": n_all * is_training,
                            "n_all": n_all,
                        }
                    )
                )
                if sum(map(len, counts)) > _COUNTS_PER_TASK:
                    counts = [_merge_counts(counts)]
                    if 2 * len(counts[0]) > _COUNTS_PER_TASK:
                        yield from counts.pop().to_batches()
    if counts:
        yield from _merge_counts(counts).to_batches()


def count_tokens(
    docs_df: DataFrame, tokenize: Tokenizer, is_training: Column
) -> DataFrame:
    """Count each distinct ``token`` in the training documents (``n_train``) and in all documents (``n_all``)."""
    use_small_batches(docs_df.sparkSession)
    texts_df = docs_df.select(
        text_or_empty().alias("text"), is_training.alias("is_training")
    )
    counts_df = texts_df.mapInArrow(
        partial(_count_partition_tokens, tokenize),
        "token long, n_train long, n_all long",
    )
    return counts_df.groupBy("token").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def _frequent_token_filter(tokens_df: DataFrame, limit: int) -> Column:
    """Build a filter on ``n_all`` that matches at most ``limit`` rows, using a histogram of the counts."""
    bucket_col = F.floor(4 * F.log2("n_all"))
    cumulative_count = 0
    for bucket, n_tokens in sorted(
        tokens_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_count += n_tokens
        if cumulative_count > limit:
            return bucket_col > bucket
    return F.lit(True)


def _sum_frequent_tokens(
    tokenize: Tokenizer, frequent: Broadcast, texts: pa.Array
) -> pa.Array:
    token_index, columns = frequent.value
    tokens = tokenize(texts)
    indices = token_index.get_indexer(tokens.values)
    sums = {
        name: RaggedArray(values[indices], tokens.bounds).sums()
        for name, values in columns.items()
    }
    return to_struct_array(
        n_tokens=tokens.sizes, rare=to_list_array(*tokens.where(indices < 0)), **sums
    )


def _frequent_token_sums_column(table: TokenTable, frequent: DataFrame) -> Column:
    lookup = frequent.select("token", *table.values).toArrow()
    # Missing tokens get index -1, which selects the appended 0.
    columns = {name: np.append(lookup[name].to_numpy(), 0.0) for name in table.values}
    broadcast_lookup = frequent.sparkSession.sparkContext.broadcast(
        (pd.Index(lookup["token"].to_numpy()), columns)
    )
    schema = ", ".join(
        [
            "n_tokens long",
            "rare array<long>",
            *(f"{name} double" for name in table.values),
        ]
    )
    return apply_text_udf(
        partial(_sum_frequent_tokens, table.tokenize, broadcast_lookup), schema
    )


def sum_token_values(
    docs_df: DataFrame,
    keep_cols: Sequence[Column],
    max_broadcast: int,
    **tables: TokenTable,
) -> DataFrame:
    """Return one row per document with ``keep_cols``, the sum of each value, and a token count named after each table.

    ``max_broadcast`` limits the number of tokens broadcast per table; it has no effect on the sums.
    """
    partial_sums, rare_dfs = [], {}
    for name, table in tables.items():
        tokens_df, _ = stage(table.rows)
        is_frequent = _frequent_token_filter(tokens_df, max_broadcast)
        partial_sums.append(
            _frequent_token_sums_column(table, tokens_df.where(is_frequent)).alias(name)
        )
        rare_dfs[name] = tokens_df.where(~is_frequent)

    row_id = F.monotonically_increasing_id().alias("row")
    partial_sums_df, _ = stage(
        docs_df.select(row_id, F.struct(*keep_cols).alias("kept"), *partial_sums)
    )
    result_df, columns = partial_sums_df, []
    for name, table in tables.items():
        occurrences_df = partial_sums_df.select(
            "row", F.explode(f"{name}.rare").alias("token")
        )
        rare_values_df = occurrences_df.join(rare_dfs[name].hint("merge"), "token")
        rare_sums_df = rare_values_df.groupBy("row").agg(
            *(F.sum(value).alias(value) for value in table.values)
        )
        result_df = result_df.join(rare_sums_df.hint("merge"), "row", "left")
        columns.append(F.col(f"{name}.n_tokens").alias(name))
        columns += [
            (F.col(f"{name}.{value}") + F.coalesce(value, F.lit(0))).alias(value)
            for value in table.values
        ]
    return result_df.select("kept.*", *columns)
