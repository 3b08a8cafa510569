"""Tests for shard assignment against a dynamic programming reference over all contiguous partitions."""

from collections import Counter
from functools import cache
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    collect_texts,
)
from tillcast.llm import sharding
from tillcast.llm.sharding import assign_shards, record_size, write_shards

VARIED_LENGTH_ROWS = [
    (number, generate_text(number % 90, 5 + number % 90 * 7 % 61))
    for number in range(120)
]
SKEWED_ROWS = [
    *VARIED_LENGTH_ROWS,
    *[(None, "copy " * 40)] * 90,
    (900, None),
    (901, ""),
]


def reference_min_capacity(sizes, n_shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return min_capacity(0, n_shards)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("rows", "n_shards"),
    [
        (VARIED_LENGTH_ROWS, 7),
        (SKEWED_ROWS, 8),
        (EDGE_CASE_ROWS, 24),
        (EDGE_CASE_ROWS, 1),
    ],
)
def test_assign_shards_minimizes_max_shard_size(spark, monkeypatch, rows, n_shards):
    monkeypatch.setattr(sharding, "_PAGE_GROUPS", 3)
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df, n_shards, record_size(), F.col("text"))
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    actual_rows = sorted(
        sharded_df.select(
            "shard", "slot", F.xxhash64("text"), record_size(), "doc_id", "text"
        ).collect()
    )
    assert in_order(row[4:] for row in actual_rows) == in_order(rows)

    shard_sizes = Counter()
    for shard, shard_rows in groupby(actual_rows, key=lambda row: row.shard):
        shard_rows = list(shard_rows)
        assert 0 <= shard < n_shards and [row.slot for row in shard_rows] == list(
            range(len(shard_rows))
        )
        shard_sizes[shard] = sum(row[3] for row in shard_rows)
    hash_groups = [
        list(group) for _, group in groupby(actual_rows, key=lambda row: row[2])
    ]
    assert len(hash_groups) == len({text for _, text in rows}) and all(
        group[0].shard == group[-1].shard for group in hash_groups
    )
    assert max(shard_sizes.values()) == reference_min_capacity(
        [sum(row[3] for row in group) for group in hash_groups], n_shards
    )
    if rows is VARIED_LENGTH_ROWS:
        max_group_size = max(sum(row[3] for row in group) for group in hash_groups)
        assert (
            len(shard_sizes) == n_shards
            and max(shard_sizes.values()) - min(shard_sizes.values()) <= max_group_size
        )
    if rows is SKEWED_ROWS:
        *other_sizes, hot_shard_size = sorted(shard_sizes.values())
        assert hot_shard_size == 90 * 208 and max(other_sizes) < 1.3 * sum(
            other_sizes
        ) / (n_shards - 1)


def test_write_shards_writes_each_document_once(spark, tmp_path):
    docs_df = documents(spark, VARIED_LENGTH_ROWS)
    plan = write_shards(docs_df, str(tmp_path / "shards"), 5)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_texts(written_df.drop("shard"), docs_df.columns) == in_order(
        VARIED_LENGTH_ROWS
    )
    shard_sizes = dict(written_df.groupBy("shard").agg(F.sum(record_size())).collect())
    assert (
        sorted(shard_sizes) == list(range(5))
        and max(shard_sizes.values()) == plan.capacity
    )


def test_empty_input_produces_no_shards(spark):
    assert (
        assign_shards(documents(spark, []), 3, record_size(), F.col("text")).collect()
        == []
    )
