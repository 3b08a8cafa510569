"""Candidate generation and verification for computing the exact components of a similarity graph.

Each index entry assigns a non-negative set ``id`` to the bucket ``key``, and similar sets share a bucket.

Large near-duplicate clusters create hot buckets with too many pairs to verify, but pairs that are already
connected can be skipped. Hot buckets are therefore compared against a few pivots first, which merges most of a
cluster into one ``class`` of connected sets. Only cross-class pairs remain to check, and connectivity is preserved.
"""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.components import connected_components
from tillcast.llm.frames import coalesce_small_partitions, join_staged, stage
from tillcast.operators.combining import join_lookup

# Buckets with more entries than this are hot and are compared against pivots first.
CROWDED = 32
# Buckets with more entries than this are split across tasks.
BLOCK_ENTRIES = 512
_PIVOT_DRAWS = 4
_NO_CLASS = -1


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to an exact fraction so that pairs exactly at the threshold match."""
    if not 0 < threshold < 1:
        raise SettingsError("The similarity threshold must lie between 0 and 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter distinct ``(id, other)`` pairs to those whose ``shingles`` in ``sets`` meet the Jaccard threshold."""
    (pairs, n_pairs), sets = stage(pairs), sets.select("id", "shingles")
    other_ids = coalesce_small_partitions(pairs.select("other").distinct(), n_pairs)
    other_sets = join_lookup(
        sets.toDF("other", "others"), other_ids, ["other"], "left_semi", n_pairs
    )
    joined = join_lookup(sets, pairs, ["id"], "inner", n_pairs).join(
        other_sets.hint("merge"), "other"
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    return joined.where(
        meets_jaccard_threshold(
            overlap, F.size("shingles"), F.size("others"), threshold
        )
    ).select("id", "other")


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets of the given sizes that share ``overlap`` elements meet the Jaccard threshold."""
    total_size = size.cast("long") + other_size
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def get_unresolved_buckets(
    entries: DataFrame, pivot_score: Column | None = None
) -> DataFrame:
    """Return the entries of buckets that contain more than one ``class``.

    Adds the bucket's ``length``, its largest class as ``leader``, that class's entry count as ``led``,
    and the id in that class with the highest ``pivot_score`` as ``pivot``.
    """
    score = F.lit(0) if pivot_score is None else pivot_score
    class_stats = entries.groupBy("key", "class").agg(
        F.count("*").alias("led"),
        F.max(F.struct(score.alias("merit"), "id")).alias("best"),
    )
    largest_class = F.max(F.struct("led", "best", "class")).alias("top")
    unresolved = (
        class_stats.groupBy("key")
        .agg(F.sum("led").alias("length"), largest_class)
        .where("top.led < length")
    )
    bucket_stats = unresolved.selectExpr(
        "key", "length", "top.class AS leader", "top.led", "top.best.id AS pivot"
    )
    return join_staged(entries, bucket_stats, ["key"], "inner")


def link_hot_buckets(
    entries: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    initial_pivot_score: Column,
) -> tuple[DataFrame, DataFrame]:
    """Link hot bucket members to pivots, repeating while each pass at least halves the pending pairs.

    ``entries`` must be staged and have an upper bound on each bucket's ``length``. Pivots are chosen by highest
    ``initial_pivot_score`` in the first pass and by hash afterwards. Returns the remaining entries, in the format
    of ``get_unresolved_buckets`` without ``pivot`` and with no leader for small buckets, and the edges found.
    """
    is_hot, edges = F.col("length") > CROWDED, entries.selectExpr(
        "id", "id AS other"
    ).limit(0)
    is_pending, prev_n_pending, n_edges = (
        is_hot & (F.col("class") != F.col("leader")),
        math.inf,
        0,
    )

    def assign_classes(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, edges, ["id"], "left", n_edges)
        return joined.select(*entries.columns, F.coalesce("other", "id").alias("class"))

    hot_entries = entries.where(is_hot)
    for iteration in count():
        pivot_score = (
            F.expr(f"xxhash64(id, pmod(key, {_PIVOT_DRAWS}), {iteration})")
            if iteration
            else initial_pivot_score
        )
        unresolved = get_unresolved_buckets(
            assign_classes(hot_entries).drop("length"), pivot_score
        )
        hot_entries, _, n_pending = stage(
            unresolved, F.sum(F.when(is_pending, F.col("length").cast("double")))
        )
        if not 0 < 2 * n_pending <= prev_n_pending:
            break
        pivot_pairs = (
            hot_entries.where(is_pending).selectExpr("id", "pivot AS other").distinct()
        )
        edges = connected_components(
            edges.union(filter_similar_pairs(pivot_pairs, sets, threshold))
        ).toDF("id", "other")
        prev_n_pending, n_edges = n_pending, edges.count()
    small_buckets = assign_classes(entries.where(~is_hot)).withColumns(
        {"leader": F.lit(_NO_CLASS), "led": F.lit(0)}
    )
    return small_buckets.unionByName(hot_entries.drop("pivot")), edges


def generate_candidate_pairs(
    probes: DataFrame, indexed: DataFrame, condition: Column
) -> DataFrame:
    """Return one ``(id, other)`` row, larger id first, per bucket shared by two sets of different classes.

    Both inputs must be subsets of the same ``get_unresolved_buckets`` result. A bucket's leader class does not
    probe, so pairs within it are never generated. For two non-leader entries, the smaller id probes. Large
    buckets are salted into blocks, with the probes replicated to every block. Matches are filtered by
    ``condition``, which refers to the two sides by the aliases ``probe`` and ``listed``.
    """
    n_blocks = F.ceil(F.col("length") / BLOCK_ENTRIES)
    probes = probes.where("class <> leader").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    indexed = indexed.withColumn("block", F.pmod(F.xxhash64("id"), n_blocks))
    join_condition = F.expr(
        "probe.key = listed.key AND probe.block = listed.block AND probe.class <> listed.class"
        " AND (listed.class = listed.leader OR probe.id < listed.id)"
    )
    pairs = probes.alias("probe").join(
        indexed.alias("listed").hint("merge"), join_condition & condition
    )
    return pairs.selectExpr(
        "greatest(probe.id, listed.id) AS id", "least(probe.id, listed.id) AS other"
    )
