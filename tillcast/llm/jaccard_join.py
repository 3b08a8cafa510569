"""Exact Jaccard self-join on word shingles, used to cluster near-duplicate documents.

1. Deduplicate identical sets and filter out sets with too many shingles that appear in no other set.
2. Apply prefix filtering. With shingles ordered by ascending frequency, two similar sets share at least
   ``subset_size`` shingles in their prefixes. This reduces the Jaccard join to an overlap join.
3. Run a size-aware overlap join (Deng, Tao and Li, SIGMOD 2018). For small prefixes, enumerate all subsets of
   that size and join on them. For large prefixes, scan the posting lists of their shingles and count matches.
   The size boundary is chosen to minimize the estimated cost.
4. Verify candidate pairs against their full sets and compute connected components from the resulting edges.
"""

import math
from collections.abc import Iterable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.components import connected_components
from tillcast.llm.frames import (
    join_lookup_value,
    join_staged,
    apply_text_udf,
    row_key,
    unique_column_name,
    stage,
)
from tillcast.llm.linking import (
    generate_candidate_pairs,
    exact_threshold,
    meets_jaccard_threshold,
    get_unresolved_buckets,
    link_hot_buckets,
    filter_similar_pairs,
)
from tillcast.llm.words import (
    WordBatch,
    to_list_array,
    hash_sets,
    shingle_lists,
    build_shingle_sets,
    to_struct_array,
)
from tillcast.operators.combining import union_all

# Approximate cost of shuffling one subset, measured in posting list comparisons.
SUBSET_COST = 50

_DIGEST_COLUMNS = ["high", "low"]
# The prefilter's sampling rate, as a multiple of the maximum fraction of unshared shingles in a matching set.
_PREFILTER_MARGIN = 1.6


def _summarize_shingle_sets(
    width: int, screened_share: float, texts: pa.Array
) -> pa.Array:
    sets = build_shingle_sets(WordBatch(texts).hashes(), width)
    sampled, offsets = sets.where(sets.values >> 32 < int(screened_share * 2**32))
    return to_struct_array(
        size=sets.sizes,
        **hash_sets(sets),
        screened=to_list_array(sampled.view(np.int64), offsets)
    )


def _can_reach_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether a set of ``size`` shingles can reach the threshold when it shares at most ``overlap``."""
    return (
        overlap.cast("long") * threshold.denominator
        >= F.col("size") * threshold.numerator
    )


def _prefilter_sets(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one ``row`` per distinct set, dropping sets with too many unshared shingles to reach the threshold.

    Only one hash range is sampled, the same for all documents. This undercounts a set's unshared shingles,
    so there are no false negatives, and nearly all unrelated documents are still filtered out.
    """
    postings = summaries.select(F.col("high"), F.explode("screened").alias("shingle"))
    owners = postings.groupBy("shingle").agg(
        F.min("high").alias("high"), F.max("high").alias("last")
    )
    unshared_counts = (
        owners.where("high = last").groupBy("high").agg(F.count("*").alias("n_private"))
    )
    distinct_sets = (
        summaries.where("size > 0")
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(F.min("row").alias("row"))
    )
    with_counts = distinct_sets.join(
        unshared_counts.hint("merge"), "high", "left"
    ).fillna(0, ["n_private"])
    return with_counts.where(
        _can_reach_threshold(F.col("size") - F.col("n_private"), threshold)
    ).drop("n_private")


def _load_shingle_sets(docs: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    texts = join_staged(
        docs.select(row_key().alias("row"), "text"), candidates, ["row"], "inner"
    ).dropDuplicates(_DIGEST_COLUMNS)
    shingles = apply_text_udf(partial(shingle_lists, width=width), "array<long>").alias(
        "shingles"
    )
    return stage(
        texts.select(
            F.monotonically_increasing_id().alias("id"),
            *_DIGEST_COLUMNS,
            "size",
            shingles
        )
    )[0]


def _build_prefix_index(
    sets: DataFrame, threshold: Fraction, min_matches: int
) -> DataFrame:
    """Index each set by enough of its rarest ``shingles`` that similar sets share at least ``min_matches`` keys.

    ``merit`` is an upper bound on the overlap with another set if the entry is among their first matches.
    """
    postings = sets.select("id", "size", F.explode("shingles").alias("key"))
    shared_shingles = (
        postings.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    )
    remaining = F.expr("row_number() OVER (PARTITION BY id ORDER BY length DESC, key)")
    ranked = join_staged(postings, shared_shingles, ["key"], "inner").withColumn(
        "merit", remaining + min_matches - 1
    )
    return ranked.where(_can_reach_threshold(F.col("merit"), threshold))


def choose_size_boundary(
    costs: Iterable[tuple[int, int, float]], subset_size: int
) -> int:
    """Return the largest prefix size to treat as small, given rows of (prefix size, set count, scan cost)."""
    boundary, saving, best_saving = 0, 0, 0
    for size, n_sets, scan_cost in sorted(costs):
        saving += scan_cost - SUBSET_COST * n_sets * math.comb(size, subset_size)
        if saving > best_saving:
            boundary, best_saving = size, saving
    return boundary


def _build_subset_index(prefixes: DataFrame, subset_size: int) -> DataFrame:
    """Return an index entry per ``subset_size`` subset of each prefix, with the minimum ``merit`` of its shingles."""
    subsets = prefixes.withColumns(
        {"key": F.lit(0), "last": F.lit(-1), "merit": F.col("size")}
    )
    for _ in range(subset_size):
        next_index = F.explode(F.sequence(F.col("last") + 1, F.size("prefix") - 1))
        subsets = subsets.where(F.col("last") + 1 < F.size("prefix")).withColumn(
            "last", next_index
        )
        shingle = F.col("prefix")[F.col("last")]
        updates = {
            "key": F.xxhash64("key", shingle["key"]),
            "merit": F.least("merit", shingle["merit"]),
        }
        subsets = subsets.withColumns(updates)
    return subsets.select("key", "id", "size", "class", "merit")


def _overlap_join(
    entries: DataFrame, threshold: Fraction, subset_size: int, boundary: int | None
) -> DataFrame:
    """Return cross-class pairs that share ``subset_size`` prefix shingles and pass the positional filter."""
    n_comparisons = F.col("length") - F.when(
        F.col("class") == F.col("leader"), F.col("led")
    ).otherwise(1)
    prefix = F.sort_array(
        F.collect_list(F.struct("key", "merit", "length", "leader"))
    ).alias("prefix")
    prefixes, _ = stage(
        entries.groupBy("id", "size", "class").agg(
            prefix, F.sum(n_comparisons.cast("double")).alias("cost")
        )
    )
    if boundary is None:
        costs = prefixes.groupBy(F.size("prefix")).agg(F.count("*"), F.sum("cost"))
        boundary = choose_size_boundary(costs.collect(), subset_size)

    is_small = F.size("prefix") <= boundary
    posting_cols = ["id", "size", "class", F.inline("prefix")]
    small = prefixes.where(is_small).select(*posting_cols)
    large = prefixes.where(~is_small).select(*posting_cols)
    subsets = get_unresolved_buckets(
        _build_subset_index(prefixes.where(is_small), subset_size)
    )
    max_overlap = F.least("probe.merit", "listed.merit", "probe.size", "listed.size")
    can_match = meets_jaccard_threshold(
        max_overlap, F.col("probe.size"), F.col("listed.size"), threshold
    )
    # Each spec is (probe side, indexed side, shared shingles per match).
    join_specs = [
        (subsets, subsets, subset_size),
        (large, large.union(small), 1),
        (small, large, 1),
    ]
    matches = union_all(
        generate_candidate_pairs(*sides, can_match).withColumn(
            "shared", F.lit(n_shared)
        )
        for *sides, n_shared in join_specs
    )
    overlaps = matches.groupBy("id", "other").agg(F.sum("shared").alias("shared"))
    return overlaps.where(F.col("shared") >= subset_size).drop("shared")


def _assign_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    subset_size: int,
    boundary: int | None,
) -> DataFrame:
    """Return each document's ``row`` key, shingle set ``size`` and component ``group`` (null if it has no words)."""
    if width < 1 or subset_size < 1:
        raise SettingsError("The shingle width and the subset size must be at least 1.")
    ratio = exact_threshold(threshold)
    # Cap at the minimum overlap of two distinct sets that meet the threshold.
    subset_size = min(subset_size, math.ceil(ratio / (1 - ratio)))

    summarize = partial(
        _summarize_shingle_sets, width, min(1.0, _PREFILTER_MARGIN * (1 - threshold))
    )
    summary_col = apply_text_udf(
        summarize, "size long, high long, low long, screened array<long>"
    )
    summaries, _ = stage(
        docs.select(row_key().alias("row"), F.inline(F.array(summary_col)))
    )
    sets = _load_shingle_sets(docs, _prefilter_sets(summaries, ratio), width)

    entries, _ = stage(_build_prefix_index(sets, ratio, subset_size))
    entries, pivot_edges = link_hot_buckets(entries, sets, ratio, F.col("merit"))
    similar_pairs = filter_similar_pairs(
        _overlap_join(entries, ratio, subset_size, boundary), sets, ratio
    )
    components = connected_components(pivot_edges.union(similar_pairs))

    digests = sets.select("id", F.struct(*_DIGEST_COLUMNS).alias("digest"))
    with_roots = join_staged(
        components, digests.toDF("component", "root"), ["component"], "inner"
    )
    roots = digests.join(with_roots.hint("merge"), "id").select("digest", "root")
    rows = join_staged(
        summaries.select("row", "size", F.struct(*_DIGEST_COLUMNS).alias("digest")),
        roots,
        ["digest"],
        "left",
    )
    return stage(
        rows.select(
            "row",
            "size",
            F.when(F.col("size") > 0, F.coalesce("root", "digest")).alias("group"),
        )
    )[0]


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    subset_size: int = 2,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

    A document's set holds its distinct shingles of ``width`` words, with A-Z lowercased; a shorter text is one
    shingle. Documents are connected if their Jaccard similarity is at least ``threshold``, and ``component_id``
    is the smallest id in the connected component. ``boundary`` overrides the largest prefix size treated as
    small; neither it nor ``subset_size`` affects the result.

    Texts are not truncated. Null texts and texts without words match nothing. Duplicate rows each get an output
    row, as do different texts with the same id. Null ids are matched normally but never become the id of a
    component that has a non-null id. Other columns are ignored, and empty input gives an empty result.
    """
    assignments = _assign_components(docs, width, threshold, subset_size, boundary)
    non_empty = assignments.where("group IS NOT NULL")
    groups = non_empty.groupBy("group").agg(
        F.min("row.doc_id").alias("smallest"), F.count("*").alias("members")
    )
    with_groups = join_staged(non_empty, groups.where("members > 1"), ["group"], "left")
    return union_all([with_groups, assignments.where("group IS NULL")]).select(
        "row.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("smallest", "row.doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate to exactly one row per component of ``jaccard_components``, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Rows without words are
    always kept.
    """
    assignments = _assign_components(docs, width, threshold, 2, None).where(
        "group IS NOT NULL"
    )
    first_row = F.min(F.struct(F.col("row.doc_id").isNull(), "row"))["row"].alias(
        "first"
    )
    groups = (
        assignments.groupBy("group")
        .agg(first_row, F.count("*").alias("members"))
        .where("members > 1")
    )
    first_row_flags = join_staged(assignments, groups, ["group"], "inner").selectExpr(
        "row AS key", "row = first AS value"
    )
    # The lookup only needs the rows to drop and the first rows that have exact duplicates.
    duplicates = (
        first_row_flags.groupBy("key", "value").count().where("NOT value OR count > 1")
    )
    lookup, n_lookup_rows, n_duplicated_first = stage(duplicates, F.count_if("value"))

    flagged, is_first_col = join_lookup_value(docs, row_key(), lookup, n_lookup_rows)
    deduplicated = flagged.where(F.col(is_first_col).isNull())
    if n_duplicated_first:
        key_col = unique_column_name(flagged, "key")
        deduplicated = deduplicated.union(
            flagged.where(is_first_col)
            .withColumn(key_col, row_key())
            .dropDuplicates([key_col])
            .drop(key_col)
        )
    return deduplicated.drop(is_first_col)
