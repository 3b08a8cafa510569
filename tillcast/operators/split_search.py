"""Exact regression-tree split search over all thresholds, without a full sort.

With labels centred on their node's mean, a split that sends n_left rows with label sum s to the left
reduces the mean squared error by ``gain = s**2 / (n_left * n_right)``.

The first pass aggregates labels into narrow buckets per feature, giving the exact gain at bucket boundaries
and an upper bound on the gain within each bucket. The final pass sorts distinct values only in "open" buckets,
whose bound could still beat the best gain so far, so the result matches an exhaustive search. If the open
buckets hold many values, an intermediate pass bounds their sub-buckets in the same way to prune them further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.statistics import feature_value, has_variation
from tillcast.limits import MAX_ORDERED_ROWS_PER_TASK
from tillcast.operators.combining import join_lookup
from tillcast.operators.ordering import (
    TIE_TOLERANCE,
    with_preceding,
    with_tolerant_rank,
)
from tillcast.operators.quantiles import compute_exact_quantiles
from tillcast.sources.scratch import materialize, materialize_with_counts

ROOT = 1

# Absorbs floating-point noise around a perfect split, whose error is too small for a relative tolerance.
_NOISE_FLOOR = 1e-14

# Log-scale buckets are about 3% wide, so fewer than 50,000 cover the full range of a double.
_BUCKETS_PER_E_FOLD = 32

# Sorting distinct values costs over 10x as much as aggregating them, so the sub-bucket pass is worthwhile
# once open buckets hold more than this fraction of the values.
_NARROWING_SHARE = 0.1

_FEATURE = ["node_id", "feature"]
_BUCKET = [*_FEATURE, "bucket"]
_NODE_FACTS = ["n_rows", "node_mse"]
_CARRIED = [*_NODE_FACTS, "to_beat", "n_before", "sum_before"]


def _split_gain(left_sum: Column, n_left: Column) -> Column:
    return F.try_divide(
        left_sum * left_sum, n_left.cast("double") * (F.col("n_rows") - n_left)
    )


def _midpoint(lower: Column, upper: Column) -> Column:
    """Return the midpoint of two values, kept strictly below ``upper`` even for adjacent doubles."""
    midpoint = (lower + upper) / 2
    return F.when(midpoint < upper, midpoint).otherwise(lower)


def _summarize_groups(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, label mean and variance, and min and max feature value per group."""
    return values.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.when(has_variation("y"), F.avg("y")).otherwise(F.min("y")).alias("mean"),
        F.when(has_variation("y"), F.var_pop("y")).otherwise(0.0).alias("variance"),
        F.min("x").alias("x"),
        F.max("x").alias("last_x"),
    )


def _summarize_buckets(values: DataFrame) -> DataFrame:
    """Compute bucket and node statistics, plus the row count and centred label sum of preceding buckets."""
    buckets = _summarize_groups(values, _BUCKET)
    n = F.col("n")
    mean = F.col("mean")
    centred_mean = F.col("mean") - F.col("mean_y")
    bucket_window = Window.partitionBy(*_FEATURE).orderBy("bucket")
    node_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    is_constant = F.min(mean).over(node_window) == F.max(mean).over(node_window)
    mean_y = F.when(is_constant, mean).otherwise(
        F.sum(n * mean).over(node_window) / F.sum(n).over(node_window)
    )
    return buckets.withColumns(
        {"n_rows": F.sum(n).over(node_window), "mean_y": mean_y}
    ).withColumns(
        {
            "node_mse": F.sum(
                n * (F.col("variance") + centred_mean * centred_mean)
            ).over(node_window)
            / F.col("n_rows"),
            "label_sum": n * centred_mean,
            "n_before": F.zeroifnull(F.sum(n).over(preceding_window)),
            "sum_before": F.zeroifnull(F.sum(n * centred_mean).over(preceding_window)),
            "x_before": F.max("last_x").over(preceding_window),
        }
    )


def _candidate_gain(min_leaf_rows: int) -> Column:
    """Return the gain of splitting just before a row's ``x``, or null if either side would have too few rows."""
    n_left = F.col("n_before")
    return F.when(
        n_left.between(min_leaf_rows, F.col("n_rows") - min_leaf_rows),
        _split_gain(F.col("sum_before"), n_left),
    )


def _gain_upper_bound(min_leaf_rows: int) -> Column:
    """Return an upper bound on the gain of any valid split within a bucket, or null if there is none.

    By the Cauchy-Schwarz inequality, the label sum of any subset of a bucket deviates from its proportional
    share by at most ``n * stddev / 2``. The gain's denominator is smallest at one end of the bucket.
    """
    start_sum = F.col("sum_before")
    end_sum = F.col("sum_before") + F.col("label_sum")
    max_abs_sum = (
        F.greatest(F.abs(start_sum), F.abs(end_sum))
        + F.col("n") * F.sqrt("variance") / 2
    )
    min_n_left = F.greatest(F.col("n_before") + 1, F.lit(min_leaf_rows))
    max_n_left = F.least(
        F.col("n_before") + F.col("n") - 1, F.col("n_rows") - min_leaf_rows
    )
    is_splittable = (min_n_left <= max_n_left) & (F.col("x") < F.col("last_x"))
    return F.when(
        is_splittable,
        F.greatest(
            _split_gain(max_abs_sum, min_n_left), _split_gain(max_abs_sum, max_n_left)
        ),
    )


def _summarize_sub_buckets(
    values: DataFrame, open_buckets: DataFrame, n_open_buckets: int
) -> DataFrame:
    """Compute bucket statistics for equal-width sub-buckets of each open bucket, numbered from 0 in ``part``.

    A sub-bucket has about ``sqrt(n_rows) / 2`` rows. This keeps the slack in its bound below the label sum
    of a random split, so in a large node most sub-buckets are pruned even for weak features.
    """
    bucket_ranges = open_buckets.select(
        *_BUCKET,
        F.col("x").alias("first_x"),
        (F.col("last_x") - F.col("x")).alias("width"),
        F.ceil(2 * F.col("n") / F.sqrt("n_rows")).alias("n_parts"),
    )
    sub_bucket_id = F.floor(
        (F.col("x") - F.col("first_x")) / F.col("width") * F.col("n_parts")
    )
    sub_buckets = _summarize_groups(
        join_lookup(values, bucket_ranges, _BUCKET, "inner", n_open_buckets).withColumn(
            "part", sub_bucket_id
        ),
        [*_BUCKET, "part"],
    )

    label_sum = F.col("n") * (F.col("mean") - F.col("mean_y"))
    preceding_window = (
        Window.partitionBy(*_BUCKET)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return join_lookup(
        sub_buckets,
        open_buckets.select(*_BUCKET, "mean_y", *_CARRIED),
        _BUCKET,
        "inner",
        n_open_buckets,
    ).withColumns(
        {
            "label_sum": label_sum,
            "n_before": F.col("n_before")
            + F.zeroifnull(F.sum("n").over(preceding_window)),
            "sum_before": F.col("sum_before")
            + F.zeroifnull(F.sum(label_sum).over(preceding_window)),
            "x_before": F.max("last_x").over(preceding_window),
        }
    )


def _narrow_buckets(open_sub_buckets: DataFrame) -> DataFrame:
    """Narrow each bucket to the range from its first open sub-bucket to its last.

    The number of sub-buckets grows with the row count, so one range per bucket keeps the lookup table small.
    """
    first_value_aggs = [
        F.min_by(name, "part").alias(name) for name in ("x", "mean_y", *_CARRIED)
    ]
    return open_sub_buckets.groupBy(*_BUCKET).agg(
        *first_value_aggs, F.max("last_x").alias("last_x")
    )


def _compute_prefix_sums(
    values: DataFrame,
    open_buckets: DataFrame,
    n_open_buckets: int,
    max_bucket_rows: int,
) -> DataFrame:
    """Compute the preceding row count, label sum and feature value for distinct values in the open buckets."""
    bucket_ranges = open_buckets.select(
        *_BUCKET, "mean_y", *_CARRIED, F.col("x").alias("first_x"), "last_x"
    )
    distinct_values = (
        join_lookup(values, bucket_ranges, _BUCKET, "inner", n_open_buckets)
        .where(F.col("x").between(F.col("first_x"), F.col("last_x")))
        .groupBy(*_BUCKET, *_CARRIED, "x")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("y") - F.col("mean_y")).alias("label_sum"),
        )
    )
    prefix_sums = with_preceding(
        distinct_values,
        _BUCKET,
        ["x"],
        sums={"n_inside": F.col("n"), "sum_inside": F.col("label_sum")},
        maxima={"x_before": F.col("x")},
        largest_group=max_bucket_rows,
    )
    return prefix_sums.where(F.col("n_inside") > 0).withColumns(
        {
            "n_before": F.col("n_before") + F.col("n_inside"),
            "sum_before": F.col("sum_before") + F.col("sum_inside"),
        }
    )


def find_best_splits(
    df: DataFrame,
    features: Sequence[str],
    *,
    per_feature: bool = True,
    min_leaf_rows: int = 1,
    quality: float = 1.0,
) -> DataFrame:
    """Find the best split for label ``y`` in each ``node_id``, either per feature or across all features.

    Ties are broken by feature name, then by lowest threshold. If there is no valid split, ``gain`` is 0
    and ``threshold``, ``n_left`` and ``weighted_mse`` are null. A ``quality`` below 1 prunes more buckets and
    guarantees only that fraction of the best gain; the returned split's statistics are exact either way.
    ``df`` is scanned at most three times.
    """
    filled_df = df.withColumns({name: feature_value(name) for name in features})
    bucket_id = F.signum("x") * F.rint(F.log1p(F.abs("x")) * _BUCKETS_PER_E_FOLD)
    values = filled_df.unpivot(
        ["node_id", "y"], list(features), "feature", "x"
    ).withColumn("bucket", bucket_id)

    group_keys = _FEATURE if per_feature else ["node_id"]
    gain = _candidate_gain(min_leaf_rows)
    node_mse = F.col("node_mse")
    gain_cutoff = (
        F.zeroifnull(F.max(gain).over(Window.partitionBy(*group_keys)))
        - 2 * TIE_TOLERANCE * node_mse
    )
    upper_bound = _gain_upper_bound(min_leaf_rows)
    n_if_open = F.when(F.col("is_open"), F.col("n"))
    is_open = upper_bound * quality >= F.col("to_beat")
    (
        buckets,
        n_boundaries,
        n_values,
        n_open_buckets,
        n_open_values,
        n_to_narrow,
        max_bucket_rows,
    ) = materialize_with_counts(
        _summarize_buckets(values)
        .withColumn("to_beat", gain_cutoff)
        .withColumn("is_open", is_open),
        F.count("*"),
        F.sum("n"),
        F.count_if("is_open"),
        F.sum(n_if_open),
        # Exclude bucket 0: it holds the nulls, which sort as one distinct value regardless of their count.
        F.sum(F.when(F.col("bucket") != 0, n_if_open)),
        F.max(n_if_open),
    )

    split_points = buckets.select(*_FEATURE, *_CARRIED, "x_before", "x")
    open_buckets = buckets.where("is_open")
    if n_to_narrow > _NARROWING_SHARE * n_values:
        # Sub-bucket pruning ignores ``quality``, so narrowing never changes the selected split.
        sub_bucket_stats = _summarize_sub_buckets(
            values, open_buckets, n_open_buckets
        ).withColumn("to_beat", F.greatest("to_beat", gain_cutoff))
        sub_buckets, n_sub_buckets, n_open_values = materialize_with_counts(
            sub_bucket_stats.withColumn("is_open", upper_bound >= F.col("to_beat")),
            F.count("*"),
            F.sum(n_if_open),
        )
        split_points = split_points.unionByName(
            sub_buckets.where(F.col("part") > 0).select(*split_points.columns)
        )
        open_buckets = _narrow_buckets(sub_buckets.where("is_open"))
        n_boundaries = n_boundaries + n_sub_buckets
    if n_open_values:
        interior_points = _compute_prefix_sums(
            values, open_buckets, n_open_buckets, max_bucket_rows
        )
        split_points = split_points.unionByName(
            interior_points.select(*split_points.columns)
        )
    # The point before a feature's first value is not a split. Keep it as a placeholder for features with no valid split.
    candidates = split_points.where(
        (gain >= F.col("to_beat")) | (F.col("n_before") == 0)
    ).select(
        *_FEATURE,
        *_NODE_FACTS,
        F.when(gain.isNotNull(), _midpoint(F.col("x_before"), F.col("x"))).alias(
            "threshold"
        ),
        F.when(gain.isNotNull(), F.col("n_before")).alias("n_left"),
        F.when(gain.isNotNull(), F.greatest(node_mse - gain, F.lit(0.0))).alias(
            "weighted_mse"
        ),
        F.zeroifnull(gain).alias("gain"),
    )
    return _select_best_candidates(candidates, group_keys, n_boundaries + n_open_values)


def _select_best_candidates(
    candidates: DataFrame, group_keys: Sequence[str], max_candidates: int
) -> DataFrame:
    """Select the lowest-error candidate per group. ``max_candidates`` is an upper bound on the input row count."""
    error = F.col("weighted_mse")
    min_error = F.col("least_error")
    if max_candidates <= MAX_ORDERED_ROWS_PER_TASK.of(candidates.sparkSession):
        with_min_error = candidates.withColumn(
            "least_error", F.min(error).over(Window.partitionBy(*group_keys))
        )
    else:
        materialized_df = materialize(candidates)
        with_min_error = join_lookup(
            materialized_df,
            materialized_df.groupBy(*group_keys).agg(F.min(error).alias("least_error")),
            group_keys,
        )
    is_best = min_error.isNull() | (
        error <= min_error * (1 + TIE_TOLERANCE) + F.col("node_mse") * _NOISE_FLOOR
    )
    first_candidate = F.min_by(
        F.struct(*candidates.columns), F.struct("feature", "threshold")
    ).alias("first")
    return (
        with_min_error.where(is_best)
        .groupBy(*group_keys)
        .agg(first_candidate)
        .select("first.*")
    )


def with_gain_rank(splits: DataFrame) -> DataFrame:
    """Rank each node's features from 1 by descending gain, breaking ties by feature name."""
    return with_tolerant_rank(
        splits, ["node_id"], -F.col("gain"), "feature", "gain_rank"
    )


def explain_root_and_left_splits(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank each feature's best split at the ``root`` node and at the ``left`` child of the best root split."""

    def rank_node_splits(node_name: str, node_df: DataFrame) -> DataFrame:
        ranked_splits = with_gain_rank(
            find_best_splits(node_df.withColumn("node_id", F.lit(ROOT)), features)
        )
        return ranked_splits.select(F.lit(node_name).alias("node"), "*").drop("node_id")

    root_splits = materialize(rank_node_splits("root", df))
    best_split = root_splits.where(F.col("gain_rank") == 1).first()
    if best_split is None or best_split.threshold is None:
        return root_splits
    return root_splits.unionByName(
        rank_node_splits(
            "left", df.where(feature_value(best_split.feature) <= best_split.threshold)
        )
    )


def grow_exact_tree(
    df: DataFrame,
    features: Sequence[str],
    max_depth: int,
    min_split_rows: int,
    min_leaf_rows: int,
) -> DataFrame:
    """Grow a regression tree level by level and return one row per node. Node i has children 2i and 2i + 1."""
    node_id, splits = F.col("node_id"), {}
    is_splittable = (
        F.col("threshold").isNotNull()
        & (F.col("n_rows") >= min_split_rows)
        & (F.col("node_mse") > 0)
    )
    assigned_df = df.withColumn("node_id", F.lit(ROOT))
    for depth in range(max_depth):
        level_df = assigned_df.where(node_id >= 2**depth)
        best_splits = find_best_splits(
            level_df, features, per_feature=False, min_leaf_rows=min_leaf_rows
        )
        level_splits = {
            split.node_id: split for split in best_splits.where(is_splittable).collect()
        }
        if not level_splits:
            break
        child_ids = [
            F.when(
                node_id == parent_id,
                2 * parent_id
                + (feature_value(split.feature) > split.threshold).cast("int"),
            )
            for parent_id, split in level_splits.items()
        ]
        assigned_df = assigned_df.withColumn("node_id", F.coalesce(*child_ids, node_id))
        splits |= level_splits

    def build_split_column(field: str, field_type: str) -> Column:
        cases = [
            F.when(node_id == parent_id, split[field])
            for parent_id, split in splits.items()
        ]
        return F.coalesce(*cases, F.lit(None).cast(field_type)).alias(field)

    ancestors = F.explode(
        F.array(
            *(F.shiftright(node_id, levels_up) for levels_up in range(max_depth + 1))
        )
    )
    nodes = (
        assigned_df.select(ancestors.alias("node_id"), "y")
        .where(node_id >= ROOT)
        .groupBy("node_id")
    )
    return nodes.agg(
        (F.length(F.bin(node_id)) - 1).alias("node_depth"),
        F.count("*").alias("n_rows"),
        F.avg("y").alias("mean_y"),
        F.var_pop("y").alias("node_mse"),
        build_split_column("feature", "string"),
        build_split_column("threshold", "double"),
    )


def compute_impurity_curve(
    df: DataFrame, feature: str, central_range: tuple[float, float] = (0.005, 0.995)
) -> DataFrame:
    """Compute the weighted MSE at every threshold of a feature, flagging those within the ``central_range`` quantiles."""
    values = materialize(df.select(feature_value(feature).alias("x"), "y"))
    moments = [F.avg("y").alias("mean_y"), F.var_pop("y").alias("node_mse")]
    node_stats = compute_exact_quantiles(
        values, [], "x", dict(zip(("low", "high"), central_range)), moments
    )
    distinct_values = values.groupBy("x").agg(
        F.count("*").alias("n"), F.sum("y").alias("label_sum")
    )
    sums = {"n_left": F.col("n"), "left_sum": F.col("label_sum")}
    prefix_sums = with_preceding(
        distinct_values, [], ["x"], sums=sums, maxima={"x_before": F.col("x")}
    )

    n_left = F.col("n_left")
    threshold = _midpoint(F.col("x_before"), F.col("x"))
    gain = _split_gain(F.col("left_sum") - n_left * F.col("mean_y"), n_left)
    return join_lookup(
        prefix_sums.where(n_left > 0), node_stats.withColumnRenamed("n", "n_rows"), []
    ).select(
        n_left,
        (F.col("n_rows") - n_left).alias("n_right"),
        threshold.alias("threshold"),
        F.greatest(F.col("node_mse") - gain, F.lit(0.0)).alias("weighted_mse"),
        threshold.between(F.col("low"), F.col("high")).alias("in_central_range"),
    )
