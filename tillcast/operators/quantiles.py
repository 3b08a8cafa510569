"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects all of a group's values in one task. Here, a first pass uses a quantile
sketch to find a narrow bracket around each target rank. A second pass counts the values below the bracket
and keeps the distinct values inside it (at most 0.1% of the group), so only those need sorting.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.combining import join_lookup
from tillcast.operators.ordering import with_preceding
from tillcast.sources.scratch import materialize_with_counts

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# The sketch's rank error is at most n / accuracy; brackets allow three times that on each side.
SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 3 / SKETCH_ACCURACY
_BRACKET_FRACTION = 10 / SKETCH_ACCURACY
# Up to this group size the margin is only a few ranks, so the bracket covers the whole group.
_SMALL_GROUP_THRESHOLD = 2 * SKETCH_ACCURACY


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, tuple[float, Column]],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the non-null count ``n``, ``aggregates`` and the value at each named rank, per group.

    Each rank is a pair of a probability and a 1-based rank expression over ``n``, which must be within two of
    ``probability * n``. A rank outside 1..n returns null. Scans ``df`` twice; ``keys`` must be non-null.
    """
    probabilities = sorted({probability for probability, _ in ranks.values()})
    bound_probabilities = [
        min(1.0, max(0.0, p + offset))
        for p in probabilities
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    sketch = F.when(
        F.count(value_col) > _SMALL_GROUP_THRESHOLD,
        F.percentile_approx(value_col, bound_probabilities, SKETCH_ACCURACY),
    )
    group_stats = df.groupBy(*keys).agg(
        F.count(value_col).alias("n"), sketch.alias("_bounds"), *aggregates
    )
    group_stats, n_groups, max_group_size = materialize_with_counts(
        group_stats, F.count("*"), F.max("n")
    )

    values = df.where(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias("_value")
    )
    values_with_bounds = join_lookup(
        values, group_stats.select(*keys, "n", "_bounds"), keys, "inner", n_groups
    )
    cumulative_counts = with_preceding(
        _count_in_brackets(values_with_bounds, [*keys, "n"], len(probabilities)),
        [*keys, "_bracket"],
        ["_value"],
        sums={"_before": F.col("_copies")},
        largest_group=max(_SMALL_GROUP_THRESHOLD, max_group_size * _BRACKET_FRACTION),
    )

    def value_at_rank(probability: float, rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("_before") + 1, F.col("_before") + F.col("_copies")
        )
        checked_value = F.coalesce(
            "_value", F.raise_error(F.lit("A wanted rank lies below its bracket."))
        )
        return F.max(
            F.when(
                (F.col("_bracket") == probabilities.index(probability)) & contains_rank,
                checked_value,
            )
        )

    order_stats = cumulative_counts.groupBy(*keys).agg(
        *(value_at_rank(*rank).alias(name) for name, rank in ranks.items())
    )
    return (
        group_stats.join(order_stats, list(keys), "left")
        if keys
        else join_lookup(group_stats, order_stats, [])
    ).drop("_bounds")


def _count_in_brackets(
    values_with_bounds: DataFrame, keys: Sequence[str], n_brackets: int
) -> DataFrame:
    """Count occurrences of each distinct value per bracket. Values below the bracket are grouped under null."""
    value = F.col("_value")
    bracket = F.col("_bracket")
    lower_bound = F.get("_bounds", 2 * bracket)
    upper_bound = F.get("_bounds", 2 * bracket + 1)
    return (
        values_with_bounds.withColumn(
            "_bracket", F.explode(F.lit(list(range(n_brackets))))
        )
        .where(upper_bound.isNull() | (value <= upper_bound))
        .groupBy(
            *keys,
            "_bracket",
            F.when(lower_bound.isNull() | (value >= lower_bound), value).alias(
                "_value"
            ),
        )
        .agg(F.count("*").alias("_copies"))
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n``, ``aggregates`` and the named quantiles per group, interpolating linearly between adjacent ranks."""
    ranks, quantile_exprs = {}, {}
    for name, probability in probabilities.items():
        position = (F.col("n") - 1) * F.lit(Decimal(str(probability))) + 1
        ranks[f"_below_{name}"] = (probability, F.floor(position))
        ranks[f"_above_{name}"] = (probability, F.ceil(position))
        lower = F.col(f"_below_{name}")
        upper = F.col(f"_above_{name}")
        weight = (position % 1).cast("double")
        quantile_exprs[name] = F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )
    return (
        compute_order_statistics(df, keys, value_col, ranks, aggregates)
        .withColumns(quantile_exprs)
        .drop(*ranks)
    )
