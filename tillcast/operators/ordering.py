"""Ranks and running aggregates over groups of any size.

A window function processes a whole group in one task. That is fine for a series, but not for all stores or
all runs of a model. Here rows are range-partitioned into slices, each slice is windowed independently, and
one summary row per slice supplies the aggregates of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.limits import MAX_ORDERED_ROWS_PER_TASK
from tillcast.sources.scratch import materialize_with_counts

NamedColumns = Mapping[str, Column] | None

# Relative tolerance within which two values are treated as tied.
TIE_TOLERANCE = 1e-9


class _RunningAggregate(NamedTuple):
    """An aggregate, its window frame, and how to merge a slice's partial result with the carried-over value."""

    name: str
    value: Column
    fold: Callable[[Column], Column]
    last_row: int
    merge: Callable[[Column, Column], Column]

    def over(self, value: Column, window: WindowSpec) -> Column:
        return self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )


def _null_safe_add(carried: Column, own: Column) -> Column:
    return F.coalesce(carried, F.lit(0)) + F.coalesce(own, F.lit(0))


def with_preceding(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    sums: NamedColumns = None,
    minima: NamedColumns = None,
    maxima: NamedColumns = None,
    totals: NamedColumns = None,
    largest_group: float = float("inf"),
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows of each group, and ``totals`` over the whole group.

    ``keys`` must be non-null and ``order`` unique within a group. On a group's first row, sums are 0 and
    minima and maxima are null. To get the previous row, take the maximum of a struct that starts with the
    order columns. Pass ``largest_group`` if an upper bound on the group size is known.
    """
    specs = [
        (sums, F.sum, -1, _null_safe_add),
        (minima, F.min, -1, F.least),
        (maxima, F.max, -1, F.greatest),
        (totals, F.sum, Window.unboundedFollowing, F.coalesce),
    ]
    aggregates = [
        _RunningAggregate(name, value, *spec)
        for columns, *spec in specs
        for name, value in (columns or {}).items()
    ]

    def apply_window(
        df: DataFrame, partition_keys: Sequence[str], carried: Callable[[str], Column]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        merged = {
            agg.name: agg.merge(carried(agg.name), agg.over(agg.value, window))
            for agg in aggregates
        }
        return df.withColumns(merged).drop("_slice")

    if largest_group <= MAX_ORDERED_ROWS_PER_TASK.of(frame.sparkSession):
        return apply_window(frame, keys, lambda name: F.lit(None))

    # Range partition boundaries are sampled, so the slices must be materialized before they are read twice.
    partitioned = frame.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced, last_slice = materialize_with_counts(partitioned, F.max("_slice"))
    slice_keys = [*keys, "_slice"]
    if last_slice == 0:
        return apply_window(sliced, slice_keys, lambda name: F.lit(None))

    summaries = sliced.groupBy(*slice_keys).agg(
        *(agg.fold(agg.value).alias(agg.name) for agg in aggregates)
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = summaries.withColumns(
        {agg.name: agg.over(F.col(agg.name), summary_window) for agg in aggregates}
    )
    return apply_window(sliced.join(carryover, slice_keys), slice_keys, F.col)


def with_rank(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank_column: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``rank_column``, and optionally the group's row count as ``size``."""
    one = F.lit(1)
    ranked = with_preceding(
        frame,
        keys,
        order,
        sums={rank_column: one},
        totals={size: one} if size else None,
    )
    return ranked.withColumn(rank_column, F.col(rank_column) + 1)


def with_tolerant_rank(
    frame: DataFrame,
    keys: Sequence[str],
    value: Column,
    tiebreaker: str,
    rank_column: str,
) -> DataFrame:
    """Add a 1-based rank per group by ascending ``value``. Intended for small groups.

    Values within ``TIE_TOLERANCE`` are treated as tied and ordered by ``tiebreaker``.
    """
    group_window = Window.partitionBy(*keys)
    value_window = group_window.orderBy(value, tiebreaker)
    starts_new_tier = value - F.lag(value).over(value_window) > TIE_TOLERANCE * F.abs(
        value
    )
    tiers = frame.withColumn("_rises", starts_new_tier).withColumn(
        "_tier", F.count_if("_rises").over(value_window)
    )
    return tiers.select(
        *frame.columns,
        F.row_number()
        .over(group_window.orderBy("_tier", tiebreaker))
        .alias(rank_column),
    )


def label_encode(
    frame: DataFrame, column: str, output_column: str, n_rows: float = float("inf")
) -> DataFrame:
    """Assign 0-based codes to the distinct non-null values of ``column`` in ascending order.

    ``n_rows`` is a known upper bound on the number of distinct values.
    """
    values = frame.select(column).where(F.col(column).isNotNull()).distinct()
    return with_preceding(
        values, [], [column], sums={output_column: F.lit(1)}, largest_group=n_rows
    )
