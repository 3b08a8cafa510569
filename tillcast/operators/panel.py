"""Aggregate raw department rows into weekly time series.

All rows are included: negative amounts are real returns, and duplicate keys are adjustments. Rows are always
aggregated before partitioning by store, so a store with many departments does not cause data skew.
Gaps are not filled; weeks without rows are absent from the output.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    CONDITION_COLUMNS,
    DEPT_SERIES_KEYS,
    ECONOMIC_INDEX_COLUMNS,
    STORE_WEEK_KEYS,
)
from tillcast.functions.money import rounded_total, sum_cents, round_cents
from tillcast.functions.segments import has_markdown
from tillcast.functions.series import series
from tillcast.operators.combining import join_lookup, analyze_key_skew, union_all

STORE_ATTRIBUTES = ["store_type", "store_size"]


def any_holiday() -> Column:
    """Return an aggregate expression that checks whether ``is_holiday`` is true for any row."""
    return F.coalesce(F.bool_or("is_holiday"), F.lit(False))


def _aggregate_weekly(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = sales.groupBy(*keys, "week_end").agg(
        rounded_total(F.col("weekly_sales")).alias("y"),
        any_holiday().alias("is_holiday"),
    )
    return totals.where(F.col("y").isNotNull())


def _aggregate_weekly_sorted(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute weekly totals for input partitioned by ``keys``, leaving them sorted for downstream series windows."""
    ordered_window = series(keys)
    week_window = ordered_window.rangeBetween(0, 0)
    totals = sales.sortWithinPartitions(*keys, F.unix_date("week_end")).select(
        *keys,
        "week_end",
        (round_cents(sum_cents(F.col("weekly_sales")).over(week_window)) / 100).alias(
            "y"
        ),
        F.coalesce(F.bool_or("is_holiday").over(week_window), F.lit(False)).alias(
            "is_holiday"
        ),
        (F.row_number().over(ordered_window) == F.rank().over(ordered_window)).alias(
            "_is_first"
        ),
    )
    return totals.where(F.col("_is_first") & F.col("y").isNotNull()).drop("_is_first")


def build_store_panel(sales: DataFrame) -> DataFrame:
    """Return total sales ``y`` and the holiday flag for each store-week with non-null sales."""
    return _aggregate_weekly(sales, ["store"])


def build_dept_panel(sales: DataFrame, by_series: bool = False) -> DataFrame:
    """Return total sales ``y`` and the holiday flag for each store, department and week with non-null sales.

    A groupBy barely reduces the row count here, and downstream series windows would need a second shuffle.
    ``by_series`` gives the same result but avoids that shuffle by partitioning and sorting large inputs by series.
    """
    if by_series:
        n_partitions, is_hot_key = analyze_key_skew(sales, DEPT_SERIES_KEYS)
        if n_partitions > 1:
            # Pre-aggregate hot keys so that each skewed series has at most one row per week.
            hot_key_totals = _aggregate_weekly(
                sales.where(is_hot_key), DEPT_SERIES_KEYS
            ).withColumnRenamed("y", "weekly_sales")
            combined = (
                sales.where(~is_hot_key)
                .select(*hot_key_totals.columns)
                .unionByName(hot_key_totals)
            )
            return _aggregate_weekly_sorted(
                combined.repartition(n_partitions, *DEPT_SERIES_KEYS), DEPT_SERIES_KEYS
            )
    return _aggregate_weekly(sales, DEPT_SERIES_KEYS)


def roll_up_to_store_week(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate sales or requests by store-week, adding row counts and flagging conflicting holiday values."""
    amount = (
        F.col("weekly_sales")
        if "weekly_sales" in df.columns
        else F.lit(None).cast("double")
    )
    return df.groupBy(*STORE_WEEK_KEYS).agg(
        rounded_total(amount).alias("weekly_sales"),
        any_holiday().alias("is_holiday"),
        (any_holiday() & ~F.bool_and("is_holiday")).alias("flag_conflict"),
        F.count("*").alias("n_rows"),
        F.count_distinct("dept").alias("n_depts"),
        *extra_aggregates,
    )


def store_weeks(df: DataFrame) -> DataFrame:
    """Return the distinct store-week keys."""
    return df.select(*STORE_WEEK_KEYS).distinct()


def collect_distinct_weeks(df: DataFrame) -> list[date]:
    """Collect the sorted distinct ``week_end`` dates. The result size is bounded by the date range, not the row count."""
    return sorted(row.week_end for row in df.select("week_end").distinct().collect())


def extend_with_requests(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the store panel, adding a row with null ``y`` for each requested store-week without sales."""
    amounts = sales.where(F.col("weekly_sales").isNotNull()).select(
        *STORE_WEEK_KEYS, "weekly_sales"
    )
    combined = amounts.unionByName(
        requests.select(*STORE_WEEK_KEYS), allowMissingColumns=True
    )
    return combined.groupBy(*STORE_WEEK_KEYS).agg(
        rounded_total(F.col("weekly_sales")).alias("y")
    )


def weeks_after_last_sale(panel: DataFrame) -> Column:
    """Return the fractional number of weeks from the panel's last non-null ``y`` to each row's ``week_end``."""
    last_week = panel.agg(
        F.max(F.when(F.col("y").isNotNull(), F.col("week_end")))
    ).scalar()
    return F.datediff("week_end", last_week) / 7


def deduplicate_conditions(
    conditions: DataFrame, columns: Sequence[Column | str] = CONDITION_COLUMNS
) -> DataFrame:
    """Deduplicate the conditions feed by store-week. Its duplicates are exact copies and would fan out a join."""
    return conditions.select(*STORE_WEEK_KEYS, *columns).dropDuplicates(STORE_WEEK_KEYS)


def with_conditions(
    df: DataFrame,
    conditions: DataFrame,
    columns: Sequence[Column | str],
    by_store: bool = False,
) -> DataFrame:
    """Add columns from the conditions feed to store-week rows, with nulls for unmatched rows.

    After a join, downstream per-store windows would shuffle the conditions a second time. ``by_store`` gives
    the same result using a union and a window, leaving the output partitioned by store and sorted by week.
    """
    if not by_store:
        return df.join(
            deduplicate_conditions(conditions, columns), STORE_WEEK_KEYS, "left"
        )
    feed = conditions.dropna(subset=STORE_WEEK_KEYS).select(
        *STORE_WEEK_KEYS, F.struct(*columns).alias("_feed")
    )
    week_conditions = F.first("_feed", ignorenulls=True).over(
        series().rangeBetween(0, 0)
    )
    enriched = (
        union_all([df, feed])
        .withColumn("_found", week_conditions)
        .where(F.col("_feed").isNull())
    )
    return enriched.select(
        *STORE_WEEK_KEYS, *df.drop(*STORE_WEEK_KEYS).columns, "_found.*"
    )


def with_store_attributes(
    df: DataFrame, stores: DataFrame, how: str = "left"
) -> DataFrame:
    """Join store type and size onto rows already aggregated to store-week or store grain."""
    return df.join(stores.select("store", *STORE_ATTRIBUTES), "store", how)


def enrich_sales(
    sales: DataFrame, conditions: DataFrame, stores: DataFrame
) -> DataFrame:
    """Enrich each raw sales row with weekly conditions and store attributes.

    The two sources' holiday flags can disagree, so both are kept.
    """
    base_sales = sales.select(
        "store",
        "dept",
        "week_end",
        "weekly_sales",
        F.col("is_holiday").alias("holiday_in_sales"),
    )
    feed = deduplicate_conditions(
        conditions,
        [F.col("is_holiday").alias("holiday_in_conditions"), *CONDITION_COLUMNS],
    )
    joined = join_lookup(
        join_lookup(base_sales, feed, STORE_WEEK_KEYS),
        stores.select("store", *STORE_ATTRIBUTES),
        ["store"],
    )
    non_index_columns = [
        name for name in CONDITION_COLUMNS if name not in ECONOMIC_INDEX_COLUMNS
    ]
    markdown_flag = has_markdown().alias("has_markdown")
    return joined.select(
        *base_sales.columns,
        "holiday_in_conditions",
        *non_index_columns,
        markdown_flag,
        *ECONOMIC_INDEX_COLUMNS,
        *STORE_ATTRIBUTES,
    )
