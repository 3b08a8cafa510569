"""General-purpose data profiling: table sizes, null counts, distributions and correlations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import ECONOMIC_INDEX_COLUMNS, MARKDOWN_COLUMNS
from tillcast.functions.calendar import year_month
from tillcast.functions.money import to_cents
from tillcast.functions.segments import has_markdown
from tillcast.functions.statistics import (
    pearson_correlation,
    sample_skewness,
    round_significant_digits,
)
from tillcast.operators.combining import explode_labelled_rows, join_lookup, union_all
from tillcast.operators.panel import deduplicate_conditions
from tillcast.operators.quantiles import (
    QUARTILES,
    SKETCH_ACCURACY,
    compute_exact_quantiles,
)

# Nullable columns of the conditions feed.
SPARSE_CONDITIONS = [*MARKDOWN_COLUMNS, *ECONOMIC_INDEX_COLUMNS]

# Box-plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# HyperLogLog sketches use 2**14 buckets, for a standard error below 1%.
_SKETCH_BITS = 14


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, column, store and exact duplicate counts and the date range of each table."""
    summaries = []
    for name, table in tables.items():
        week = (
            F.col("week_end")
            if "week_end" in table.columns
            else F.lit(None).cast("date")
        )
        n_rows = F.zeroifnull(F.sum("_copies"))
        distinct_rows = table.groupBy(*table.columns).agg(F.count("*").alias("_copies"))
        summary = distinct_rows.agg(
            F.lit(name).alias("table_name"),
            n_rows.alias("n_rows"),
            F.lit(len(table.columns)).alias("n_columns"),
            F.count_distinct("store").alias("n_stores"),
            F.min(week).alias("first_week"),
            F.max(week).alias("last_week"),
            (n_rows - F.count("*")).alias("n_duplicates"),
        )
        summaries.append(summary)
    return union_all(summaries)


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls per column in one scan per table, omitting columns without nulls."""
    table_counts = []
    for name, table in tables.items():
        null_count_exprs = {
            column: {"n_null": F.count("*") - F.count(column)}
            for column in table.columns
        }
        counts = table.agg(
            F.count("*").alias("n_rows"),
            explode_labelled_rows("column_name", null_count_exprs),
        )
        table_counts.append(counts.withColumn("table_name", F.lit(name)))
    null_percent = (100 * F.col("n_null") / F.col("n_rows")).alias("null_percent")
    return (
        union_all(table_counts)
        .where(F.col("n_null") > 0)
        .select("table_name", "column_name", "n_null", null_percent)
    )


def _with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that an empty table's profile still lists every column. Statistics ignore it."""
    return union_all([df, df.sparkSession.range(1, numPartitions=1).drop("id")])


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, moments, min, max and exact quartiles of each column. Scans ``df`` twice."""
    numeric_df = _with_null_row(df).select(
        *(F.col(name).cast("double") for name in columns)
    )
    aggregates = [
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        sample_skewness("value").alias("skew"),
    ]
    unpivoted = numeric_df.unpivot([], list(columns), "column_name", "value")
    iqr = (F.col("q3") - F.col("q1")).alias("iqr")
    return compute_exact_quantiles(
        unpivoted, ["column_name"], "value", QUARTILES, aggregates
    ).select(
        "column_name",
        "n",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
        iqr,
        "skew",
    )


def correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute pairwise-complete Pearson correlations and rank the columns by correlation with ``target``.

    Only the upper triangle of the matrix is computed, with partial aggregation before the shuffle, then mirrored.
    """
    upper_triangle = (
        _with_null_row(df)
        .select(
            F.array(*(F.col(name).cast("double") for name in columns)).alias("values")
        )
        .select("values", F.posexplode("values").alias("i", "a"))
        .select("i", "a", F.posexplode("values").alias("j", "b"))
        .where(F.col("i") <= F.col("j"))
        .groupBy("i", "j")
        .agg(
            F.regr_count("a", "b").alias("n"), pearson_correlation("a", "b").alias("r")
        )
    )
    names = F.lit(list(columns))
    r = F.col("pearson_r")
    index_pairs = F.array_distinct(F.array(F.array("i", "j"), F.array("j", "i")))
    matrix = upper_triangle.withColumn("cell", F.explode(index_pairs)).select(
        names[F.col("cell")[0]].alias("column_a"),
        names[F.col("cell")[1]].alias("column_b"),
        "n",
        F.when(F.col("i") == F.col("j"), F.signum("r"))
        .otherwise(F.col("r"))
        .alias("pearson_r"),
    )
    rank = F.row_number().over(
        Window.partitionBy("column_a").orderBy(
            round_significant_digits(r).desc(), "column_b"
        )
    )
    return matrix.withColumn(
        "target_rank", F.when((F.col("column_a") == target) & r.isNotNull(), rank)
    )


def compute_histograms(df: DataFrame) -> DataFrame:
    """Compute equal-width histograms of amounts. ``df`` must have ``population``, ``n_bins`` and a non-null ``value``.

    Binning uses integer cents, so a value on an edge always falls in the upper bin. The last bin is
    right-inclusive, empty bins are included, and a constant population gets a range of one unit around its value.
    """
    cents = df.select(
        "population", "n_bins", to_cents(F.col("value")).cast("bigint").alias("cents")
    )
    padding = F.when(F.min("cents") == F.max("cents"), 50).otherwise(0)
    ranges = cents.groupBy("population").agg(
        (F.min("cents") - padding).alias("low"),
        (F.max("cents") - F.min("cents") + 2 * padding).alias("span"),
    )
    bin_index = F.least(
        F.expr("n_bins * (cents - low) div span") + 1, F.col("n_bins")
    ).cast("int")
    histogram_keys = ["population", "n_bins", "low", "span"]
    counts = (
        join_lookup(cents, ranges, ["population"])
        .groupBy(*histogram_keys, bin_index.alias("bin"))
        .count()
    )
    histograms = counts.groupBy(*histogram_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("n")
    )

    def bin_edge(index: Column) -> Column:
        return (F.col("low") + index * F.col("span") / F.col("n_bins")) / 100

    return histograms.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), "n_bins"))
    ).select(
        "population",
        "bin",
        bin_edge(F.col("bin") - 1).alias("lower_edge"),
        bin_edge(F.col("bin")).alias("upper_edge"),
        F.zeroifnull(F.try_element_at("n", "bin")).alias("n"),
    )


def compute_box_plot_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of ``value`` per group. Scans ``df`` three times."""
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    within_fences = value.between(
        q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        join_lookup(df, compute_exact_quantiles(df, keys, "value", QUARTILES), keys)
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.least(F.min(F.when(within_fences, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(within_fences, value)), q3).alias("whisker_high"),
            F.count_if(~within_fences).alias("n_outliers"),
        )
    )


def estimate_quantiles(
    df: DataFrame, key: str, value_col: str, per_mille: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles per group in one pass. Each estimate is an observed value from the group."""
    sketch = F.percentile_approx(
        value_col, [level / 1000 for level in per_mille], SKETCH_ACCURACY
    ).alias("estimates")
    group_stats = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n"), sketch)
    )
    exploded = group_stats.select(
        key, "n", F.posexplode("estimates").alias("index", "estimate")
    )
    return exploded.select(
        key, F.lit(list(per_mille))[F.col("index")].alias("per_mille"), "n", "estimate"
    )


def estimate_series_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct store, department and series counts per month, merging HLL sketches for the ``all`` row."""
    sketch_keys = {
        "stores": F.col("store"),
        "depts": F.col("dept"),
        "series": F.xxhash64("store", "dept"),
    }
    sketches = [
        F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
        for name, key in sketch_keys.items()
    ]
    monthly_sketches = sales.groupBy(F.trunc("week_end", "month").alias("month")).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    # An unmerged sketch's estimate depends on insertion order. A self-union removes that dependency.
    merged_sketches = {
        name: F.hll_union_agg(F.hll_union(name, name)) for name in sketch_keys
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(f"approx_{name}")
        for name, sketch in merged_sketches.items()
    ]
    aggregates = [F.zeroifnull(F.sum("n_rows")).alias("n_rows"), *estimates]
    monthly_counts = monthly_sketches.groupBy(
        year_month("month").alias("year_month")
    ).agg(*aggregates)
    return monthly_counts.unionByName(
        monthly_sketches.agg(F.lit("all").alias("year_month"), *aggregates)
    )


def count_missing_by_week(conditions: DataFrame) -> DataFrame:
    """Count reporting stores and those with a null value, per week and sparse column."""
    null_count_exprs = [F.count_if(name).alias(name) for name in SPARSE_CONDITIONS]
    null_flags = deduplicate_conditions(
        conditions, [F.col(name).isNull().alias(name) for name in SPARSE_CONDITIONS]
    )
    weekly_counts = null_flags.groupBy("week_end").agg(
        F.count("*").alias("n_rows"), *null_count_exprs
    )
    unpivoted = weekly_counts.unpivot(
        ["week_end", "n_rows"], SPARSE_CONDITIONS, "column_name", "n_null"
    )
    return unpivoted.select("week_end", "column_name", "n_rows", "n_null")


def compute_monthly_missing_rates(conditions: DataFrame) -> DataFrame:
    """Compute the monthly null and non-null rates of each sparse column."""
    n_rows, n_null = F.sum("n_rows"), F.sum("n_null")
    return (
        count_missing_by_week(conditions)
        .groupBy(year_month("week_end").alias("year_month"), "column_name")
        .agg(
            n_rows.alias("n_rows"),
            n_null.alias("n_null"),
            (n_null / n_rows).alias("missing_rate"),
            ((n_rows - n_null) / n_rows).alias("available_rate"),
        )
    )


def audit_missing_values(conditions: DataFrame) -> DataFrame:
    """Summarize each sparse column's nulls across weeks and stores. Weeks that are all null are structural gaps."""
    week, n_null = F.col("week_end"), F.col("n_null")
    has_null = n_null > 0
    has_value = n_null < F.col("n_rows")
    week_summary = (
        count_missing_by_week(conditions)
        .groupBy("column_name")
        .agg(
            F.sum(n_null).alias("n_null"),
            (F.sum(n_null) / F.sum("n_rows")).alias("null_share"),
            F.min(F.when(has_null, week)).alias("first_null_week"),
            F.max(F.when(has_null, week)).alias("last_null_week"),
            F.min(F.when(has_value, week)).alias("first_value_week"),
            F.max(F.when(has_value, week)).alias("last_value_week"),
            F.count_if(has_null).alias("n_weeks_affected"),
            F.count_if(~has_value).alias("n_weeks_all_null"),
        )
    )
    per_store = conditions.groupBy("store").agg(
        F.min(F.when(has_markdown(), week)).alias("first_promotion"),
        *(F.bool_or(F.col(name).isNull()).alias(name) for name in SPARSE_CONDITIONS),
    )
    store_summary = per_store.agg(
        F.min("first_promotion").alias("campaign_start"),
        explode_labelled_rows(
            "column_name",
            {
                name: {"n_stores_affected": F.count_if(name)}
                for name in SPARSE_CONDITIONS
            },
        ),
    )
    audit = store_summary.join(week_summary, "column_name", "left").fillna(
        0, ["n_null", "n_weeks_affected", "n_weeks_all_null"]
    )
    return audit.select(
        *week_summary.columns[:3],
        "n_stores_affected",
        *week_summary.columns[3:],
        "campaign_start",
    )
