"""Analyze sales drivers: holidays, promotions, seasonality, departments and stores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import MACRO_COLUMNS, STORE_WEEK_KEYS
from tillcast.functions import segments
from tillcast.functions.calendar import holiday_name, year_month
from tillcast.functions.money import rounded_total, sum_cents, round_cents
from tillcast.functions.statistics import pearson_correlation, round_significant_digits
from tillcast.operators import profiling
from tillcast.operators.combining import (
    explode_labelled_rows,
    join_lookup,
    explode_segments,
    union_all,
)
from tillcast.operators.ordering import with_preceding, with_rank
from tillcast.operators.panel import (
    deduplicate_conditions,
    with_conditions,
    with_store_attributes,
)
from tillcast.operators.prepared import row_lag_features
from tillcast.operators.quantiles import compute_exact_quantiles
from tillcast.sources.scratch import materialize

# Histogram bin counts for raw sales, returns and store-week totals.
HISTOGRAM_BINS = {"raw": 100, "negative": 60, "store_week": 80}

SUMMARY_COLUMNS = [
    "y",
    "lag_1",
    "lag_4",
    "lag_12",
    "lag_52",
    "rolling_mean_4w",
    "store_size",
    *MACRO_COLUMNS,
]
CORRELATION_COLUMNS = [
    "y",
    "lag_1",
    "lag_52",
    "rolling_mean_4w",
    "store_size",
    *MACRO_COLUMNS,
    "is_holiday",
]


def with_sales_factors(
    panel: DataFrame, conditions: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return panel sales with row-based lags, store size and weekly macro values, without imputation."""
    lagged = with_conditions(panel, conditions, MACRO_COLUMNS).withColumns(
        row_lag_features("y")
    )
    return with_store_attributes(lagged, stores).select(*SUMMARY_COLUMNS, "is_holiday")


def compute_sales_histograms(sales: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute histograms of raw department sales, returns (negative sales) and store-week totals."""
    amount = F.col("weekly_sales")
    raw_values = explode_labelled_rows(
        "population",
        {"raw": {"value": amount}, "negative": {"value": F.when(amount < 0, amount)}},
    )
    totals = panel.select(
        F.lit("store_week").alias("population"), F.col("y").alias("value")
    )
    values = union_all([sales.select(raw_values), totals]).where(
        F.col("value").isNotNull()
    )
    n_bins = F.coalesce(
        *(F.when(F.col("population") == name, n) for name, n in HISTOGRAM_BINS.items())
    )
    return profiling.compute_histograms(values.withColumn("n_bins", n_bins))


def compute_store_stats(panel: DataFrame) -> DataFrame:
    """Compute the week count and the total, mean and sample standard deviation of sales per store."""
    total = rounded_total(F.col("y"))
    return panel.groupBy("store").agg(
        F.count("*").alias("n_weeks"),
        total.alias("total_sales"),
        (total / F.count("*")).alias("mean_sales"),
        F.stddev_samp("y").alias("std_sales"),
    )


def _compute_store_cv(panel: DataFrame) -> DataFrame:
    """Return store statistics with the coefficient of variation ``cv``, dropping stores where it is undefined."""
    store_stats = compute_store_stats(panel).withColumn(
        "cv", F.try_divide("std_sales", "mean_sales")
    )
    return store_stats.where(F.col("cv").isNotNull())


def compute_sales_box_plots(panel: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute box-plot statistics for store-week sales by holiday and by store type, and for store CV by type."""
    store_type = segments.store_type_segment()
    sales_by_segment = with_store_attributes(panel, stores).select(
        explode_segments(holiday=segments.holiday_segment(), store_type=store_type),
        F.col("y").alias("value"),
    )
    cv_by_segment = with_store_attributes(_compute_store_cv(panel), stores).select(
        explode_segments(cv_by_type=store_type), F.col("cv").alias("value")
    )
    return profiling.compute_box_plot_stats(
        materialize(sales_by_segment.unionByName(cv_by_segment)),
        ["dimension", "segment"],
    )


def compute_dept_concentration(sales: DataFrame) -> DataFrame:
    """Rank departments by descending total sales and compute their individual and cumulative shares."""
    amounts = sales.where(F.col("weekly_sales").isNotNull())
    cents = F.col("cents")
    dept_totals = amounts.groupBy("dept").agg(
        round_cents(sum_cents(F.col("weekly_sales"))).alias("cents")
    )
    running_totals = with_preceding(
        dept_totals,
        [],
        [cents.desc(), "dept"],
        sums={"n_above": F.lit(1), "above": cents},
        totals={"overall": cents},
    )
    rank = F.col("n_above") + 1
    return running_totals.select(
        "dept",
        (cents / 100).alias("total"),
        rank.alias("sales_rank"),
        F.try_divide(cents, "overall").alias("sales_share"),
        F.try_divide(F.col("above") + cents, "overall").alias("cumulative_share"),
        (rank <= 10).alias("is_top_ten"),
    )


def compare_holiday_sales(panel: DataFrame) -> DataFrame:
    """Summarize store-week sales for regular weeks, each named holiday and all holidays combined."""
    labels = F.array(
        holiday_name("week_end", "is_holiday"),
        F.when(F.col("is_holiday"), "All Holidays"),
    )
    labelled_sales = panel.select(F.explode(labels).alias("holiday_name"), "y").where(
        F.col("holiday_name").isNotNull()
    )
    aggregates = [F.avg("y").alias("mean_sales"), F.stddev_samp("y").alias("std_sales")]
    summary = compute_exact_quantiles(
        materialize(labelled_sales),
        ["holiday_name"],
        "y",
        {"median_sales": 0.5},
        aggregates,
    )
    mean_millions = F.bround(F.col("mean_sales") / 1_000_000, 2).alias("mean_millions")
    return summary.select(
        "holiday_name", "n", "mean_sales", "median_sales", "std_sales", mean_millions
    )


def _get_campaign_weeks(panel: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return sales and the ``promo`` segment for store-weeks in the conditions feed, from the first promotion on.

    Earlier weeks have no promotions, so including them would confound the promotion effect with growth over time.
    """
    feed = deduplicate_conditions(
        conditions, [segments.has_markdown().alias("has_markdown")]
    )
    campaign_start = conditions.agg(
        F.min(F.when(segments.has_markdown(), F.col("week_end"))).alias(
            "campaign_start"
        )
    )
    campaign_weeks = join_lookup(feed, campaign_start, []).where(
        F.col("week_end") >= F.col("campaign_start")
    )
    promo = segments.promo_segment().alias("promo")
    return materialize(
        panel.join(campaign_weeks, STORE_WEEK_KEYS).select(
            promo, "campaign_start", F.col("y").alias("value")
        )
    )


def compare_promotion_sales(panel: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute the mean and quartiles of store-week sales with and without a promotion during the campaign."""
    quartiles = {"q1": 0.25, "median_sales": 0.5, "q3": 0.75}
    mean = F.avg("value").alias("mean_sales")
    return compute_exact_quantiles(
        _get_campaign_weeks(panel, conditions),
        ["promo", "campaign_start"],
        "value",
        quartiles,
        [mean],
    )


def compute_promotion_box_plots(panel: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute box-plot statistics for store-week sales with and without a promotion during the campaign."""
    return profiling.compute_box_plot_stats(
        _get_campaign_weeks(panel, conditions), ["promo"]
    )


def compute_monthly_trend(panel: DataFrame) -> DataFrame:
    """Compute mean store-week sales per calendar month."""
    monthly_stats = panel.groupBy(F.trunc("week_end", "month").alias("month")).agg(
        F.count("*").alias("n"),
        F.count_distinct("store").alias("n_stores"),
        F.avg("y").alias("mean_sales"),
    )
    return monthly_stats.select(
        year_month("month").alias("year_month"), "n", "n_stores", "mean_sales"
    )


def compute_weekly_profile(panel: DataFrame, holiday_weeks: DataFrame) -> DataFrame:
    """Compute chain-wide weekly sales, flag holiday weeks and rank each December's weeks by mean sales."""
    weekly_totals = panel.groupBy("week_end").agg(
        F.count("*").alias("n_stores"), rounded_total(F.col("y")).alias("total_sales")
    )
    holiday_lookup = holiday_weeks.select("week_end", F.lit(True).alias("listed"))
    mean_sales = F.col("total_sales") / F.col("n_stores")
    is_december = F.month("week_end") == 12
    month_window = Window.partitionBy(F.trunc("week_end", "month")).orderBy(
        mean_sales.desc(), "week_end"
    )
    return weekly_totals.join(holiday_lookup, "week_end", "left").select(
        "week_end",
        F.year("week_end").alias("cal_year"),
        "n_stores",
        "total_sales",
        mean_sales.alias("mean_sales"),
        F.col("listed").isNotNull().alias("is_holiday"),
        F.when(is_december, F.dayofmonth("week_end")).alias("december_day"),
        F.when(is_december, F.row_number().over(month_window)).alias("december_rank"),
    )


def _top_and_bottom_five_flags(rank_col: str) -> list[Column]:
    return [
        (F.col(rank_col) <= 5).alias("is_top_five"),
        (F.col(rank_col) > F.col("n_stores") - 5).alias("is_bottom_five"),
    ]


def rank_stores_by_sales(panel: DataFrame) -> DataFrame:
    """Rank stores by mean and total sales, flag the top and bottom five by mean, and assign a ``mover`` segment."""
    ranked_by_mean = with_rank(
        compute_store_stats(panel).drop("std_sales"),
        [],
        [F.desc("mean_sales"), "store"],
        "mean_rank",
    )
    ranked = with_rank(
        ranked_by_mean,
        [],
        [F.desc("total_sales"), "store"],
        "total_rank",
        size="n_stores",
    )
    mover = segments.mover_segment("total_rank", "n_stores").alias("mover")
    return ranked.select(
        *ranked_by_mean.columns,
        "total_rank",
        *_top_and_bottom_five_flags("mean_rank"),
        mover,
    )


def summarize_store_types(panel: DataFrame, stores: DataFrame) -> DataFrame:
    """Summarize stores' mean weekly sales and their correlation with store size, by type and overall."""
    store_stats = with_store_attributes(compute_store_stats(panel), stores, "inner")
    aggregates = [
        F.count("*").alias("n_stores"),
        F.avg("mean_sales").alias("mean_level"),
        F.stddev_samp("mean_sales").alias("std_level"),
        F.min("mean_sales").alias("min_level"),
        F.max("mean_sales").alias("max_level"),
        F.count("store_size").alias("n_sized"),
        pearson_correlation("mean_sales", "store_size").alias("size_correlation"),
    ]
    by_type = store_stats.groupBy(
        F.lit("type").alias("grain"), segments.store_type_segment().alias("store_type")
    )
    overall = store_stats.agg(
        F.lit("all").alias("grain"), F.lit("all").alias("store_type"), *aggregates
    )
    return by_type.agg(*aggregates).unionByName(overall)


def rank_stores_by_volatility(panel: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank the stores in ``stores`` by coefficient of variation; flag those above the 90th percentile as volatile."""
    store_stats = materialize(
        with_store_attributes(_compute_store_cv(panel), stores, "inner")
    )
    threshold = compute_exact_quantiles(store_stats, [], "cv", {"cv_p90": 0.9}).select(
        "cv_p90"
    )
    ranked = with_rank(
        store_stats,
        [],
        [round_significant_digits("cv").desc(), "store"],
        "cv_rank",
        size="n_stores",
    )
    return join_lookup(ranked, threshold, []).select(
        "store",
        "store_type",
        "mean_sales",
        "std_sales",
        "cv",
        "cv_p90",
        (round_significant_digits("cv") > round_significant_digits("cv_p90")).alias(
            "is_volatile"
        ),
        "cv_rank",
        *_top_and_bottom_five_flags("cv_rank"),
    )
