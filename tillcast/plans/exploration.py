"""Exploratory data analysis jobs: individual reports and a combined report."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.segments import store_type_segment
from tillcast.operators import profiling, sales_patterns, seasonality, validation
from tillcast.operators.combining import join_lookup
from tillcast.operators.panel import build_store_panel
from tillcast.sources.published import publish_datasets
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import Tables

# Clipping bounds, quartiles and the 90th percentile, in thousandths.
QUANTILES_PER_MILLE = (5, 250, 500, 750, 900, 995)


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_store_panel(Tables(spark, data_dir).sales)


def _get_inputs_by_name(tables: Tables) -> dict[str, DataFrame]:
    return {contract.table: df for contract, df in tables.inputs.items()}


def _load_sales_factors(tables: Tables) -> DataFrame:
    return sales_patterns.with_sales_factors(
        build_store_panel(tables.sales), tables.conditions, tables.stores
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, date range, store count and exact duplicates of the four input tables."""
    return profiling.profile_tables(_get_inputs_by_name(Tables(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and percentages for input columns that have missing values."""
    return profiling.count_nulls(_get_inputs_by_name(Tables(spark, data_dir)))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for store-week sales, their lags and the external conditions."""
    return profiling.describe(
        materialize(_load_sales_factors(Tables(spark, data_dir))),
        sales_patterns.SUMMARY_COLUMNS,
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales, lags, store size, macro indicators and holidays, ranked by correlation with sales."""
    return profiling.correlations(
        _load_sales_factors(Tables(spark, data_dir)),
        sales_patterns.CORRELATION_COLUMNS,
        "y",
    )


def weekly_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores missing each promotion and index value per week, to detect a late or broken feed."""
    return profiling.count_missing_by_week(Tables(spark, data_dir).conditions)


def monthly_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly missing-value rate of each promotion and index column."""
    return profiling.compute_monthly_missing_rates(Tables(spark, data_dir).conditions)


def condition_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each promotion column is first populated, and how many stores and weeks lack index values."""
    return profiling.audit_missing_values(Tables(spark, data_dir).conditions)


def sales_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of raw department sales, returns only, and store-week sales."""
    sales = Tables(spark, data_dir).sales
    return sales_patterns.compute_sales_histograms(
        sales, materialize(build_store_panel(sales).select("y"))
    )


def sales_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for store-week sales by holiday and store type, and store volatility by type."""
    tables = Tables(spark, data_dir)
    return sales_patterns.compute_sales_box_plots(
        materialize(build_store_panel(tables.sales)), tables.stores
    )


def dept_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of sales by department: totals, ranks and cumulative shares."""
    return sales_patterns.compute_dept_concentration(Tables(spark, data_dir).sales)


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store-week sales across regular weeks, holiday weeks and each named holiday."""
    return sales_patterns.compare_holiday_sales(_load_panel(spark, data_dir))


def markdown_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store-week sales with and without a promotion, from the start of the campaign."""
    tables = Tables(spark, data_dir)
    return sales_patterns.compare_promotion_sales(
        build_store_panel(tables.sales), tables.conditions
    )


def markdown_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for sales with and without a promotion, to check if outliers drive the difference."""
    tables = Tables(spark, data_dir)
    return sales_patterns.compute_promotion_box_plots(
        build_store_panel(tables.sales), tables.conditions
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean store-week sales per calendar month."""
    return sales_patterns.compute_monthly_trend(_load_panel(spark, data_dir))


def weekly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chain-wide weekly sales with the holiday calendar, which does not flag the December peak."""
    tables = Tables(spark, data_dir)
    return sales_patterns.compute_weekly_profile(
        build_store_panel(tables.sales), tables.holiday_weeks
    )


def store_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by mean and total sales, labeling the top and bottom five and the fast and slow movers."""
    return sales_patterns.rank_stores_by_sales(_load_panel(spark, data_dir))


def store_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stores' mean weekly sales by store type, and how well store size explains them."""
    tables = Tables(spark, data_dir)
    return sales_patterns.summarize_store_types(
        build_store_panel(tables.sales), tables.stores
    )


def store_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by weekly sales volatility to identify the hardest and easiest to forecast."""
    tables = Tables(spark, data_dir)
    return sales_patterns.rank_stores_by_volatility(
        build_store_panel(tables.sales), tables.stores
    )


def weekly_grid_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each store's sales to a complete weekly grid, linearly interpolating missing weeks."""
    return seasonality.resample_weekly(_load_panel(spark, data_dir))


def store_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 60
) -> DataFrame:
    """Compute the autocorrelation of each store's weekly sales, to validate the choice of lags."""
    return seasonality.compute_autocorrelation(_load_panel(spark, data_dir), max_lag)


def store_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's weekly sales into trend, yearly seasonality and residual."""
    return seasonality.decompose_store_sales(_load_panel(spark, data_dir))


def chain_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose chain-wide weekly sales into short-term and quarterly trends, seasonality and residual."""
    return seasonality.decompose_chain_sales(_load_panel(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and clipping bounds of raw department sales per store type, without a sort."""
    tables = Tables(spark, data_dir)
    sales_with_type = join_lookup(
        tables.sales, tables.stores.select("store", "store_type"), ["store"]
    )
    segmented_sales = sales_with_type.withColumn("store_type", store_type_segment())
    return profiling.estimate_quantiles(
        segmented_sales, "store_type", "weekly_sales", QUANTILES_PER_MILLE
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active stores, departments and series, per month and overall."""
    return profiling.estimate_series_counts(Tables(spark, data_dir).sales)


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate and aggregate the inputs once, publish all exploration tables together, and return one row per table."""
    tables = Tables(spark, data_dir)
    sales = tables.sales
    conditions = tables.conditions
    stores = tables.stores
    checks = materialize(validation.contract_report(tables.inputs))
    validation.report_failures(checks, strict)
    panel = materialize(build_store_panel(sales))
    factors = materialize(sales_patterns.with_sales_factors(panel, conditions, stores))
    sections = {
        "data_health": {
            "table_contract_report": lambda: checks,
            "dataset_overview": lambda: profiling.profile_tables(
                _get_inputs_by_name(tables)
            ),
            "null_profile": lambda: profiling.count_nulls(_get_inputs_by_name(tables)),
            "sales_sign_audit": lambda: validation.sign_audit(sales, panel),
            "monthly_missing_rates": lambda: profiling.compute_monthly_missing_rates(
                conditions
            ),
            "condition_missing_audit": lambda: profiling.audit_missing_values(
                conditions
            ),
        },
        "distributions": {
            "numeric_describe": lambda: profiling.describe(
                factors, sales_patterns.SUMMARY_COLUMNS
            ),
            "sales_histograms": lambda: sales_patterns.compute_sales_histograms(
                sales, panel
            ),
            "sales_box_plots": lambda: sales_patterns.compute_sales_box_plots(
                panel, stores
            ),
            "dept_pareto": lambda: sales_patterns.compute_dept_concentration(sales),
        },
        "volatility": {
            "store_volatility": lambda: sales_patterns.rank_stores_by_volatility(
                panel, stores
            ),
            "store_sales_ranking": lambda: sales_patterns.rank_stores_by_sales(panel),
        },
        "holidays": {
            "holiday_effect": lambda: sales_patterns.compare_holiday_sales(panel),
            "weekly_sales_profile": lambda: sales_patterns.compute_weekly_profile(
                panel, tables.holiday_weeks
            ),
        },
        "promotions": {
            "markdown_effect": lambda: sales_patterns.compare_promotion_sales(
                panel, conditions
            ),
            "markdown_box_plots": lambda: sales_patterns.compute_promotion_box_plots(
                panel, conditions
            ),
        },
        "seasonality": {
            "monthly_sales_trend": lambda: sales_patterns.compute_monthly_trend(panel),
            "chain_decomposition": lambda: seasonality.decompose_chain_sales(panel),
            "store_seasonal_decomposition": lambda: seasonality.decompose_store_sales(
                panel
            ),
            "store_autocorrelation": lambda: seasonality.compute_autocorrelation(panel),
        },
        "correlations": {
            "correlation_matrix": lambda: profiling.correlations(
                factors, sales_patterns.CORRELATION_COLUMNS, "y"
            ),
            "store_type_summary": lambda: sales_patterns.summarize_store_types(
                panel, stores
            ),
        },
    }
    return publish_datasets(spark, sections, out_dir)
