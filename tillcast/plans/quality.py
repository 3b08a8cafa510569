"""Data quality checks for the input tables and the time-based split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import LeakageError
from tillcast.operators import validation
from tillcast.operators.features import audit_leakage
from tillcast.operators.panel import build_store_panel
from tillcast.operators.splitting import (
    Timeline,
    hide_validation_labels,
    in_split,
    summarize_windows,
)
from tillcast.settings import FeatureSettings, SplitSettings
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import Tables


def table_contract_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run all contract checks on the four input tables. Strict mode raises a single error listing every failure."""
    report = validation.contract_report(Tables(spark, data_dir).inputs)
    if strict:
        report = materialize(report)
        validation.report_failures(report, strict)
    return report


def holiday_source_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-weeks whose holiday flag in sales (``train``) or requests (``test``) differs from the conditions feed."""
    tables = Tables(spark, data_dir)
    return validation.holiday_mismatches(
        {"train": tables.sales, "test": tables.requests}, tables.conditions
    )


def join_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's grid completeness and whether joining the raw conditions feed would fan out its sales rows."""
    tables = Tables(spark, data_dir)
    return validation.join_integrity(tables.sales, tables.conditions)


def sales_sign_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative, zero and near-zero sales per year before and after the roll-up, which must preserve totals."""
    sales = Tables(spark, data_dir).sales
    return validation.sign_audit(sales, build_store_panel(sales))


def series_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each department's weekly series, distinguishing store closures from single-department gaps."""
    return validation.time_gaps(Tables(spark, data_dir).sales)


def split_timeline(
    spark: SparkSession, data_dir: str, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Summarize the train, tuning, calibration and test windows, and report whether they are ordered and disjoint."""
    tables = Tables(spark, data_dir)
    panel = materialize(build_store_panel(tables.sales).select("store", "week_end"))
    return summarize_windows(panel, tables.requests, Timeline.of(panel, split))


def feature_leakage_audit(
    spark: SparkSession,
    data_dir: str,
    split: SplitSettings = SplitSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Audit lag and rolling features for cross-split leakage, and fail if a train feature depends on validation rows."""
    masked_panel = hide_validation_labels(
        build_store_panel(Tables(spark, data_dir).sales), split
    )
    audit = materialize(audit_leakage(masked_panel, features))
    violations = audit.where(
        in_split("train") & (F.col("n_changed_alone") + F.col("n_changed_visible") > 0)
    )
    if leaking_features := sorted(row.feature for row in violations.collect()):
        raise LeakageError(
            f"These train features depend on validation rows: {', '.join(leaking_features)}"
        )
    return audit
