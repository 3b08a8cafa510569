"""Streaming aggregation of store-week sales totals and forecast accuracy.

Adjustments can arrive months late and must never be dropped, so there is no watermark. The state is one small
row per store-week, held in the RocksDB state store when using the library's own Spark session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import RUN_MODEL_KEYS, STORE_WEEK_KEYS
from tillcast.functions.money import rounded_total
from tillcast.operators.evaluation import score, weekly_accuracy
from tillcast.operators.panel import (
    any_holiday,
    build_store_panel,
    collect_distinct_weeks,
)
from tillcast.sources.published import KeyedTable
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.tables import Tables
from tillcast.streaming.sinks import process_available_updates

# Rows loaded more than this many days after week_end count as late.
ON_TIME_DAYS = 7


def stream_store_week_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert sales totals and late-arriving row counts for every store-week with new sales rows."""
    out_dir = resolve_output_folder(spark, out_dir)
    sales_df = Tables(spark, data_dir).stream("dept_sales", files_per_batch)
    totals_df = sales_df.groupBy(*STORE_WEEK_KEYS).agg(
        rounded_total(F.col("weekly_sales")).alias("weekly_sales"),
        any_holiday().alias("is_holiday"),
        F.count("*").alias("n_rows"),
        F.count_if(
            F.datediff(F.col("loaded_at").cast("date"), "week_end") > ON_TIME_DAYS
        ).alias("n_late"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    table = KeyedTable(spark, f"{out_dir}/store_weeks", STORE_WEEK_KEYS)
    process_available_updates(totals_df, table.upsert, out_dir)
    return table.read(totals_df.schema)


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each logged model's weekly accuracy, recomputing a week whenever new rows arrive for it.

    Each affected week is rescored from the full totals of all its stores.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    panel_df = build_store_panel(tables.stream("dept_sales", files_per_batch))
    actuals_table = KeyedTable(spark, f"{out_dir}/store_weeks", STORE_WEEK_KEYS)
    accuracy_table = KeyedTable(
        spark, f"{out_dir}/weekly_accuracy", [*RUN_MODEL_KEYS, "week_end"]
    )

    def compute_weekly_accuracy() -> DataFrame:
        return weekly_accuracy(
            score(tables.forecast_log, actuals_table.read(panel_df.schema))
        )

    def upsert_batch(updates_df: DataFrame) -> None:
        affected_weeks = collect_distinct_weeks(actuals_table.upsert(updates_df))
        accuracy_table.upsert(
            compute_weekly_accuracy().where(F.col("week_end").isin(affected_weeks))
        )

    process_available_updates(panel_df, upsert_batch, out_dir)
    return accuracy_table.read(compute_weekly_accuracy().schema)
