"""Streaming updates of each store's latest economic indices from the conditions feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import ECONOMIC_INDEX_COLUMNS
from tillcast.sources.published import KeyedTable
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.tables import Tables
from tillcast.streaming.sinks import process_available_updates


def latest_indices(conditions_df: DataFrame) -> DataFrame:
    """Return each store's last week and the latest non-null value of each index, with its week and age in days."""
    last_week = F.max("week_end")
    agg_exprs = [last_week.alias("last_week")]
    for name in ECONOMIC_INDEX_COLUMNS:
        published_week = F.when(F.col(name).isNotNull(), F.col("week_end"))
        agg_exprs += [
            F.max_by(name, published_week).alias(name),
            F.max(published_week).alias(f"{name}_week"),
            F.datediff(last_week, F.max(published_week)).alias(f"{name}_age_days"),
        ]
    return conditions_df.groupBy("store").agg(*agg_exprs)


def stream_latest_macro(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest indices per store. Nulls and out-of-order rows never overwrite a more recent value."""
    out_dir = resolve_output_folder(spark, out_dir)
    latest_df = latest_indices(
        Tables(spark, data_dir).stream("store_conditions", files_per_batch)
    )
    table = KeyedTable(spark, f"{out_dir}/latest_indices", ["store"])
    process_available_updates(latest_df, table.upsert, out_dir)
    return table.read(latest_df.schema)
