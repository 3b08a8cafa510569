"""Streaming job that scores uploaded rows."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import STORE_WEEK_KEYS
from tillcast.operators.scoring import score_by_formula, with_change_on_last_year
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.tables import Tables
from tillcast.streaming.sinks import run_available_now


def stream_upload_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new row exactly once, with its formula-based forecast and year-over-year change."""
    out_dir = resolve_output_folder(spark, out_dir)
    uploads_df = Tables(spark, data_dir).stream("scoring_uploads", files_per_batch)
    scored_df = with_change_on_last_year(score_by_formula(uploads_df)).select(
        "row_id",
        "upload_id",
        *STORE_WEEK_KEYS,
        "scored_by",
        "predicted_sales",
        "percent_vs_last_year",
    )
    run_available_now(
        scored_df.writeStream.format("parquet").option("path", f"{out_dir}/scored"),
        out_dir,
    )
    return spark.read.schema(scored_df.schema).parquet(f"{out_dir}/scored")
