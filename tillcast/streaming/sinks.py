"""Helpers for writing a stream to a table with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writer: DataStreamWriter, out_dir: str) -> None:
    """Process all available files, checkpointing progress and state under ``out_dir``."""
    writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def process_available_updates(
    agg_df: DataFrame, process_batch: Callable[[DataFrame], None], out_dir: str
) -> None:
    """Call ``process_batch`` with the updated rows of a streaming aggregation for each micro-batch.

    The rows hold full totals rather than increments, so replaying a batch after a restart is idempotent.
    """
    run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df)
        ),
        out_dir,
    )
