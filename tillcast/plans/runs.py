"""Run tracking jobs: run state, settings, latest-run pointers and metric history.

``data_dir`` either contains the ``run_manifests`` and ``run_history`` tables or is the training jobs' output folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import run_log
from tillcast.sources.published import VersionedFolder, publish, write_tables
from tillcast.sources.scratch import materialize_with_counts
from tillcast.sources.tables import Tables


def run_registry_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of manifest writes into the run registry, and return each run's current state.

    Each registry version is committed with the IDs of the writes it added. Replays are therefore
    idempotent, and the result does not depend on the order or batching of the writes.
    """
    writes = Tables(spark, data_dir).manifests.drop("areas", "details")
    registry = VersionedFolder(spark, out_dir)
    existing_states = None
    if registry.versions():
        existing_states = spark.read.parquet(f"{registry.latest()}/runs")
        new_writes = writes.join(
            registry.read_appended("write_id bigint", "write_ids"),
            "write_id",
            "left_anti",
        )
        writes, n_new_writes = materialize_with_counts(new_writes, F.count("*"))
        if not n_new_writes:
            return run_log.registry_view(existing_states)
    registry_tables = {
        "runs": run_log.run_states(writes, existing_states),
        "write_ids": writes.select("write_id"),
    }
    with registry.new_version() as version_dir:
        return run_log.registry_view(write_tables(registry_tables, version_dir)["runs"])


def run_history_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the metrics of newly finished runs to the stored history, and return the full history.

    The history is initialized from ``run_history`` and is append-only. No run is appended twice;
    ``appended`` flags the rows added by this call.
    """
    tables = Tables(spark, data_dir)
    history_folder = VersionedFolder(spark, out_dir)
    if not history_folder.versions():
        publish(tables.history, history_folder.path)
    existing_rows = history_folder.read_appended(tables.history.schema)
    new_rows, n_new_rows = materialize_with_counts(
        run_log.new_history_rows(tables.manifests, existing_rows), F.count("*")
    )
    if n_new_rows:
        publish(new_rows, history_folder.path)
    return existing_rows.withColumn("appended", F.lit(False)).unionByName(
        new_rows.withColumn("appended", F.lit(True))
    )


def run_config_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's settings from its latest JSON manifest, so that results can be traced to parameters."""
    return run_log.run_settings(Tables(spark, data_dir).manifests)


def latest_successful_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a pointer to the latest successful run for each output area."""
    return publish(run_log.latest_runs(Tables(spark, data_dir).manifests), out_dir)


def run_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs of each output area in descending name order, excluding malformed run names."""
    return run_log.list_runs(Tables(spark, data_dir).manifests)


def run_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each model's error metrics between consecutive successful runs."""
    return run_log.metric_trend(Tables(spark, data_dir).history)
