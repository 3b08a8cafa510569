"""Checkpoints and scratch folders on shared storage, so intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillcast.errors import SettingsError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and str(PurePosixPath(urlparse(configured_dir).path)) not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _create_local_folder(sc.master))
    return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise SettingsError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="tillcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint folder."""
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path for temporary output."""
    return str(out_dir) if out_dir else new_scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so downstream steps do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_counts(
    df: DataFrame, *count_exprs: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Checkpoint ``df`` and evaluate the ``count_exprs`` aggregates in the same pass. Null results become 0."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(
            observation, *(expr.alias(str(i)) for i, expr in enumerate(count_exprs))
        )
    )
    metrics = observation.get
    return checkpointed_df, *(metrics[str(i)] or 0 for i in range(len(count_exprs)))
