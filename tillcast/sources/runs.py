"""Run tracking: every training job writes its outputs and metadata under a unique run ID.

    <root>/<area>/runs/<run_id>/   the run's artifacts in the ``reports`` and ``predictions`` output areas
    <root>/<area>/latest/          pointer to the area's latest successful run ID
    <root>/manifests/              one JSON line per manifest write: running, then success or failed
    <root>/history/                one JSON line per successful run and model

Storage is append-only, so a failed or interrupted run leaves earlier results intact.
"""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, is_dataclass
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.filesystem import Folder
from tillcast.sources.published import VersionedFolder
from tillcast.sources.scratch import resolve_output_folder

REPORTS, PREDICTIONS = "reports", "predictions"

_MANIFEST_SCHEMA = """
    write_id bigint, run_id string, job_name string, started_at timestamp_ntz, written_at timestamp_ntz,
    run_status string, areas array<string>, details string
"""
_HISTORY_SCHEMA = """
    run_id string, started_at timestamp_ntz, job_name string, model_name string,
    wmae double, wmape double, coverage_95 double, run_status string
"""
_FORECAST_SCHEMA = "run_id string, model_name string, store bigint, week_end date, horizon int, y_pred double"
_ATTRIBUTION_SCHEMA = """
    run_id string, model_name string, fold int, store bigint, week_end date,
    effects array<struct<feature: string, feature_value: double, effect: double>>
"""


def to_json(value: object) -> str:
    """Serialize a value to single-line JSON, with dataclasses as objects and dates in ISO format."""
    return json.dumps(
        value,
        default=lambda item: asdict(item) if is_dataclass(item) else item.isoformat(),
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """An active run. The job populates ``details`` and ``metrics``, which are saved in the final manifest."""

    root: str
    run_id: str
    job_name: str
    started_at: datetime
    areas: Sequence[str]
    details: dict = field(default_factory=dict)
    metrics: dict[str, dict[str, float | None]] = field(default_factory=dict)

    def folder(self, area: str) -> str:
        """Return the run's output path for the given area."""
        return f"{self.root}/{area}/runs/{self.run_id}"


class RunStore:
    """A store of runs under one root folder. Uses a new scratch folder if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None):
        self._spark = spark
        self.root = resolve_output_folder(spark, root)

    def _folder(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.root}/{name}")

    @contextmanager
    def start(
        self, job_name: str, areas: Sequence[str], settings: Mapping[str, object]
    ) -> Iterator[Run]:
        """Track the enclosed block as a run, updating the ``latest`` pointers only on success."""
        started_at = _utc_now()
        base_id = f"{job_name}_{started_at:%Y%m%d_%H%M%S}"
        candidate_ids = (
            base_id if attempt == 1 else f"{base_id}_{attempt}" for attempt in count(1)
        )
        run_id = next(
            candidate
            for candidate in candidate_ids
            if self._folder("run_ids").claim(candidate)
        )
        run = Run(
            self.root,
            run_id,
            job_name,
            started_at,
            areas,
            {"config_snapshot": dict(settings)},
        )
        self._write_manifest(run, "running")
        try:
            yield run
            self._append_history(run)
        except BaseException as error:
            run.details["error"] = repr(error)
            self._write_manifest(run, "failed")
            raise
        self._write_manifest(run, "success")
        for area in areas:
            with VersionedFolder(
                self._spark, f"{self.root}/{area}/latest"
            ).new_version() as version_path:
                Folder(self._spark, version_path).write_text("run_id.txt", run_id)

    def _write_manifest(self, run: Run, status: str) -> None:
        manifest = {
            **_run_identity_fields(run),
            "write_id": time.time_ns(),
            "written_at": _utc_now(),
            "run_status": status,
            "areas": list(run.areas),
            "details": to_json({**run.details, "metrics_summary": run.metrics}),
        }
        self._folder("manifests").write_text(
            f"{run.run_id}.{status}.json", to_json(manifest) + "\n"
        )

    def _append_history(self, run: Run) -> None:
        run_fields = {**_run_identity_fields(run), "run_status": "success"}
        lines = [
            to_json({**run_fields, "model_name": name, **metrics}) + "\n"
            for name, metrics in run.metrics.items()
        ]
        self._folder("history").write_text(f"{run.run_id}.json", "".join(lines))

    def latest_run_id(self, area: str) -> str | None:
        """Return the ID of the area's latest successful run, or None if there is none."""
        version_paths = VersionedFolder(
            self._spark, f"{self.root}/{area}/latest"
        ).versions()
        return (
            Folder(self._spark, version_paths[-1]).read_text("run_id.txt")
            if version_paths
            else None
        )

    def exists(self) -> bool:
        """Return whether any run has been started under this root."""
        return Folder(self._spark, self.root).has("manifests")

    def log(self, name: str) -> DataFrame:
        """Read a log table: ``run_manifests``, ``run_history``, ``forecast_log`` or ``attribution_log``."""
        file_format, schema, pattern = {
            "run_manifests": ("json", _MANIFEST_SCHEMA, "manifests"),
            "run_history": ("json", _HISTORY_SCHEMA, "history"),
            "forecast_log": (
                "parquet",
                _FORECAST_SCHEMA,
                f"{PREDICTIONS}/runs/*/predictions_long",
            ),
            "attribution_log": (
                "parquet",
                _ATTRIBUTION_SCHEMA,
                f"{REPORTS}/runs/*/attributions",
            ),
        }[name]
        return self._spark.read.load(
            Folder(self._spark, self.root).matching(pattern), file_format, schema
        )


def _run_identity_fields(run: Run) -> dict:
    return {
        "run_id": run.run_id,
        "job_name": run.job_name,
        "started_at": run.started_at,
    }
