"""Tests for atomic publishing and idempotent job reruns."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    copy_with_overrides,
    assert_rows,
    assert_same_table,
    week_end_date,
    collect_sorted_rows,
    run_sql,
)
from tillcast.errors import MissingResultsError, SettingsError
from tillcast.plain_sql import load_statements
from tillcast.plans import dashboard, runs
from tillcast.plans.exploration import exploration_report
from tillcast.plans.features import (
    build_prepared_rows,
    prepared_splits_build,
    read_prepared_splits,
)
from tillcast.settings import BacktestSettings, SplitSettings
from tillcast.sources.literals import create_local_df
from tillcast.sources.published import (
    KeyedTable,
    VersionedFolder,
    publish,
    publish_by_run,
    read_by_run,
)
from tillcast.sources.runs import PREDICTIONS, REPORTS, RunStore
from tillcast.sources.scratch import CHECKPOINT_DIR_KEY, get_shared_folder
from tillcast.sources.tables import Tables


def test_failed_write_preserves_published_version(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(MissingResultsError):
        folder.latest()
    publish(spark.range(2), tmp_path)
    with pytest.raises(RuntimeError), folder.new_version() as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise RuntimeError("stopped before the commit")
    assert spark.read.parquet(folder.latest()).count() == 2
    publish(spark.range(3), tmp_path)
    assert spark.read.parquet(folder.latest()).count() == 3


def test_overwriting_one_run_preserves_other_runs(spark, tmp_path):
    schema = "run_id string, value int"
    publish_by_run(
        create_local_df(spark, [("a/é *", 1), ("007", 2), ("7", 3), ("", 4)], schema),
        tmp_path,
    )
    publish_by_run(create_local_df(spark, [("007", 5)], schema), tmp_path)
    assert_rows(
        read_by_run(spark, tmp_path), [("a/é *", 1), ("007", 5), ("7", 3), ("", 4)]
    )


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], compact_every=2)
    expected = {}
    for changes in [{1: "a", 2: "b"}, {2: None}, {3: "c"}, {3: "c"}, {1: "d"}]:
        table.upsert(create_local_df(spark, changes.items(), "key int, value string"))
        expected |= changes
        assert dict(table.read().collect()) == expected
        assert dict(table.last_written().collect()) == changes


def mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(
        context, "folder", f"{path}/application"
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    configured_session = mock_cluster_session(
        {CHECKPOINT_DIR_KEY: "hdfs://host/shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs://host/shared/application"
    with pytest.raises(SettingsError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(mock_cluster_session({}))


def test_run_ids_are_unique_and_latest_pointer_updates_only_on_success(spark, tmp_path):
    run_store = RunStore(spark, tmp_path)
    assert run_store.latest_run_id(REPORTS) is None
    with run_store.start(
        "fit", [REPORTS, PREDICTIONS], {"split": SplitSettings()}
    ) as first_run:
        first_run.metrics["naive"] = {"wmae": 5.0, "wmape": 0.5, "coverage_95": 0.9}
    with run_store.start("fit", [REPORTS], {}) as second_run:
        second_run.metrics["naive"] = {"wmae": 4.0}
        assert (
            runs.run_registry_upsert(spark, tmp_path)
            .where("run_status = 'running'")
            .count()
            == 1
        )
    with pytest.raises(ZeroDivisionError), run_store.start(
        "fit", [REPORTS, PREDICTIONS], {}
    ) as failed_run:
        failed_run.metrics["naive"] = {"wmae": 1.0}
        raise ZeroDivisionError

    pointers = [(PREDICTIONS, first_run.run_id), (REPORTS, second_run.run_id)]
    assert [(area, run_store.latest_run_id(area)) for area, _ in pointers] == pointers
    assert (
        collect_sorted_rows(
            runs.latest_successful_run(spark, tmp_path).select("area", "run_id")
        )
        == pointers
    )
    statuses = dict(
        runs.run_registry_upsert(spark, tmp_path)
        .select("run_id", "run_status")
        .collect()
    )
    assert statuses == {
        first_run.run_id: "success",
        second_run.run_id: "success",
        failed_run.run_id: "failed",
    }
    assert (
        runs.run_listing(spark, tmp_path).where(F.col("area") == REPORTS).count() == 3
    )
    assert collect_sorted_rows(
        runs.run_metric_trend(spark, tmp_path).select("run_number", "wmae_change")
    ) == [(1, None), (2, -1.0)]
    assert (
        runs.run_config_extract(spark, tmp_path).agg(F.max("train_cut")).first()[0]
        == SplitSettings().train_cut
    )


def test_registry_upsert_is_independent_of_write_order_and_batching(
    spark, odd_chain, tmp_path
):
    for batch_id, predicate in enumerate(
        ["write_id % 2 = 0", "write_id % 2 = 0", "write_id % 2 = 1 OR write_id < 9"]
    ):
        batch_dir = copy_with_overrides(
            odd_chain,
            tmp_path / str(batch_id),
            run_manifests=f"FROM run_manifests WHERE {predicate}",
        )
        merged_df = runs.run_registry_upsert(spark, batch_dir, tmp_path / "registry")
    assert_rows(
        merged_df, collect_sorted_rows(runs.run_registry_upsert(spark, odd_chain))
    )


def test_history_append_is_idempotent_and_rewrites_no_files(spark, odd_chain, tmp_path):
    first_df = runs.run_history_append(spark, odd_chain, tmp_path)
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    second_df = runs.run_history_append(spark, odd_chain, tmp_path)
    assert (
        first_df.where("appended").count() > 0
        and second_df.where("appended").count() == 0
    )
    assert_rows(
        second_df.drop("appended"), collect_sorted_rows(first_df.drop("appended"))
    )
    assert file_mtimes == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }


def test_prepared_splits_round_trip_and_are_replaced_on_rerun(
    spark, odd_chain, tmp_path
):
    stored_df = prepared_splits_build(spark, odd_chain, tmp_path)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        build_prepared_rows(Tables(spark, odd_chain), BacktestSettings())
    )

    prepared_splits_build(spark, odd_chain, tmp_path, BacktestSettings(holdout_weeks=3))
    assert read_prepared_splits(spark, tmp_path).count() == stored_df.count()
    summary = json.loads(
        Path(VersionedFolder(spark, tmp_path).latest(), "_summary.json").read_text()
    )
    assert {split["split"]: split["n_weeks"] for split in summary}["val"] == 3


def published_tables(spark, index, folder):
    """Read the published datasets in ``index`` that also have a plain SQL definition, keyed by name."""
    version_dir = VersionedFolder(spark, folder).latest()
    return {
        row.dataset: spark.read.parquet(f"{version_dir}/{row.dataset}")
        for row in index
        if row.dataset in load_statements()
    }


def test_dashboard_uses_latest_successful_run(spark, odd_chain, tmp_path):
    index = dashboard.dashboard_refresh(spark, odd_chain, tmp_path).collect()
    assert {row.run_id for row in index} == {"full/é 1"} and len(
        {row.section for row in index}
    ) == 5
    assert all(row.n_rows > 0 for row in index)
    for name, df in published_tables(spark, index, tmp_path).items():
        run_filter = "true" if name == "run_metric_trend" else "run_id = 'full/é 1'"
        assert_same_table(
            df,
            run_sql(f"FROM ({load_statements()[name]}) WHERE {run_filter}", odd_chain),
        )


def test_missing_results_are_reported_clearly(spark, odd_chain, tmp_path, caplog):
    with pytest.raises(MissingResultsError, match="Run x has no logged forecasts"):
        dashboard.dashboard_refresh(spark, odd_chain, run_id="x")
    no_success_dir = copy_with_overrides(
        odd_chain,
        tmp_path,
        run_manifests="FROM run_manifests WHERE run_status <> 'success'",
    )
    with pytest.raises(MissingResultsError, match="No successful run"):
        dashboard.dashboard_refresh(spark, no_success_dir)
    assert (
        dashboard.latest_series_view(spark, no_success_dir).count() == 0
        and "No successful run" in caplog.text
    )
    assert dashboard.forecast_submission_export(spark, no_success_dir).count() == 0


def test_series_view_filters_preserve_prediction_intervals(spark, odd_chain):
    unfiltered_df = dashboard.latest_series_view(spark, odd_chain)
    filtered_df = dashboard.latest_series_view(
        spark,
        odd_chain,
        store=2,
        first_week=week_end_date(3),
        last_week=week_end_date(9),
    )
    assert filtered_df.count() == 7
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        unfiltered_df.where("store = 2").where(
            F.col("week_end").between(week_end_date(3), week_end_date(9))
        )
    )


def test_export_writes_csv_to_run_directory(spark, sample, tmp_path):
    exported_df = dashboard.forecast_submission_export(spark, sample, tmp_path)
    export_dir = VersionedFolder(
        spark, tmp_path / PREDICTIONS / "runs" / exported_df.first().run_id / "export"
    ).latest()
    stored_df = spark.read.csv(export_dir, header=True, inferSchema=True)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        exported_df.select("store", "week_end", "forecast")
    )
