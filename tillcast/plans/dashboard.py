"""Reporting jobs for a single run: dashboard datasets and the forecast export. These jobs do not train models."""

import logging
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import STORE_WEEK_KEYS
from tillcast.errors import MissingResultsError
from tillcast.functions.metrics import HOLIDAY_WEIGHT
from tillcast.operators import attributions, conformal, evaluation, run_log
from tillcast.operators.panel import build_store_panel, store_weeks
from tillcast.operators.splitting import Timeline
from tillcast.settings import SplitSettings
from tillcast.sources.csv_files import write_csv
from tillcast.sources.published import VersionedFolder, publish_datasets
from tillcast.sources.runs import PREDICTIONS
from tillcast.sources.scratch import materialize, resolve_output_folder
from tillcast.sources.tables import Tables

log = logging.getLogger(__name__)

VIEW_MODELS = ("naive", "random_forest", "boosted_trees", "boosted_trees_tuned")
MAIN_MODEL = "boosted_trees_tuned"

_NO_RUN_MESSAGE = (
    "No successful run has written predictions yet. Run end_to_end_forecast_run first."
)


def _filter_by_run(df: DataFrame, run_id: str | None) -> DataFrame:
    return df.where(F.col("run_id") == F.lit(run_id))


def latest_series_view(
    spark: SparkSession,
    data_dir: str,
    runs_dir: str | None = None,
    run_id: str | None = None,
    store: int | None = None,
    first_week: date | None = None,
    last_week: date | None = None,
    main_model: str = MAIN_MODEL,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Return a run's store-weeks with actual sales, each model's forecast and the main model's 95% prediction interval.

    Defaults to all rows of the latest successful run. If there is none, logs a warning and returns an empty view.
    Store and date filters do not apply to the calibration data, so they do not affect the interval.
    """
    tables = Tables(spark, data_dir, runs_dir)
    run_id = run_id or run_log.latest_run_id(tables.manifests, PREDICTIONS)
    if run_id is None:
        log.warning(_NO_RUN_MESSAGE)
    forecasts = _filter_by_run(tables.forecast_log, run_id)
    panel = materialize(build_store_panel(tables.sales))
    interval_widths = conformal.calibrate(
        forecasts.where(F.col("model_name") == main_model),
        panel,
        Timeline.of(panel, split),
    )
    if store is not None:
        forecasts = forecasts.where(F.col("store") == store)
    if first_week:
        forecasts = forecasts.where(F.col("week_end") >= first_week)
    if last_week:
        forecasts = forecasts.where(F.col("week_end") <= last_week)
    return conformal.series_view(
        forecasts,
        panel,
        interval_widths,
        list(dict.fromkeys([*VIEW_MODELS, main_model])),
        main_model,
    )


def forecast_submission_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """Export a CSV of forecasts for every requested store-week, using the best model of the latest successful run."""
    tables = Tables(spark, data_dir, runs_dir)
    run_id = run_log.latest_run_id(tables.manifests, PREDICTIONS)
    forecasts = _filter_by_run(tables.forecast_log, run_id)
    best_model = evaluation.select_best_model(
        evaluation.score(forecasts, build_store_panel(tables.sales))
    )

    point_forecasts = evaluation.get_point_forecasts(
        forecasts.where(F.col("model_name") == F.lit(best_model))
    )
    id_cols = [
        F.lit(run_id).cast("string").alias("run_id"),
        F.lit(best_model).cast("string").alias("model_name"),
    ]
    requested_forecasts = store_weeks(tables.requests).join(
        point_forecasts, STORE_WEEK_KEYS, "left"
    )
    submission = requested_forecasts.select(
        *STORE_WEEK_KEYS, *id_cols, F.col("y_pred").alias("forecast")
    )
    if best_model is None:
        log.warning(
            "Nothing was exported: no successful run has forecasts that can be scored."
        )
        return submission.where(F.lit(False))

    submission = materialize(submission)
    run_dir = f"{resolve_output_folder(spark, out_dir)}/{PREDICTIONS}/runs/{quote(run_id, safe='')}"
    with VersionedFolder(spark, f"{run_dir}/export").new_version() as version_dir:
        write_csv(submission.select(*STORE_WEEK_KEYS, "forecast"), version_dir)
    return submission


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs_dir: str | None = None,
    run_id: str | None = None,
    split: SplitSettings = SplitSettings(),
    holiday_weight: float = HOLIDAY_WEIGHT,
) -> DataFrame:
    """Publish a run's datasets for the five dashboard tabs, defaulting to the latest successful run.

    Returns one row per dataset. If the run has no forecasts that can be scored, the job fails and leaves the
    previous refresh in place. Attributions are optional: if missing, their tab is empty and a warning is logged.
    """
    tables = Tables(spark, data_dir, runs_dir)
    run_id = run_id or run_log.latest_run_id(tables.manifests, PREDICTIONS)
    if run_id is None:
        raise MissingResultsError(_NO_RUN_MESSAGE)
    forecasts = _filter_by_run(tables.forecast_log, run_id)
    run_attributions = _filter_by_run(tables.attribution_log, run_id)
    if forecasts.isEmpty():
        raise MissingResultsError(
            f"Run {run_id} has no logged forecasts. Rerun it or choose another run."
        )
    panel = materialize(build_store_panel(tables.sales))
    comparison = materialize(
        evaluation.compare_models(evaluation.score(forecasts, panel, holiday_weight))
    )
    if comparison.isEmpty():
        raise MissingResultsError(
            f"No forecast of run {run_id} has actual sales to score it by. Choose another run."
        )
    attribution_entries = materialize(attributions.entries_of(run_attributions))
    if attribution_entries.isEmpty():
        log.warning(
            "Run %s logged no attributions, so its feature importance is empty.", run_id
        )

    interval_widths = materialize(
        conformal.calibrate(forecasts, panel, Timeline.of(panel, split))
    )
    has_tuned_model = not interval_widths.where(
        F.col("model_name") == MAIN_MODEL
    ).isEmpty()
    main_model = (
        MAIN_MODEL
        if has_tuned_model
        else MAIN_MODEL.removesuffix(evaluation.TUNED_SUFFIX)
    )

    def compute_error_breakdown() -> DataFrame:
        enriched_panel = evaluation.with_slice_attributes(
            panel, tables.conditions, tables.stores, split
        )
        return evaluation.compute_slice_metrics(
            evaluation.score(forecasts, enriched_panel, holiday_weight)
        )

    tabs = {
        "models": {
            "model_comparison": lambda: comparison,
            "tuning_before_after": lambda: evaluation.compare_tuned_models(
                forecasts, panel, holiday_weight
            ),
            "run_metric_trend": lambda: run_log.metric_trend(tables.history),
        },
        "series": {
            "series_view": lambda: conformal.series_view(
                forecasts, panel, interval_widths, evaluation.MODELS, main_model
            )
        },
        "errors": {"error_breakdown": compute_error_breakdown},
        "features": {
            "feature_importance": lambda: attributions.global_importance(
                attribution_entries
            ),
            "feature_dependence": lambda: attributions.dependence(attribution_entries),
            "importance_stability": lambda: attributions.rank_stability(
                attribution_entries
            ),
        },
        "intervals": {
            "conformal_coverage": lambda: conformal.coverage(
                forecasts, panel, interval_widths, split
            )
        },
    }
    return publish_datasets(spark, tabs, out_dir).select(
        F.lit(run_id).alias("run_id"), "*"
    )
