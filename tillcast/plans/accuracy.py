"""Accuracy metrics for logged forecasts. All runs are included, even failed ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import RUN_MODEL_KEYS
from tillcast.errors import SettingsError
from tillcast.functions.metrics import HOLIDAY_WEIGHT
from tillcast.functions.series import series_window
from tillcast.operators import evaluation
from tillcast.operators.panel import build_store_panel
from tillcast.operators.splitting import is_train
from tillcast.settings import SplitSettings
from tillcast.sources.published import publish_by_run
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import Tables


def _load_log_and_panel(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.forecast_log, build_store_panel(tables.sales)


def _score_forecasts(
    tables: Tables, holiday_weight: float = HOLIDAY_WEIGHT
) -> DataFrame:
    return evaluation.score(*_load_log_and_panel(tables), holiday_weight)


def forecast_metrics_by_horizon(
    spark: SparkSession,
    data_dir: str,
    runs_dir: str | None = None,
    holiday_weight: float = HOLIDAY_WEIGHT,
) -> DataFrame:
    """Compute all error metrics per run and model, both by horizon and pooled across horizons."""
    return evaluation.compute_horizon_metrics(
        _score_forecasts(Tables(spark, data_dir, runs_dir), holiday_weight),
        RUN_MODEL_KEYS,
    )


def best_horizon_per_model(
    spark: SparkSession,
    data_dir: str,
    runs_dir: str | None = None,
    holiday_weight: float = HOLIDAY_WEIGHT,
) -> DataFrame:
    """Find each model's best horizon per metric and its improvement over the model's average."""
    return evaluation.find_best_horizons(
        _score_forecasts(Tables(spark, data_dir, runs_dir), holiday_weight)
    )


def chain_total_pivot(
    spark: SparkSession, data_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Compute chain-wide weekly totals of actual sales and forecasts, pivoted by model."""
    return evaluation.compute_chain_totals(
        *_load_log_and_panel(Tables(spark, data_dir, runs_dir))
    )


def chain_total_wape(
    spark: SparkSession, data_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Compare each model's WAPE on chain-wide weekly totals with its store-level WAPE."""
    return evaluation.compute_chain_wape(
        _score_forecasts(Tables(spark, data_dir, runs_dir))
    )


def tuning_before_after(
    spark: SparkSession,
    data_dir: str,
    runs_dir: str | None = None,
    holiday_weight: float = HOLIDAY_WEIGHT,
) -> DataFrame:
    """Compare each tuned model's error metrics with its untuned version's on the same store-weeks."""
    return evaluation.compare_tuned_models(
        *_load_log_and_panel(Tables(spark, data_dir, runs_dir)), holiday_weight
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs_dir: str | None = None,
    holiday_weight: float = HOLIDAY_WEIGHT,
) -> DataFrame:
    """Publish each run's model metrics by holiday segment and horizon group, with the naive baseline first."""
    return publish_by_run(
        evaluation.compare_models(
            _score_forecasts(Tables(spark, data_dir, runs_dir), holiday_weight)
        ),
        out_dir,
    )


def error_breakdown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    holiday_weight: float = HOLIDAY_WEIGHT,
) -> DataFrame:
    """Publish each run's error metrics by horizon, sales velocity, promotion, history, store type, holiday and size."""
    tables = Tables(spark, data_dir, runs_dir)
    panel = materialize(build_store_panel(tables.sales))
    enriched_panel = evaluation.with_slice_attributes(
        panel, tables.conditions, tables.stores, split
    )
    return publish_by_run(
        evaluation.compute_slice_metrics(
            evaluation.score(tables.forecast_log, enriched_panel, holiday_weight)
        ),
        out_dir,
    )


def model_evaluation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs_dir: str | None = None,
    run_ids: Sequence[str] | None = None,
    holiday_weights: Sequence[float] = (1, 5),
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Rank each run's models against the naive baseline on the same store-weeks, for each holiday weight.

    Evaluates the runs in ``run_ids``, or all runs by default. Writes a JSON report per run with error metrics
    overall, by horizon, by holiday and for new stores, overwriting only that run's previous report.
    """
    if not holiday_weights or min(holiday_weights) <= 0:
        raise SettingsError(
            "Give at least one holiday weight, and only weights above 0."
        )
    forecast_log, panel = _load_log_and_panel(Tables(spark, data_dir, runs_dir))
    forecasts = (
        forecast_log
        if run_ids is None
        else forecast_log.where(F.col("run_id").isin(list(run_ids)))
    )
    enriched_panel = panel.withColumn(
        "has_history", F.bool_or(is_train(split)).over(series_window())
    )
    error_sums = materialize(
        evaluation.sum_errors_on_common_rows(forecasts, enriched_panel, holiday_weights)
    )
    publish_by_run(evaluation.build_metrics_report(error_sums), out_dir, "json")
    return evaluation.rank_models(error_sums)
