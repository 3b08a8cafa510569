"""Conformal prediction intervals for logged forecasts, calibrated on the later part of the validation window."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import RUN_MODEL_KEYS, STORE_WEEK_KEYS
from tillcast.functions.segments import horizon_group
from tillcast.operators import conformal
from tillcast.operators.conformal import LEVEL
from tillcast.operators.evaluation import get_point_forecasts, with_actuals
from tillcast.operators.panel import build_store_panel
from tillcast.operators.splitting import Timeline
from tillcast.settings import SplitSettings
from tillcast.sources.published import publish_by_run
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import Tables


def _load_interval_inputs(
    tables: Tables, split: SplitSettings
) -> tuple[DataFrame, DataFrame, Timeline]:
    panel = materialize(build_store_panel(tables.sales))
    return tables.forecast_log, panel, Timeline.of(panel, split)


def conformal_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    level: float = LEVEL,
) -> DataFrame:
    """Publish each run's logged forecasts with actual sales and prediction intervals."""
    forecast_log, panel, timeline = _load_interval_inputs(
        Tables(spark, data_dir, runs_dir), split
    )
    forecasts = with_actuals(get_point_forecasts(forecast_log), panel, "left")
    half_widths = conformal.calibrate(forecast_log, panel, timeline, level)
    intervals = conformal.with_intervals(
        forecasts.select(*RUN_MODEL_KEYS, *STORE_WEEK_KEYS, "y_true", "y_pred"),
        half_widths,
    )
    return publish_by_run(intervals, out_dir)


def conformal_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    level: float = LEVEL,
) -> DataFrame:
    """Publish each run's empirical coverage and interval width: overall, by horizon and by history."""
    forecast_log, panel, timeline = _load_interval_inputs(
        Tables(spark, data_dir, runs_dir), split
    )
    half_widths = conformal.calibrate(forecast_log, panel, timeline, level)
    return publish_by_run(
        conformal.coverage(forecast_log, panel, half_widths, split, level), out_dir
    )


def conformal_quantiles_by_store(
    spark: SparkSession,
    data_dir: str,
    runs_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    level: float = LEVEL,
) -> DataFrame:
    """Compute per-store half-widths, so that large or volatile stores get wider intervals than the pooled one."""
    forecast_log, panel, timeline = _load_interval_inputs(
        Tables(spark, data_dir, runs_dir), split
    )
    return conformal.store_half_widths(
        forecast_log, conformal.calibration_errors(forecast_log, panel, timeline), level
    )


def approx_conformal_quantiles(
    spark: SparkSession,
    data_dir: str,
    runs_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    level: float = LEVEL,
) -> DataFrame:
    """Estimate half-widths per model and horizon group in one pass. They may be slightly wide, but never too narrow."""
    errors = conformal.calibration_errors(
        *_load_interval_inputs(Tables(spark, data_dir, runs_dir), split)
    )
    segmented_errors = errors.withColumn("horizon_group", horizon_group())
    return conformal.sketched_half_widths(
        segmented_errors, [*RUN_MODEL_KEYS, "horizon_group"], level
    )
