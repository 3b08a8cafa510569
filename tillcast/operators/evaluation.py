"""Scoring logged forecasts against actual sales.

*Scored rows* are forecasts joined to their store-week's actual sales, with the error terms from
``functions.metrics``. Reports pre-aggregate these terms at their finest grain, so the number of slices does
not multiply the rows that are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import RUN_MODEL_KEYS, STORE_WEEK_KEYS
from tillcast.functions import segments
from tillcast.functions.metrics import (
    HOLIDAY_WEIGHT,
    METRICS,
    metric_aggregates,
    error_terms,
    metric,
    sum_error_terms,
)
from tillcast.functions.money import rounded_total
from tillcast.functions.statistics import round_significant_digits
from tillcast.operators.combining import (
    explode_labelled_rows,
    join_lookup,
    explode_segments,
    spread,
)
from tillcast.operators.ordering import with_rank, with_tolerant_rank
from tillcast.operators.panel import with_conditions, with_store_attributes
from tillcast.operators.splitting import is_train
from tillcast.settings import SplitSettings
from tillcast.sources.scratch import materialize

BASELINE_MODEL = "naive"
TUNED_SUFFIX = "_tuned"
MODELS = (
    BASELINE_MODEL,
    "decision_tree",
    "random_forest",
    "adaboost",
    "boosted_trees",
    "boosted_trees_tuned",
)
HORIZON_METRICS = ("mae", "rmse", "wape", "wmae")


def get_point_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the deduplicated non-null forecasts. Rows with the same key are assumed to be identical.

    A large log is repartitioned by store-week, and the join with actual sales reuses that partitioning.
    """
    return (
        spread(forecast_log, STORE_WEEK_KEYS)
        .where(F.col("y_pred").isNotNull())
        .dropDuplicates([*RUN_MODEL_KEYS, *STORE_WEEK_KEYS])
    )


def with_actuals(
    forecasts: DataFrame, panel: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join forecasts to the panel on store-week, renaming its ``y`` to ``y_true``."""
    return forecasts.join(panel.withColumnRenamed("y", "y_true"), STORE_WEEK_KEYS, how)


def score(
    forecast_log: DataFrame, panel: DataFrame, holiday_weight: float = HOLIDAY_WEIGHT
) -> DataFrame:
    """Join logged forecasts to actual sales and add the error terms."""
    return with_actuals(get_point_forecasts(forecast_log), panel).withColumns(
        error_terms(holiday_weight)
    )


def compute_horizon_metrics(
    scored: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute metrics per group and horizon, plus a ``pooled`` row across all horizons as horizon 0."""
    error_sums = scored.groupBy(*keys, "horizon").agg(*sum_error_terms())
    rollup = error_sums.groupingSets(
        [[*keys, "horizon"], list(keys)], *keys, "horizon"
    ).agg((F.grouping("horizon") == 1).alias("pooled"), *metric_aggregates(*metrics))
    return rollup.select(
        *keys, "pooled", F.zeroifnull("horizon").alias("horizon"), "n", *metrics
    )


def find_best_horizons(
    scored: DataFrame, metrics: Sequence[str] = HORIZON_METRICS
) -> DataFrame:
    """Find the lowest-error horizon per model and metric, and compare its error with the mean across horizons."""
    per_horizon = scored.groupBy(*RUN_MODEL_KEYS, "horizon").agg(
        *metric_aggregates(*metrics)
    )
    metric_values = per_horizon.unpivot(
        [*RUN_MODEL_KEYS, "horizon"], list(metrics), "metric", "value"
    )
    return (
        metric_values.where(F.col("value").isNotNull())
        .groupBy(*RUN_MODEL_KEYS, "metric")
        .agg(
            F.min(F.struct(round_significant_digits("value"), "horizon"))[
                "horizon"
            ].alias("best_horizon"),
            F.min("value").alias("best_value"),
            (F.try_divide(F.min("value"), F.avg("value")) - 1).alias("versus_mean"),
        )
    )


def pivot_forecasts(forecast_log: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot the log to one row per run and store-week, with a forecast column for each of ``models``."""
    columns = [
        F.max(F.when(F.col("model_name") == model, F.col("y_pred"))).alias(model)
        for model in models
    ]
    return (
        spread(forecast_log, STORE_WEEK_KEYS)
        .groupBy("run_id", *STORE_WEEK_KEYS)
        .agg(*columns)
    )


def compute_chain_totals(
    forecast_log: DataFrame, panel: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Sum actual sales and each model's forecasts over the logged stores, per run and week."""
    joined = with_actuals(pivot_forecasts(forecast_log, models), panel, "left")
    return joined.groupBy("run_id", "week_end").agg(
        F.count("*").alias("n_stores"),
        rounded_total(F.col("y_true")).alias("actual_total"),
        *(F.sum(model).alias(model) for model in models),
    )


def compute_chain_wape(scored: DataFrame) -> DataFrame:
    """Compute each model's WAPE at store level and on weekly chain totals, where store errors can cancel out."""
    weekly = scored.groupBy(*RUN_MODEL_KEYS, "week_end").agg(
        *sum_error_terms(),
        rounded_total(F.col("y_true")).alias("actual"),
        F.sum("y_pred").alias("forecast"),
    )
    total_wape = F.try_divide(
        F.sum(F.abs(F.col("actual") - F.col("forecast"))), F.sum(F.abs("actual"))
    )
    return weekly.groupBy(*RUN_MODEL_KEYS).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_weeks"),
        metric("wape").alias("store_wape"),
        total_wape.alias("total_wape"),
    )


def weekly_accuracy(scored: DataFrame) -> DataFrame:
    """Compute bias and error metrics per run, model and week."""
    n, *metrics = metric_aggregates("wmae", "wape")
    bias = F.avg(F.col("y_pred") - F.col("y_true")).alias("bias")
    return scored.groupBy(*RUN_MODEL_KEYS, "week_end").agg(n, bias, *metrics)


def compare_models(scored: DataFrame) -> DataFrame:
    """Compute every metric by holiday segment and horizon group, with ``all`` subtotals for each.

    ``model_order`` ranks the baseline first.
    """
    slices = {
        "segment": segments.holiday_segment(),
        "horizon_group": segments.horizon_group(),
    }
    error_sums = (
        scored.withColumns(slices)
        .groupBy(*RUN_MODEL_KEYS, *slices)
        .agg(*sum_error_terms())
    )
    subsets = [[], ["segment"], ["horizon_group"], ["segment", "horizon_group"]]
    grouped = error_sums.groupingSets(
        [[*RUN_MODEL_KEYS, *subset] for subset in subsets], *RUN_MODEL_KEYS, *slices
    )
    run_window = Window.partitionBy("run_id").orderBy(
        F.col("model_name") != BASELINE_MODEL, "model_name"
    )
    return (
        grouped.agg(*metric_aggregates(*METRICS))
        .fillna("all", list(slices))
        .withColumn("model_order", F.dense_rank().over(run_window))
        .unpivot(
            [*RUN_MODEL_KEYS, *slices, "n", "model_order"],
            list(METRICS),
            "metric_name",
            "metric_value",
        )
        .select(
            *RUN_MODEL_KEYS, *slices, "metric_name", "metric_value", "n", "model_order"
        )
    )


def with_slice_attributes(
    panel: DataFrame, conditions: DataFrame, stores: DataFrame, split: SplitSettings
) -> DataFrame:
    """Add the attributes that ``compute_slice_metrics`` slices by. The panel is read twice."""
    totals = panel.groupBy("store").agg(
        rounded_total(F.col("y")).alias("total"),
        F.bool_or(is_train(split)).alias("has_history"),
    )
    ranked = with_rank(totals, [], [F.desc("total"), "store"], "rank", size="n_stores")
    per_store = ranked.select(
        "store",
        "has_history",
        segments.mover_segment("rank", "n_stores").alias("mover"),
    )
    with_markdown_flag = with_conditions(
        panel, conditions, [segments.has_markdown().alias("has_markdown")]
    )
    return with_markdown_flag.join(with_store_attributes(per_store, stores), "store")


def compute_slice_metrics(scored: DataFrame) -> DataFrame:
    """Compute error metrics per run and model along seven dimensions. Requires the slice attribute columns."""
    dimensions = {
        "horizon": segments.horizon_group(),
        "mover": F.col("mover"),
        "promo": segments.promo_segment(),
        "history": segments.history_segment(),
        "store_type": segments.store_type_segment(),
        "holiday": segments.holiday_segment(),
        "magnitude": segments.magnitude_segment("y_true"),
    }
    error_sums = (
        scored.withColumns(dimensions)
        .groupBy(*RUN_MODEL_KEYS, *dimensions)
        .agg(*sum_error_terms())
    )
    return (
        error_sums.select(
            "*", explode_segments(**{name: F.col(name) for name in dimensions})
        )
        .groupBy(*RUN_MODEL_KEYS, "dimension", "segment")
        .agg(*metric_aggregates("wmae", "wmape"))
    )


def compare_tuned_models(
    forecast_log: DataFrame, panel: DataFrame, holiday_weight: float = HOLIDAY_WEIGHT
) -> DataFrame:
    """Compare the errors of each model ``X`` and ``X_tuned`` on the store-weeks that both forecast."""
    forecasts = get_point_forecasts(forecast_log).drop("horizon")
    name = F.col("model_name")
    untuned_name = F.when(
        name.endswith(TUNED_SUFFIX), F.left(name, F.length(name) - len(TUNED_SUFFIX))
    )
    columns_by_stage = {
        "before": {"model_name": name},
        "after": {"model_name": untuned_name},
    }
    stages = list(columns_by_stage)
    pairs = (
        forecasts.select(
            "run_id",
            *STORE_WEEK_KEYS,
            "y_pred",
            explode_labelled_rows("stage", columns_by_stage),
        )
        .dropna(subset=RUN_MODEL_KEYS)
        .groupBy(*RUN_MODEL_KEYS, *STORE_WEEK_KEYS)
        .agg(
            *(
                F.max(F.when(F.col("stage") == stage, F.col("y_pred"))).alias(stage)
                for stage in stages
            )
        )
        .where("before IS NOT NULL AND after IS NOT NULL")
    )
    per_stage = (
        with_actuals(pairs, panel)
        .unpivot([*RUN_MODEL_KEYS, "y_true", "is_holiday"], stages, "stage", "y_pred")
        .withColumns(error_terms(holiday_weight))
        .groupBy(*RUN_MODEL_KEYS, "stage")
        .agg(*metric_aggregates("wmae", "wmape"))
    )

    def pivot_metric(stage: str, metric_name: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, F.col(metric_name))).alias(
            f"{metric_name}_{stage}"
        )

    wide = per_stage.groupBy(*RUN_MODEL_KEYS, "n").agg(
        *(pivot_metric(stage, m) for m in ("wmae", "wmape") for stage in stages)
    )
    return wide.withColumn("wmae_gain", 1 - F.try_divide("wmae_after", "wmae_before"))


def sum_errors_on_common_rows(
    forecast_log: DataFrame, panel: DataFrame, holiday_weights: Sequence[float]
) -> DataFrame:
    """Sum error terms per ``holiday_weight`` over the store-weeks scored for every model in a run.

    The sums are also grouped by horizon, holiday flag and the panel's ``has_history``.
    """
    scored = materialize(with_actuals(get_point_forecasts(forecast_log), panel))
    model_counts = scored.groupBy("run_id").agg(
        F.count_distinct("model_name").alias("n_models")
    )
    with_coverage = scored.withColumn(
        "n_here", F.count("*").over(Window.partitionBy("run_id", *STORE_WEEK_KEYS))
    )
    return (
        join_lookup(with_coverage, model_counts, ["run_id"])
        .where("n_here = n_models")
        .withColumn("holiday_weight", F.explode(F.lit(sorted(set(holiday_weights)))))
        .withColumns(error_terms(F.col("holiday_weight")))
        .groupBy(
            *RUN_MODEL_KEYS, "holiday_weight", "horizon", "is_holiday", "has_history"
        )
        .agg(*sum_error_terms())
    )


def rank_models(error_sums: DataFrame) -> DataFrame:
    """Rank models by WMAE per run and holiday weight, with their errors and gain over the baseline."""
    partition_keys = ["run_id", "holiday_weight"]
    errors = error_sums.groupBy(*RUN_MODEL_KEYS, "holiday_weight").agg(
        *metric_aggregates("wmae", "wmape")
    )
    baseline = F.max(F.when(F.col("model_name") == BASELINE_MODEL, F.col("wmae"))).over(
        Window.partitionBy(*partition_keys)
    )
    gains = errors.withColumn("gain_over_naive", 1 - F.try_divide("wmae", baseline))
    return with_tolerant_rank(
        gains, partition_keys, F.col("wmae"), "model_name", "model_rank"
    )


def build_metrics_report(error_sums: DataFrame) -> DataFrame:
    """Report each model's errors overall, by horizon, by holiday segment, and for stores with and without history."""
    slices = explode_segments(
        total=F.lit("all"),
        horizon=F.col("horizon").cast("string"),
        holiday=segments.holiday_segment(),
        history=segments.history_segment(),
    )
    grouped = error_sums.select("*", slices).groupBy(
        *RUN_MODEL_KEYS, "holiday_weight", "dimension", "segment"
    )
    return grouped.agg(*metric_aggregates("wmae", "wmape"))


def select_best_model(scored: DataFrame) -> str | None:
    """Return the name of the model with the lowest WMAE, breaking ties by name, or None if there are no rows."""
    errors = scored.groupBy("model_name").agg(
        round_significant_digits(metric("wmae")).alias("wmae")
    )
    best = errors.orderBy("wmae", "model_name").first()
    return best.model_name if best else None
