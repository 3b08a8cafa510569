"""Baselines used to benchmark all other models: a seasonal mean and a small decision tree."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import STORE_WEEK_KEYS
from tillcast.concurrency import map_concurrently, run_concurrently
from tillcast.functions.metrics import (
    HOLIDAY_WEIGHT,
    metric_aggregates,
    error_terms,
    metric,
)
from tillcast.functions.segments import is_near_zero
from tillcast.models.baseline_tree import BaselineTree
from tillcast.models.cluster_fit import max_concurrent_fits
from tillcast.models.learners import BASELINE_TREE, DecisionTree
from tillcast.operators.baselines import (
    cold_start_levels,
    dept_backtest,
    same_week_mean,
    seasonal_naive,
)
from tillcast.operators.combining import explode_labelled_rows, union_all
from tillcast.operators.features import (
    get_baseline_feature_names,
    build_feature_matrix,
    build_matrices_by_encoding,
    get_numeric_feature_names,
)
from tillcast.operators.panel import build_dept_panel, build_store_panel
from tillcast.operators.splitting import hide_validation_labels, in_split
from tillcast.operators.validation import (
    Checked,
    announce_failures,
    checked_copy,
    checked_roll_up,
    column_checks,
    report_failures,
)
from tillcast.settings import STORE_ENCODINGS, FeatureSettings, SplitSettings
from tillcast.sources import contracts
from tillcast.sources.filesystem import Folder
from tillcast.sources.literals import create_local_df
from tillcast.sources.published import VersionedFolder, write_table
from tillcast.sources.runs import REPORTS, RunStore
from tillcast.sources.scratch import materialize, materialize_with_counts
from tillcast.sources.tables import Tables

log = logging.getLogger(__name__)

NAIVE_MODEL = "naive_same_week_last_year"
TREE_MODEL = "simple_decision_tree"

_LABEL_COLUMNS = ["split", "y", "y_true", "is_holiday"]
_METRICS = ["wmae", "wmape"]


def baseline_training_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    features: FeatureSettings = FeatureSettings(),
    tree: DecisionTree = BASELINE_TREE,
    holiday_weight: float = HOLIDAY_WEIGHT,
    strict: bool = False,
) -> DataFrame:
    """Validate and aggregate the inputs, split by time, fit both baselines and score them on the validation window.

    The run gets its own ID under ``out_dir``, with a manifest, history rows and the tree's rules as text.
    Failed data quality checks are logged and recorded; in strict mode they fail the run. Each input is scanned once.
    """
    settings = {
        "data_dir": str(data_dir),
        "split": split,
        "features": features,
        "tree": tree,
    }
    settings["holiday_weight"] = holiday_weight
    with RunStore(spark, out_dir).start("baseline_fit", [REPORTS], settings) as run:
        sales, conditions, failed_checks = _validate_inputs(
            spark, Tables(spark, data_dir), strict
        )
        run.details |= {
            "horizon_weeks": split.horizon_weeks,
            "failed_checks": failed_checks,
        }

        panel = sales.rows.withColumnRenamed("weekly_sales", "y").dropna(subset="y")
        feature_cols = get_baseline_feature_names(features)
        masked_panel = hide_validation_labels(panel, split)
        matrix = build_feature_matrix(
            masked_panel, conditions.rows, settings=features, n_rows=sales.n_rows
        )
        matrix = matrix.withColumn("week_of_year", F.weekofyear("week_end"))
        matrix, n_train, *validation_counts, overall_mean = materialize_with_counts(
            matrix.select(
                *_LABEL_COLUMNS, *feature_cols, same_week_mean().alias("seasonal")
            ),
            *_split_row_counts(),
            F.avg("y"),
        )
        model = BaselineTree(
            matrix.where(in_split("train")), feature_cols, tree, n_train
        )
        Folder(spark, run.folder(REPORTS)).write_text(
            "decision_tree.txt", model.rules()
        )

        seasonal_forecast = F.coalesce(
            "seasonal", F.lit(overall_mean if n_train else None)
        )
        forecasts = {NAIVE_MODEL: seasonal_forecast, TREE_MODEL: F.col("y_pred")}
        run.metrics = _compute_validation_metrics(
            model.predict(matrix), forecasts, holiday_weight
        )
    return create_local_df(
        spark,
        [
            (name, n_train, *validation_counts, metrics["wmae"], metrics["wmape"])
            for name, metrics in run.metrics.items()
        ],
        "model_name string, n_train bigint, n_valid bigint, n_near_zero bigint, wmae double, wmape double",
    )


def _validate_inputs(
    spark: SparkSession, tables: Tables, strict: bool
) -> tuple[Checked, Checked, list[dict]]:
    """Validate the inputs and their roll-ups, and return the aggregated sales, conditions and failed checks."""
    inputs = tables.inputs
    if any(
        contract.schema_failures(table.schema) for contract, table in inputs.items()
    ):
        report_failures(column_checks(inputs), strict)
    results = run_concurrently(
        spark,
        lambda: checked_roll_up(
            contracts.SALES, contracts.STORE_WEEK_SALES, tables.sales
        ),
        lambda: checked_roll_up(
            contracts.REQUESTS, contracts.STORE_WEEK_REQUESTS, tables.requests
        ),
        lambda: checked_copy(contracts.CONDITIONS, tables.conditions),
        lambda: checked_copy(contracts.STORES, tables.stores),
    )
    sales, _, conditions, _ = results
    return (
        sales,
        conditions,
        announce_failures(
            [check for result in results for check in result.failed], strict
        ),
    )


def _split_row_counts() -> list[Column]:
    """Return aggregates counting train rows, validation rows, and validation rows too near zero for a percentage error."""
    is_validation = in_split("valid")
    return [
        F.count_if(~is_validation),
        F.count_if(is_validation),
        F.count_if(is_validation & is_near_zero("y_true")),
    ]


def _compute_validation_metrics(
    df: DataFrame, forecasts: dict[str, Column], holiday_weight: float
) -> dict[str, dict]:
    """Compute each forecast's error metrics in a single aggregation. Metrics are None if there are no validation rows."""
    exploded_forecasts = explode_labelled_rows(
        "model_name",
        {name: {"y_pred": forecast} for name, forecast in forecasts.items()},
    )
    scored_df = (
        df.where(in_split("valid"))
        .select("y_true", "is_holiday", exploded_forecasts)
        .withColumns(error_terms(holiday_weight))
    )
    metrics_by_model = {
        name: metrics
        for name, *metrics in scored_df.groupBy("model_name")
        .agg(*map(metric, _METRICS))
        .collect()
    }
    return {
        name: dict(zip(_METRICS, metrics_by_model.get(name, [None, None]), strict=True))
        for name in forecasts
    }


def feature_block_ablation(
    spark: SparkSession,
    data_dir: str,
    split: SplitSettings = SplitSettings(),
    features: FeatureSettings = FeatureSettings(),
    tree: DecisionTree = BASELINE_TREE,
    holiday_weight: float = HOLIDAY_WEIGHT,
) -> DataFrame:
    """Refit the baseline tree without each feature block in turn, measuring its contribution as the increase in WMAE."""
    tables = Tables(spark, data_dir)
    masked_panel, n_rows = materialize_with_counts(
        hide_validation_labels(build_store_panel(tables.sales), split), F.count("*")
    )
    matrix = build_feature_matrix(
        masked_panel, tables.conditions, settings=features, n_rows=n_rows
    )
    matrix, n_train, n_valid, _ = materialize_with_counts(
        matrix.select(*_LABEL_COLUMNS, *get_numeric_feature_names(features)),
        *_split_row_counts(),
    )
    feature_sets = {
        block: get_numeric_feature_names(features, without=[block])
        for block in ("none", *features.blocks)
    }

    def compute_wmae_without(block: str) -> float | None:
        forecasts = BaselineTree(
            matrix.where(in_split("train")), feature_sets[block], tree, n_train
        ).predict(matrix)
        return _compute_validation_metrics(
            forecasts, {block: F.col("y_pred")}, holiday_weight
        )[block]["wmae"]

    wmae_by_block = dict(
        zip(
            feature_sets,
            map_concurrently(
                spark,
                compute_wmae_without,
                feature_sets,
                max_concurrent_fits(spark, n_train),
            ),
        )
    )
    results = create_local_df(
        spark,
        [
            (block, len(feature_cols), n_train, n_valid, wmae_by_block[block])
            for block, feature_cols in feature_sets.items()
        ],
        "omitted_block string, n_features int, n_train bigint, n_valid bigint, wmae double",
    )
    return results.withColumn(
        "wmae_change", F.col("wmae") - F.lit(wmae_by_block["none"])
    )


def store_encoding_trial(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    features: FeatureSettings = FeatureSettings(),
    tree: DecisionTree = BASELINE_TREE,
    holiday_weight: float = HOLIDAY_WEIGHT,
) -> DataFrame:
    """Fit the baseline tree with stores encoded by rank and by mean train sales, and return both sets of forecasts.

    Publishes both feature matrices and an ``errors`` table with each encoding's validation metrics.
    """
    tables = Tables(spark, data_dir)
    blocks = tuple(dict.fromkeys([*features.blocks, "encoding"]))
    masked_panel = hide_validation_labels(build_store_panel(tables.sales), split)
    panel, n_train, n_valid, _ = materialize_with_counts(
        masked_panel, *_split_row_counts()
    )
    settings = replace(features, blocks=blocks)
    matrices = build_matrices_by_encoding(
        panel, tables.conditions, tables.stores, settings, n_train + n_valid
    )
    with VersionedFolder(spark, out_dir).new_version() as version_dir:

        def run_trial(encoding: str) -> DataFrame:
            matrix = matrices[encoding]
            feature_cols = get_baseline_feature_names(
                replace(settings, store_encoding=encoding)
            )
            write_table(matrix.drop("y_true"), f"{version_dir}/{encoding}")
            model = BaselineTree(
                matrix.where(in_split("train")), feature_cols, tree, n_train
            )
            store_value = (
                F.col(STORE_ENCODINGS[encoding]).cast("double").alias("store_value")
            )
            predictions = model.predict(matrix).withColumn(
                "store_encoding", F.lit(encoding)
            )
            return predictions.select(
                "store_encoding",
                *STORE_WEEK_KEYS,
                *_LABEL_COLUMNS,
                store_value,
                "y_pred",
            )

        combined_df = union_all(
            map_concurrently(
                spark, run_trial, STORE_ENCODINGS, max_concurrent_fits(spark, n_train)
            )
        )
        forecasts = materialize(
            combined_df.where(F.lit(n_train > 0)).dropna(subset=STORE_WEEK_KEYS)
        )
        scored_df = forecasts.where(in_split("valid")).withColumns(
            error_terms(holiday_weight)
        )
        metrics_df = write_table(
            scored_df.groupBy("store_encoding").agg(*metric_aggregates(*_METRICS)),
            f"{version_dir}/errors",
        )
    for row in sorted(metrics_df.collect()):
        log.info("With %s encoding, on %d validation rows: wmae %s, wmape %s", *row)
    return forecasts.select(
        "store_encoding", *STORE_WEEK_KEYS, "split", "store_value", "y_true", "y_pred"
    )


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Forecast each validation store-week using the store's training mean for that week of the year."""
    panel = build_store_panel(Tables(spark, data_dir).sales).drop("is_holiday")
    forecasts = seasonal_naive(materialize(hide_validation_labels(panel, split)))
    output_cols = ["week_of_year", "y_true", "y_pred", "n_history", "used_fallback"]
    return forecasts.where(in_split("valid")).select(*STORE_WEEK_KEYS, *output_cols)


def dept_naive_backtest(
    spark: SparkSession, data_dir: str, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Backtest the seasonal baseline at department grain, reporting near-zero and cold-start rows separately."""
    return dept_backtest(
        materialize(
            hide_validation_labels(
                build_dept_panel(Tables(spark, data_dir).sales), split
            )
        )
    )


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested store-department series, with a fallback sales level for those without history."""
    tables = Tables(spark, data_dir)
    return cold_start_levels(
        build_dept_panel(tables.sales), tables.requests, tables.stores
    )
