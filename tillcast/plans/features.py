"""Feature engineering jobs for training data and requested forecast weeks."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import DEPT_SERIES_KEYS, STORE_WEEK_KEYS
from tillcast.operators.combining import union_all
from tillcast.operators.features import (
    build_feature_matrix,
    forward_fill_indices,
    lag_rolling_block,
    target_encode_stores,
    with_holiday_calendar,
)
from tillcast.operators.panel import (
    build_dept_panel,
    extend_with_requests,
    build_store_panel,
    store_weeks,
    weeks_after_last_sale,
)
from tillcast.operators.prepared import (
    select_prepared_columns,
    prepare_splits,
    split_summary,
)
from tillcast.operators.splitting import hide_validation_labels, is_train
from tillcast.operators.validation import require_row_count
from tillcast.settings import BacktestSettings, FeatureSettings, SplitSettings
from tillcast.sources.contracts import PREPARED
from tillcast.sources.csv_files import read_csv, write_csv
from tillcast.sources.filesystem import Folder
from tillcast.sources.published import VersionedFolder, write_table
from tillcast.sources.scratch import materialize_with_counts
from tillcast.sources.tables import Tables

log = logging.getLogger(__name__)


def feature_matrix_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Publish the feature matrix for the train and validation windows, with validation labels masked."""
    tables = Tables(spark, data_dir)
    masked_panel = hide_validation_labels(build_store_panel(tables.sales), split)
    panel, n_rows = materialize_with_counts(
        masked_panel.select(*STORE_WEEK_KEYS, "split", "y", "is_holiday"), F.count("*")
    )
    with VersionedFolder(spark, out_dir).new_version() as version_dir:
        matrix = write_table(
            build_feature_matrix(
                panel, tables.conditions, tables.stores, features, n_rows
            ),
            version_dir,
        )
        require_row_count(matrix, n_rows, "Attaching conditions and stores")
    return matrix


def request_feature_matrix(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build lag, rolling and macro features for requested weeks that have no sales yet.

    The full sales history is used for lookback. Lags that refer to another future week are null.
    """
    tables = Tables(spark, data_dir)
    panel = extend_with_requests(tables.sales, tables.requests)
    blocks = tuple(
        block for block in features.blocks if block in ("lag_rolling", "macro")
    )
    panel_with_horizon = panel.withColumn(
        "horizon", F.floor(weeks_after_last_sale(panel)).cast("int")
    )
    matrix = build_feature_matrix(
        panel_with_horizon, tables.conditions, settings=replace(features, blocks=blocks)
    )
    return matrix.where(F.col("y").isNull()).drop("y")


def dept_lag_rolling_features(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute calendar-based lags and rolling statistics for each store-department series."""
    dept_panel = build_dept_panel(Tables(spark, data_dir).sales, by_series=True).drop(
        "is_holiday"
    )
    return dept_panel.withColumns(lag_rolling_block(features, DEPT_SERIES_KEYS))


def macro_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each store's CPI and unemployment rate across all weeks of the conditions feed."""
    return forward_fill_indices(Tables(spark, data_dir).conditions)


def holiday_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to the next holiday and the pre-Christmas peak flag for historical and requested store-weeks."""
    tables = Tables(spark, data_dir)
    return with_holiday_calendar(
        store_weeks(union_all([tables.sales, tables.requests])), tables.holiday_weeks
    )


def store_target_encoding(
    spark: SparkSession, data_dir: str, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Target-encode each store that has sales or requests, using its mean weekly sales in the train window."""
    tables = Tables(spark, data_dir)
    return target_encode_stores(
        union_all([tables.sales, tables.requests]), is_train(split)
    )


def build_prepared_rows(tables: Tables, backtest: BacktestSettings) -> DataFrame:
    """Build the prepared splits without writing them."""
    return prepare_splits(
        tables.sales,
        tables.requests,
        tables.conditions,
        tables.stores,
        backtest.holdout_weeks,
    )


def prepared_splits_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backtest: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Atomically publish the model-ready ``train``, ``val`` and ``test`` splits as CSV, and read them back."""
    prepared = build_prepared_rows(Tables(spark, data_dir), backtest)
    output_folder = VersionedFolder(spark, out_dir)
    with output_folder.new_version() as version_dir:
        observation = Observation()
        observed_df = prepared.observe(
            observation, F.to_json(split_summary()).alias("splits")
        )
        write_csv(observed_df, version_dir, partition_by=["split"])
        summary = observation.get["splits"]
        Folder(spark, version_dir).write_text("_summary.json", summary)
    log.info("Prepared splits: %s", summary)
    return read_prepared_splits(spark, output_folder.path)


def read_prepared_splits(spark: SparkSession, prepared_dir: str) -> DataFrame:
    """Read the latest splits published by ``prepared_splits_build``, using the ``PREPARED`` schema."""
    version_dir = VersionedFolder(spark, prepared_dir).latest()
    return select_prepared_columns(
        read_csv(spark, version_dir, f"{PREPARED.ddl}, split string")
    )
