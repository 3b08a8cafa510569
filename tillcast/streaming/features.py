"""Incremental merges of newly loaded sales into a feature table.

The table stores each store-week's unrounded total, and the streaming checkpoint tracks the processed files.
A merge therefore reads only new files, regardless of ``loaded_at``, and recomputes only the affected stores.
"""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import STORE_WEEK_KEYS
from tillcast.functions.money import sum_cents, round_cents
from tillcast.functions.statistics import differs_beyond_tolerance
from tillcast.operators.combining import join_lookup, union_all
from tillcast.operators.features import lag_rolling_block
from tillcast.settings import FeatureSettings
from tillcast.sources.literals import create_local_df
from tillcast.sources.published import KeyedTable
from tillcast.sources.scratch import (
    materialize,
    materialize_with_counts,
    resolve_output_folder,
)
from tillcast.sources.tables import Tables
from tillcast.streaming.sinks import run_available_now

_TOTALS_COLUMNS = [*STORE_WEEK_KEYS, "cents", "n_rows"]

# Sentinel merge ID for rows written by the initial load.
_UNMERGED = -1


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime = datetime(2012, 11, 1),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Refresh the stored lags and rolling means, including subsequent weeks affected by late-arriving rows.

    If the table does not exist, it is initialized from the rows loaded before ``cut_off``. ``change_kind``
    reports how the latest merge affected each row. Each row stores the ID of the merge that last wrote it,
    so a micro-batch replayed after a restart is detected and skipped.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    sales_df = (
        Tables(spark, data_dir)
        .stream("dept_sales")
        .where(F.col("weekly_sales").isNotNull())
    )
    feature_exprs = {
        name: expr
        for name, expr in lag_rolling_block(features).items()
        if "_std_" not in name
    }
    path = f"{out_dir}/features"

    def build_initial_features(totals_df: DataFrame) -> DataFrame:
        merge_metadata = {"change_kind": F.lit("unchanged"), "merge": F.lit(_UNMERGED)}
        return _with_features(totals_df, feature_exprs).withColumns(merge_metadata)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch_df.sparkSession, path, STORE_WEEK_KEYS)
        if batch_id == 0:
            is_before_cut_off = F.coalesce(
                F.col("loaded_at") < _timestamp_ntz_literal(cut_off), F.lit(False)
            )
            flagged_totals_df = materialize(
                _aggregate_sales(batch_df, is_before_cut_off.alias("is_old"))
            )
            if not table.exists():
                table.upsert(
                    build_initial_features(
                        flagged_totals_df.where("is_old").select(*_TOTALS_COLUMNS)
                    )
                )
            totals_df = flagged_totals_df.where(~F.col("is_old")).select(
                *_TOTALS_COLUMNS
            )
        else:
            totals_df = _aggregate_sales(batch_df)
        delta_df, n_delta_rows = materialize_with_counts(totals_df, F.count("*"))
        if n_delta_rows and _get_last_merge_id(table) < batch_id:
            table.upsert(
                _compute_upserts(table.read(), delta_df, feature_exprs).withColumn(
                    "merge", F.lit(batch_id)
                )
            )

    run_available_now(sales_df.writeStream.foreachBatch(merge_batch), out_dir)
    table = KeyedTable(spark, path, STORE_WEEK_KEYS)
    stored_df = table.read(
        build_initial_features(
            _aggregate_sales(create_local_df(spark, [], sales_df.schema))
        ).schema
    )
    is_latest_merge = F.col("merge") == _get_last_merge_id(table)
    change_kind = F.when(is_latest_merge, F.col("change_kind")).otherwise("unchanged")
    return stored_df.select(
        *STORE_WEEK_KEYS, "y", *feature_exprs, change_kind.alias("change_kind")
    )


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, matching the type of ``loaded_at``."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _aggregate_sales(sales_df: DataFrame, *extra_keys: Column) -> DataFrame:
    cents = sum_cents(F.col("weekly_sales")).alias("cents")
    return sales_df.groupBy(*STORE_WEEK_KEYS, *extra_keys).agg(
        cents, F.count("*").alias("n_rows")
    )


def _with_features(totals_df: DataFrame, feature_exprs: dict[str, Column]) -> DataFrame:
    return totals_df.withColumn("y", round_cents(F.col("cents")) / 100).withColumns(
        feature_exprs
    )


def _get_last_merge_id(table: KeyedTable) -> int:
    """Return the table's last merge ID. Every merge writes rows, so only the latest version needs to be read."""
    if not table.exists():
        return _UNMERGED
    # Predicate pushdown skips the initial load's data using Parquet statistics.
    merged_df = table.last_written().where(F.col("merge") > _UNMERGED)
    return merged_df.agg(F.coalesce(F.max("merge"), F.lit(_UNMERGED))).first()[0]


def _compute_upserts(
    stored_df: DataFrame, delta_df: DataFrame, feature_exprs: dict[str, Column]
) -> DataFrame:
    """Return the rows to upsert: store-weeks in ``delta_df`` and those whose features change as a result.

    Features are backward-looking, so weeks before a store's earliest delta week only supply lookback totals.
    """
    value_columns = ["y", *feature_exprs]
    old_values = F.col("old")
    # Sales with a null week sort first, so they can affect any week of their store.
    week = F.coalesce("week_end", F.lit("0001-01-01").cast("date"))
    first_weeks_df = delta_df.groupBy("store").agg(F.min(week).alias("first_loaded"))
    is_before_delta = F.col("week_end") < F.col("first_loaded")
    affected_df = join_lookup(stored_df, first_weeks_df, ["store"], "inner").select(
        *_TOTALS_COLUMNS,
        is_before_delta.alias("is_settled"),
        F.when(~is_before_delta, F.struct(*value_columns, "n_rows")).alias("old"),
    )
    combined_df = union_all([affected_df, delta_df])
    totals_df = combined_df.groupBy(*STORE_WEEK_KEYS).agg(
        F.sum("cents").alias("cents"),
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.bool_or("is_settled"), F.lit(False)).alias("is_settled"),
        F.first("old", ignorenulls=True).alias("old"),
    )

    has_changed = reduce(
        or_,
        (
            differs_beyond_tolerance(F.col(name), old_values[name])
            for name in value_columns
        ),
    )
    return (
        _with_features(totals_df, feature_exprs)
        .withColumn(
            "change_kind",
            F.when(old_values.isNull(), "inserted")
            .when(has_changed, "updated")
            .otherwise("unchanged"),
        )
        .where(
            ~F.col("is_settled")
            & ~old_values.eqNullSafe(F.struct(*value_columns, "n_rows"))
        )
        .drop("is_settled", "old")
    )
