"""Prepare the train, validation and test sets for the direct-forecasting jobs.

The rules differ from those of the feature matrix: lags are offsets in rows rather than weeks, null markdowns
are filled with zero, each row requires a year of history, and the holdout consists of the latest weeks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    CONDITION_COLUMNS,
    MACRO_COLUMNS,
    MARKDOWN_COLUMNS,
    STORE_WEEK_KEYS,
)
from tillcast.functions.money import rounded_total
from tillcast.functions.series import full_window_mean, forward_fill, row_lags, series
from tillcast.operators.combining import join_lookup, union_all
from tillcast.operators.ordering import label_encode
from tillcast.operators.panel import (
    any_holiday,
    collect_distinct_weeks,
    with_conditions,
    with_store_attributes,
)
from tillcast.sources.contracts import PREPARED
from tillcast.sources.scratch import materialize

SPLITS = ("train", "val", "test")
ROW_LAGS = (1, 4, 12, 52)
PREPARED_FEATURES = [
    name
    for name in PREPARED.columns
    if name not in ("week_end", "weekly_sales", "store_type")
]


def row_lag_features(value_col: str) -> dict[str, Column]:
    """Return per-store lags of 1, 4, 12 and 52 rows, and the mean of the previous four values if all are present."""
    return {
        **row_lags(ROW_LAGS, value_col),
        "rolling_mean_4w": full_window_mean(value_col, -4, -1),
    }


def _aggregate_store_weeks(sales: DataFrame, requests: DataFrame) -> DataFrame:
    common_columns = [*STORE_WEEK_KEYS, "is_holiday"]
    combined = union_all(
        [
            sales.select(*common_columns, "weekly_sales"),
            requests.select(*common_columns),
        ]
    )
    return combined.groupBy(*STORE_WEEK_KEYS).agg(
        rounded_total(F.col("weekly_sales")).alias("weekly_sales"),
        any_holiday().cast("int").alias("is_holiday"),
    )


def _with_split(df: DataFrame, holdout_weeks: int) -> DataFrame:
    """Drop rows with null ``lag_52`` or negative sales and assign ``split``. Null or zero sales go to ``test``."""
    amount = F.col("weekly_sales")
    eligible = df.where(F.col("lag_52").isNotNull() & (amount.isNull() | (amount >= 0)))
    holdout_dates = collect_distinct_weeks(eligible.where(amount > 0))[-holdout_weeks:]
    train_val_split = F.when(F.col("week_end").isin(holdout_dates), "val").otherwise(
        "train"
    )
    return eligible.withColumn(
        "split", F.when(amount > 0, train_val_split).otherwise("test")
    )


def prepare_sales(
    sales: DataFrame, requests: DataFrame, holdout_weeks: int = 10
) -> DataFrame:
    """Prepare store-week sales with only ``lag_52`` and ``split`` added, for jobs that need no other features."""
    lagged = _aggregate_store_weeks(sales, requests).withColumns(
        row_lags([52], "weekly_sales")
    )
    return _with_split(materialize(lagged), holdout_weeks)


def prepare_splits(
    sales: DataFrame,
    requests: DataFrame,
    conditions: DataFrame,
    stores: DataFrame,
    holdout_weeks: int = 10,
) -> DataFrame:
    """Build the prepared dataset with all features and the ``split`` column.

    A week's conditions are used only if the feed's holiday flag matches. Holdout rows use the previous year's
    macro values to avoid leakage, because current values would be unknown at forecast time.
    """
    feed_columns = [*CONDITION_COLUMNS, F.col("is_holiday").alias("feed_holiday")]
    joined = with_conditions(
        _aggregate_store_weeks(sales, requests), conditions, feed_columns, by_store=True
    )
    holiday_flags_match = F.col("feed_holiday").cast("int") == F.col("is_holiday")
    features = (
        joined.withColumns(
            {
                name: F.when(holiday_flags_match, F.col(name))
                for name in CONDITION_COLUMNS
            }
        )
        .withColumns(
            row_lag_features("weekly_sales")
            | {name: forward_fill(name) for name in MACRO_COLUMNS}
        )
        .withColumns(
            {
                f"{name}_last_year": F.lag(name, 52).over(series())
                for name in MACRO_COLUMNS
            }
        )
        .fillna(0.0, MARKDOWN_COLUMNS)
    )
    features = materialize(with_store_attributes(features, stores))

    is_holdout = F.col("split") == "val"
    derived_columns = {
        **{
            name: F.when(is_holdout, F.col(f"{name}_last_year")).otherwise(F.col(name))
            for name in MACRO_COLUMNS
        },
        "cal_year": F.year("week_end"),
        "cal_month": F.month("week_end"),
        "week_of_year": F.weekofyear("week_end"),
        "type_encoded": F.col("type_code").cast("int"),
    }
    encoded = join_lookup(
        _with_split(features, holdout_weeks),
        label_encode(features, "store_type", "type_code"),
        ["store_type"],
    )
    return select_prepared_columns(encoded.withColumns(derived_columns))


def select_prepared_columns(df: DataFrame) -> DataFrame:
    """Select the key columns, ``split`` and the remaining prepared columns, in that order."""
    return df.select(
        *STORE_WEEK_KEYS,
        "split",
        *(name for name in PREPARED.columns if name not in STORE_WEEK_KEYS),
    )


def split_summary() -> Column:
    """Aggregate each split's row count, week count and date range. The date range bounds the ``collect_set`` size."""

    def summarize_split(name: str) -> Column:
        week = F.when(F.col("split") == name, F.col("week_end"))
        return F.struct(
            F.lit(name).alias("split"),
            F.count(week).alias("n_rows"),
            F.size(F.collect_set(week)).alias("n_weeks"),
            F.min(week).alias("first_week"),
            F.max(week).alias("last_week"),
        )

    return F.array(*map(summarize_split, SPLITS))
