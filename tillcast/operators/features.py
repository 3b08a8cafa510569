"""Feature engineering for store-week rows without target leakage.

The label ``y`` is populated only where a model is allowed to see it. A null feature means "no history" or
"no promotion" and is not imputed; each model decides how to handle it.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import (
    CONDITION_COLUMNS,
    ECONOMIC_INDEX_COLUMNS,
    MACRO_COLUMNS,
    MARKDOWN_COLUMNS,
    STORE_WEEK_KEYS,
)
from tillcast.functions.calendar import is_pre_christmas_peak
from tillcast.functions.money import rounded_total
from tillcast.functions.series import (
    STORE_KEYS,
    calendar_lags,
    forward_fill_with_flags,
    forward_fill,
    has_history,
    rolling_statistics,
    series,
)
from tillcast.functions.statistics import differs_beyond_tolerance
from tillcast.operators.combining import explode_labelled_rows
from tillcast.operators.ordering import label_encode
from tillcast.operators.panel import (
    deduplicate_conditions,
    with_conditions,
    with_store_attributes,
)
from tillcast.settings import STORE_ENCODINGS, FeatureSettings
from tillcast.sources.scratch import materialize

CALENDAR = ["cal_month", "cal_quarter", "day_of_week", "week_of_year"]

AGED_WINDOWS = (4, 12, 26)
AGED_FEATURES = [
    "last_known",
    "long_run_mean",
    *(f"aged_mean_{n}w" for n in AGED_WINDOWS),
    "year_ago",
    "week_of_year",
    "cal_month",
    "is_pre_christmas_peak",
    "feed_holiday",
    "store_size",
    *CONDITION_COLUMNS,
]


def lag_rolling_block(
    settings: FeatureSettings, keys: Sequence[str] = STORE_KEYS, value: str = "y"
) -> dict[str, Column]:
    """Return the calendar lag and trailing rolling features of a series."""
    return calendar_lags(settings.lags, keys, value) | rolling_statistics(
        settings.windows, keys, value
    )


def calendar_block() -> dict[str, Column]:
    """Return the month, quarter, weekday (Monday is 0) and ISO week features."""
    extractors = (F.month, F.quarter, F.weekday, F.weekofyear)
    return {name: extract("week_end") for name, extract in zip(CALENDAR, extractors)}


def markdown_block() -> dict[str, Column]:
    """Return the markdown amounts, with nulls preserved, and a flag for whether each promotion ran."""
    flags = {
        f"has_markdown_{n}": F.col(name).isNotNull()
        for n, name in enumerate(MARKDOWN_COLUMNS, 1)
    }
    return {name: F.col(name) for name in MARKDOWN_COLUMNS} | flags


def macro_block() -> dict[str, Column]:
    """Return the raw weather and fuel features, and forward-fill the economic indices, which are published late."""
    return {name: F.col(name) for name in MACRO_COLUMNS} | forward_fill_with_flags(
        ECONOMIC_INDEX_COLUMNS
    )


def get_numeric_feature_names(
    settings: FeatureSettings, without: Sequence[str] = ()
) -> list[str]:
    """Return the numeric column names of the enabled feature blocks, excluding the blocks in ``without``."""
    names_by_block = {
        "lag_rolling": list(lag_rolling_block(settings)),
        "calendar": CALENDAR,
        "markdown": MARKDOWN_COLUMNS,
        "macro": MACRO_COLUMNS,
        "encoding": [STORE_ENCODINGS[settings.store_encoding]],
    }
    enabled_blocks = [
        block
        for block in names_by_block
        if block in settings.blocks and block not in without
    ]
    return [name for block in enabled_blocks for name in names_by_block[block]]


def get_baseline_feature_names(settings: FeatureSettings) -> list[str]:
    """Return the baseline tree's feature names. Markdowns start too late in the training window to be useful."""
    return get_numeric_feature_names(settings, without=["markdown"])


def build_feature_matrix(
    df: DataFrame,
    conditions: DataFrame,
    stores: DataFrame | None = None,
    settings: FeatureSettings = FeatureSettings(),
    n_rows: float = math.inf,
) -> DataFrame:
    """Add ``has_history`` and the enabled feature blocks to store-week rows. Blocks are independent.

    The encoding block reads ``df`` again to encode the stores, and adds store attributes if ``stores`` is
    given. Pass ``n_rows`` if the row count is already known to avoid an extra pass over the data.
    """
    builders = {
        "lag_rolling": lambda: lag_rolling_block(settings),
        "calendar": calendar_block,
        "markdown": markdown_block,
        "macro": macro_block,
    }
    columns = {"has_history": has_history()}
    for block, build in builders.items():
        if block in settings.blocks:
            columns |= build()
    condition_columns = [name for name in CONDITION_COLUMNS if name in columns]
    joined = (
        with_conditions(df, conditions, condition_columns) if condition_columns else df
    )
    matrix = joined.select(
        *df.columns, *(column.alias(name) for name, column in columns.items())
    )
    if "encoding" not in settings.blocks:
        return matrix
    encoded = encode_stores(df, settings, n_rows)
    return matrix.join(
        encoded if stores is None else with_store_attributes(encoded, stores),
        "store",
        "left",
    )


def encode_stores(
    df: DataFrame, settings: FeatureSettings, n_rows: float = math.inf
) -> DataFrame:
    """Return one row per store, encoded with the configured store encoding."""
    if settings.store_encoding == "label":
        return label_encode(df, "store", "store_code", n_rows)
    return _compute_store_means(df).select("store", "store_encoded")


def build_matrices_by_encoding(
    df: DataFrame,
    conditions: DataFrame,
    stores: DataFrame,
    settings: FeatureSettings,
    n_rows: float = math.inf,
) -> dict[str, DataFrame]:
    """Build a feature matrix per store encoding. They differ in one column, so the rest are computed once."""
    label_encoded = build_feature_matrix(
        df, conditions, stores, replace(settings, store_encoding="label"), n_rows
    )
    store_means = encode_stores(df, replace(settings, store_encoding="target"))
    combined = materialize(label_encoded.join(store_means, "store", "left"))
    return {
        encoding: combined.select(
            *(
                encoded_column if name == STORE_ENCODINGS["label"] else name
                for name in label_encoded.columns
            )
        )
        for encoding, encoded_column in STORE_ENCODINGS.items()
    }


def forward_fill_indices(conditions: DataFrame) -> DataFrame:
    """Forward-fill the feed's economic indices per store and flag the filled values."""
    return deduplicate_conditions(conditions, ECONOMIC_INDEX_COLUMNS).withColumns(
        forward_fill_with_flags(ECONOMIC_INDEX_COLUMNS)
    )


def with_holiday_calendar(df: DataFrame, holiday_weeks: DataFrame) -> DataFrame:
    """Add the ISO week, the next holiday and the days until it, and the pre-Christmas peak flag.

    Every task receives the holiday dates as one array. They are distinct, so the date range bounds its size.
    """
    holidays = holiday_weeks.agg(F.collect_set("week_end")).scalar()
    next_holiday = F.array_min(
        F.filter("_holidays", lambda holiday: holiday >= F.col("week_end"))
    )
    return (
        df.withColumn("_holidays", holidays)
        .select(
            *df.columns,
            F.weekofyear("week_end").alias("week_of_year"),
            next_holiday.alias("next_holiday"),
        )
        .withColumn("days_to_next_holiday", F.datediff("next_holiday", "week_end"))
        .withColumn("is_pre_christmas_peak", is_pre_christmas_peak("week_end"))
    )


def target_encode_stores(sales: DataFrame, is_train: Column) -> DataFrame:
    """Target-encode each store in the raw sales as its mean weekly training total, defaulting to the global mean."""
    train_week = F.when(is_train, F.col("week_end"))
    train_amount = F.when(is_train, F.col("weekly_sales"))
    return _compute_store_means(
        sales.groupBy("store", train_week).agg(rounded_total(train_amount).alias("y"))
    )


def _compute_store_means(df: DataFrame) -> DataFrame:
    store_totals = df.groupBy("store").agg(
        F.count("y").alias("n_train"), F.sum("y").alias("total")
    )
    global_mean = store_totals.agg(
        F.try_divide(F.sum("total"), F.sum("n_train"))
    ).scalar()
    encoded = F.coalesce(F.try_divide("total", "n_train"), global_mean).alias(
        "store_encoded"
    )
    return store_totals.select(
        "store", "n_train", (F.col("n_train") > 0).alias("has_history"), encoded
    )


def horizon_safe_sales_features(min_lag_weeks: int) -> dict[str, Column]:
    """Build sales features using only data from at least ``min_lag_weeks`` weeks before each row.

    The features mean the same in training as when forecasting that far past the last sales, so no recursive
    forecasting is needed. Empty windows fall back to the store's last known sales.
    """
    end_offset, window = -7 * min_lag_weeks, series()
    history_window = window.rangeBetween(Window.unboundedPreceding, end_offset)
    last_known = F.last("y", ignorenulls=True).over(history_window)
    year_offset = -364 * math.ceil(min_lag_weeks / 52)
    frames = {
        f"aged_mean_{n}w": window.rangeBetween(end_offset - 7 * (n - 1), end_offset)
        for n in AGED_WINDOWS
    }
    frames["year_ago"] = window.rangeBetween(year_offset, year_offset)
    means = {
        name: F.coalesce(F.avg("y").over(frame), last_known)
        for name, frame in frames.items()
    }
    return {
        "last_known": last_known,
        "long_run_mean": F.avg("y").over(history_window),
        **means,
    }


def with_target_week_features(
    df: DataFrame, conditions: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add the features known ahead of the target week: calendar, conditions and store attributes."""
    joined = with_conditions(
        df, conditions, [*CONDITION_COLUMNS, F.col("is_holiday").alias("feed_holiday")]
    )
    date_features = {
        "is_pre_christmas_peak": is_pre_christmas_peak("week_end"),
        **calendar_block(),
    }
    return with_store_attributes(
        joined.withColumns(
            date_features
            | {name: forward_fill(name) for name in ECONOMIC_INDEX_COLUMNS}
        ),
        stores,
    )


def audit_leakage(
    df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Check for leakage by comparing each lag and rolling feature, per split, with two variants.

    ``alone`` computes each split in isolation, which shows what validation gains from training history.
    ``visible`` leaves validation labels unmasked, which shows what would leak. Training rows must be
    unchanged in both.
    """
    variants = {
        "standard": lag_rolling_block(settings),
        "visible": lag_rolling_block(settings, value="y_true"),
        "alone": lag_rolling_block(settings, keys=["store", "split"]),
    }
    wide = df.select(*STORE_WEEK_KEYS, "split", "y", "y_true").withColumns(
        {
            f"{variant}_{name}": column
            for variant, block in variants.items()
            for name, column in block.items()
        }
    )
    by_feature = {
        name: {variant: F.col(f"{variant}_{name}") for variant in variants}
        for name in variants["standard"]
    }
    standard = F.col("standard")
    return (
        wide.select("split", explode_labelled_rows("feature", by_feature))
        .groupBy("split", "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(standard.isNull()).alias("n_null"),
            F.count_if(differs_beyond_tolerance(standard, F.col("alone"))).alias(
                "n_changed_alone"
            ),
            F.count_if(differs_beyond_tolerance(standard, F.col("visible"))).alias(
                "n_changed_visible"
            ),
        )
    )
