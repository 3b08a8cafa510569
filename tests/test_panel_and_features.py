"""Tests for the store-week rollup, time-based split and feature blocks, using inputs small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, week_end_date, collect_sorted_rows
from tillcast.errors import LeakageError, SettingsError
from tillcast.functions.metrics import error_terms, metric
from tillcast.functions.series import series
from tillcast.operators import features
from tillcast.operators.panel import (
    roll_up_to_store_week,
    build_store_panel,
    with_conditions,
)
from tillcast.operators.splitting import (
    Fold,
    Timeline,
    build_expanding_folds,
    hide_validation_labels,
    assign_walk_forward_folds,
)
from tillcast.plans.quality import feature_leakage_audit
from tillcast.settings import FEATURE_BLOCKS, FeatureSettings, SplitSettings
from tillcast.sources.contracts import CONDITIONS, SALES
from tillcast.sources.literals import create_local_df

SHORT_LAGS = FeatureSettings(blocks=("lag_rolling",), lags=(1, 2), windows=(2,))


def create_panel(spark, *rows):
    """Create a panel DataFrame from (store, week, y) tuples."""
    dated_rows = [(store, week_end_date(week), y) for store, week, y in rows]
    return create_local_df(spark, dated_rows, "store long, week_end date, y double")


def create_conditions_feed(spark, *rows):
    """Create a store conditions DataFrame from (store, week, markdown1, cpi) tuples."""
    full_rows = [
        (store, week_end_date(week), 40.0, 3.0, markdown1, *[None] * 4, cpi, 8.0, False)
        for store, week, markdown1, cpi in rows
    ]
    return create_local_df(spark, full_rows, CONDITIONS.ddl)


def test_rollup_includes_negative_sales_and_duplicates_without_filling_gaps(spark):
    rows = [
        (1, 1, 0, 80.1, False),
        (1, 1, 0, 80.1, None),
        (1, 2, 0, -10.2, True),
        (2, 1, 3, None, None),
    ]
    sales_df = create_local_df(
        spark,
        [
            (store, dept, week_end_date(week), *rest)
            for store, dept, week, *rest in rows
        ],
        SALES.ddl,
    )
    assert collect_sorted_rows(roll_up_to_store_week(sales_df)) == [
        (1, week_end_date(0), 150.0, True, True, 3, 2),
        (2, week_end_date(3), None, False, False, 1, 1),
    ]
    assert collect_sorted_rows(build_store_panel(sales_df)) == [
        (1, week_end_date(0), 150.0, True)
    ]


def test_totals_are_exact_regardless_of_partitioning(spark):
    amounts = [1e9 + 0.01, -1e9, *[0.1] * 1000, 0.004, 0.001]
    sales_df = create_local_df(
        spark,
        [(1, 1, week_end_date(0), amount, False) for amount in amounts],
        SALES.ddl,
    )
    assert {build_store_panel(sales_df.repartition(n)).first().y for n in (1, 7)} == {
        100.02
    }


def test_train_cutoff_is_offset_by_whole_weeks():
    assert (SplitSettings().horizon_weeks, SplitSettings().train_cut) == (
        52,
        date(2012, 1, 2),
    )
    with pytest.raises(SettingsError):
        SplitSettings(train_end_date=date(2013, 1, 1))


def test_odd_validation_week_count_assigns_extra_week_to_calibration(spark):
    timeline = Timeline.of(
        create_panel(spark, *((1, week, 1.0) for week in (-1, 0, 1, 5, 60))),
        SplitSettings(),
    )
    assert (timeline.tune_weeks, timeline.calib_weeks) == (
        [week_end_date(0)],
        [week_end_date(1), week_end_date(5)],
    )


def test_out_of_order_windows_raise_leakage_error():
    with pytest.raises(LeakageError):
        Timeline(SplitSettings(), [], [week_end_date(-1)])
    with pytest.raises(LeakageError):
        Fold(1, week_end_date(2), week_end_date(2), week_end_date(3))


def test_folds_expand_and_train_weeks_precede_test_weeks(spark):
    weeks = [week_end_date(week) for week in range(5)]
    panel_df = create_panel(spark, *((1, week, float(week)) for week in range(5)))
    folds_df = assign_walk_forward_folds(panel_df, build_expanding_folds(weeks, 2, 2))
    assert collect_sorted_rows(
        folds_df.groupBy("fold", "role").agg(F.sort_array(F.collect_list("y")))
    ) == [
        (1, "test", [1, 2]),
        (1, "train", [0]),
        (2, "test", [3, 4]),
        (2, "train", [0, 1, 2]),
    ]
    assert build_expanding_folds(weeks[:4], 2, 2) == []


def test_lags_are_calendar_based_and_rolling_windows_are_row_based(spark):
    panel_df = create_panel(
        spark, (1, 0, 10.0), (1, 1, 30.0), (1, 3, 70.0), (2, 1, 5.0)
    )
    features_df = features.build_feature_matrix(
        panel_df, create_conditions_feed(spark), settings=SHORT_LAGS
    ).drop("y", "has_history")
    assert_rows(
        features_df,
        [
            (1, week_end_date(0), None, None, None, None),
            (1, week_end_date(1), 10.0, None, 10.0, None),
            (1, week_end_date(3), None, 30.0, 20.0, 200**0.5),
            (2, week_end_date(1), None, None, None, None),
        ],
    )


def test_validation_features_use_train_history_but_not_validation_labels(spark):
    masked_df = hide_validation_labels(
        create_panel(spark, (1, -1, 10.0), (1, 0, 20.0), (1, 1, 30.0), (2, 0, 9.0)),
        SplitSettings(),
    )
    features_df = features.build_feature_matrix(
        masked_df, create_conditions_feed(spark), settings=SHORT_LAGS
    ).where("split = 'valid'")
    assert collect_sorted_rows(
        features_df.select("store", "week_end", "y", "lag_1w", "has_history")
    ) == [
        (1, week_end_date(0), None, 10.0, True),
        (1, week_end_date(1), None, None, True),
        (2, week_end_date(0), None, None, False),
    ]


def test_indices_are_forward_filled_per_store_and_flagged(spark):
    conditions_df = create_conditions_feed(
        spark,
        (1, 0, None, None),
        (1, 1, None, 210.0),
        (1, 4, None, None),
        (2, 4, None, None),
    )
    assert collect_sorted_rows(
        features.forward_fill_indices(conditions_df).select(
            "store", "week_end", "cpi", "cpi_is_forward_filled"
        )
    ) == [
        (1, week_end_date(0), None, False),
        (1, week_end_date(1), 210.0, False),
        (1, week_end_date(4), 210.0, True),
        (2, week_end_date(4), None, False),
    ]


@pytest.mark.parametrize("omitted", FEATURE_BLOCKS)
def test_disabling_feature_block_leaves_other_blocks_unchanged(spark, omitted):
    panel_df = create_panel(spark, (1, 0, 10.0), (1, 1, 30.0), (2, 1, 5.0))
    conditions_df = create_conditions_feed(
        spark, (1, 0, 0.0, 200.0), (1, 0, 0.0, 200.0), (1, 1, None, None)
    )
    full_df = features.build_feature_matrix(panel_df, conditions_df)
    reduced_settings = FeatureSettings(
        blocks=tuple(block for block in FEATURE_BLOCKS if block != omitted)
    )
    reduced_df = features.build_feature_matrix(
        panel_df, conditions_df, settings=reduced_settings
    )
    assert (
        set(features.get_numeric_feature_names(reduced_settings))
        < set(reduced_df.columns)
        < set(full_df.columns)
    )
    assert collect_sorted_rows(reduced_df) == collect_sorted_rows(
        full_df.select(*reduced_df.columns)
    )


def test_feature_settings_reject_zero_lag_and_unknown_block():
    with pytest.raises(SettingsError):
        FeatureSettings(lags=(0,))
    with pytest.raises(SettingsError):
        FeatureSettings(blocks=("weather",))


def test_horizon_safe_features_ignore_weeks_after_forecast_origin(spark):
    def get_last_row(recent_sales):
        panel_df = create_panel(
            spark,
            *(
                (1, week, recent_sales if week > 56 else float(week))
                for week in range(61)
            )
        )
        return (
            panel_df.withColumns(features.horizon_safe_sales_features(4))
            .where(F.col("week_end") == week_end_date(60))
            .drop("y")
            .first()
        )

    assert get_last_row(-1.0) == get_last_row(1e6)
    assert (
        get_last_row(0.0).last_known,
        get_last_row(0.0).aged_mean_4w,
        get_last_row(0.0).year_ago,
    ) == (56.0, 54.5, 8.0)


def test_leakage_audit_detects_lookahead_feature(spark, sample, monkeypatch):
    def build_lookahead_block(settings, keys=("store",), value="y"):
        return {"next_week": F.lead(value).over(series(keys))}

    monkeypatch.setattr(features, "lag_rolling_block", build_lookahead_block)
    with pytest.raises(LeakageError, match="next_week"):
        feature_leakage_audit(spark, sample)


def test_metrics_weight_holidays_5x_and_stay_finite_for_zero_sales(spark):
    def compute_metrics(*rows):
        errors_df = create_local_df(
            spark, rows, "y_true double, y_pred double, is_holiday boolean"
        ).withColumns(error_terms())
        return errors_df.agg(*map(metric, ("mae", "rmse", "wape", "wmae", "wmape")))

    assert_rows(
        compute_metrics((50.0, 20.0, False), (-200.0, -160.0, True)),
        [(35.0, 1250**0.5, 0.28, 230 / 6, 1.6 / 6)],
    )
    assert_rows(compute_metrics((0.0, 2.0, None)), [(2.0, 2.0, None, 2.0, 2e8)])


@pytest.mark.parametrize("by_store", [False, True])
def test_with_conditions_joins_on_store_week_without_fan_out(spark, by_store):
    first_week = week_end_date(0)
    second_week = week_end_date(1)
    join_keys = [
        (1, first_week),
        (1, first_week),
        (1, second_week),
        (2, first_week),
        (3, first_week),
        (None, first_week),
        (1, None),
    ]
    panel_df = create_local_df(
        spark,
        [(y, *key) for y, key in enumerate(join_keys)],
        "y int, store long, week_end date",
    )
    condition_rows = [
        (1, first_week, 5.0),
        (2, first_week, None),
        (3, second_week, 6.0),
        (None, first_week, 7.0),
        (1, None, 8.0),
    ] * 2
    conditions_df = create_local_df(
        spark, condition_rows, "store long, week_end date, cpi double"
    )
    joined_df = with_conditions(
        panel_df,
        conditions_df,
        ["cpi", F.col("cpi").isNull().alias("is_late")],
        by_store,
    )
    expected_conditions = [
        (5.0, False),
        (5.0, False),
        (None, None),
        (None, True),
        *[(None, None)] * 3,
    ]
    assert joined_df.columns == ["store", "week_end", "y", "cpi", "is_late"]
    assert_rows(
        joined_df,
        [(*key, y, *expected_conditions[y]) for y, key in enumerate(join_keys)],
    )
