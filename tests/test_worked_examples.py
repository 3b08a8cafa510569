"""Test each exact job on small inputs with default settings against hand-computed values.

Week 0 ends on 2012-01-06 and is the first validation week, so negative weeks are training weeks.
"""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, week_end_date, write_rows
from tillcast.cli import jobs
from tillcast.sources.published import VersionedFolder, read_by_run

JOBS = jobs()
EMPTY_TABLES = dict.fromkeys(
    ["dept_sales", "dept_requests", "store_conditions", "stores", "holiday_weeks"], ()
)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes the input tables (empty by default) and returns a function to run a job by name."""

    def write_inputs(sales=(), **tables):
        for name, rows in (EMPTY_TABLES | {"dept_sales": sales} | tables).items():
            write_rows(tmp_path, name, rows)
        return lambda job, **settings: JOBS[job](spark, tmp_path, **settings)

    return write_inputs


def make_sales_rows(store, amounts, first_week=0, dept=1, holidays=()):
    """Build sales rows from a sequence of consecutive weekly amounts or a week-to-amount mapping."""
    weekly_amounts = (
        amounts.items() if isinstance(amounts, dict) else enumerate(amounts, first_week)
    )
    return [
        (store, dept, week_end_date(week), amount, week in holidays)
        for week, amount in weekly_amounts
    ]


def make_conditions_row(store, week, markdown=None, cpi=None, is_holiday=False):
    return (
        store,
        week_end_date(week),
        50.0,
        3.0,
        markdown,
        *[None] * 4,
        cpi,
        None,
        is_holiday,
    )


def make_forecast_rows(model, store, forecasts, run_id="r"):
    """Build forecast rows from a week-to-prediction mapping, each with a horizon of ``week + 1``."""
    return [
        (run_id, model, store, week_end_date(week), week + 1, y_pred)
        for week, y_pred in forecasts.items()
    ]


def test_conformal_intervals_calibrate_only_on_second_half_of_validation(given):
    # The calibration window is weeks 20 to 39. Store 1 has errors of 1 to 20; store 2 has 18 errors of 0.5.
    forecasts = make_forecast_rows(
        "m", 1, {week: 10 + (week - 19 if week >= 20 else 999) for week in range(41)}
    )
    forecasts += make_forecast_rows("m", 2, dict.fromkeys(range(20, 38), 10.5))
    forecasts += make_forecast_rows("m", 3, {20: 10.0}) + make_forecast_rows(
        "few", 1, {30: 9}
    )
    run = given(
        [row for store in (1, 2, 3) for row in make_sales_rows(store, [10] * 40)],
        forecast_log=forecasts * 2,
    )
    # Across all 39 errors, k = ceil(0.95 * 40) = 38 selects the second largest.
    intervals_df = run("conformal_intervals").where(
        F.col("week_end").isin(week_end_date(30), week_end_date(40))
        & (F.col("store") == 1)
    )
    expected = [
        ("m", 10.0, 21.0, 2.0, 40.0),
        ("m", None, 31.0, 12.0, 50.0),
        ("few", 10.0, 9.0, None, None),
    ]
    assert_rows(intervals_df.drop("run_id", "store", "week_end"), expected)
    store_quantiles_df = (
        run("conformal_quantiles_by_store")
        .where("model_name = 'm'")
        .drop("run_id", "model_name")
    )
    assert_rows(
        store_quantiles_df,
        [
            (1, 20, 20, 20.0, 19.0, 20.0),
            (2, 18, 19, None, 19.0, 19.0),
            (3, 1, 2, None, 19.0, 19.0),
        ],
    )


def test_cold_start_falls_back_to_department_then_store_type_then_overall_mean(given):
    requests = [
        (store, dept, week_end_date(9))
        for store, dept in [(1, 1), (1, 2), (1, 2), (3, 7), (4, 7)]
    ]
    stores = [(1, "A"), (2, "B"), (3, "A")]
    run = given(
        make_sales_rows(1, [10, 20]) + make_sales_rows(2, [60], dept=2),
        dept_requests=requests,
        stores=stores,
    )
    expected = [
        (1, 1, 1, True, True, None, None),
        (1, 2, 1, False, True, "dept", 60.0),
        (3, 7, 1, False, False, "store_type", 15.0),
        (4, 7, 1, False, False, "overall", 30.0),
    ]
    assert_rows(run("cold_start_fallback"), expected)


def test_request_lag_features_use_only_historical_sales(given):
    requests = [
        (1, 1, week_end_date(1)),
        (1, 1, week_end_date(2)),
        (1, 1, week_end_date(3)),
        (9, 1, week_end_date(2)),
    ]
    run = given(
        make_sales_rows(1, [10, 30]),
        dept_requests=requests,
        store_conditions=[
            make_conditions_row(1, 0, cpi=200),
            make_conditions_row(1, 3, cpi=210),
        ],
    )
    columns = [
        "store",
        "horizon",
        "has_history",
        "lag_1w",
        "rolling_mean_4w",
        "cpi",
        "cpi_is_forward_filled",
    ]
    expected = [
        (1, 1, True, 30.0, 20.0, 200.0, True),
        (1, 2, True, None, 20.0, 210.0, False),
    ]
    assert_rows(
        run("request_feature_matrix").select(*columns),
        [*expected, (9, 1, False, None, None, None, False)],
    )


def test_gaps_are_reported_and_interpolated(given):
    run = given(
        make_sales_rows(1, {0: 10, 3: 40, 4: None, 6: -20})
        + make_sales_rows(1, {5: 0}, dept=2)
    )
    expected_gaps = [
        (1, 1, week_end_date(3), week_end_date(0), 21, 2, True),
        (1, 1, week_end_date(6), week_end_date(4), 14, 1, False),
    ]
    assert_rows(run("series_time_gaps"), expected_gaps)
    expected_grid = [
        (1, week_end_date(week), float(y), week in (1, 2, 4))
        for week, y in enumerate([10, 20, 30, 40, 20, 0, -20])
    ]
    assert_rows(run("weekly_grid_interpolation"), expected_grid)


@pytest.fixture
def two_models(given):
    """Return a job runner over weekly sales of 100 and forecasts from two models.

    The absolute errors in the regular and holiday weeks are 30 and 6 for naive, and 0 and 24 for adaboost.
    """
    forecasts = make_forecast_rows(
        "naive", 1, {0: 130, 1: 94, 2: 100}
    ) + make_forecast_rows("adaboost", 1, {0: 100, 1: 124})
    other_forecasts = make_forecast_rows("naive", 2, {0: 7}) + make_forecast_rows(
        "naive", 1, {0: 99}, run_id="other"
    )
    return given(
        make_sales_rows(1, [100] * 3, holidays=[1]),
        forecast_log=forecasts + other_forecasts,
    )


def test_best_horizons_and_chain_totals(two_models):
    best_horizons_df = (
        two_models("best_horizon_per_model")
        .where("run_id = 'r' AND metric = 'mae'")
        .drop("run_id", "metric")
    )
    assert_rows(best_horizons_df, [("naive", 3, 0.0, -1.0), ("adaboost", 1, 0.0, -1.0)])
    totals_df = two_models("chain_total_pivot").where(
        (F.col("run_id") == "r") & (F.col("week_end") == week_end_date(0))
    )
    assert_rows(
        totals_df.drop("run_id", "week_end"),
        [(2, 100.0, 137.0, None, None, 100.0, None, None)],
    )


def test_holiday_weight_changes_ranking_and_rerun_preserves_other_reports(
    spark, two_models, tmp_path
):
    ranking_df = (
        two_models("model_evaluation_run", out_dir=tmp_path / "out")
        .where("run_id = 'r'")
        .drop("run_id")
    )
    expected = [
        ("naive", 1, 2, 18.0, 0.18, 0.0, 2),
        ("adaboost", 1, 2, 12.0, 0.12, 1 / 3, 1),
        ("naive", 5, 2, 10.0, 0.1, 0.0, 1),
        ("adaboost", 5, 2, 20.0, 0.2, -1.0, 2),
    ]
    assert_rows(ranking_df, expected)
    two_models(
        "model_evaluation_run",
        out_dir=tmp_path / "out",
        run_ids=["r"],
        holiday_weights=[2],
    )
    report_df = read_by_run(spark, tmp_path / "out", "json").where(
        "model_name = 'naive' AND segment = 'cold_start'"
    )
    expected_after_rerun = [("r", 2, 14.0), ("other", 1, 1.0), ("other", 5, 1.0)]
    assert_rows(
        report_df.select("run_id", "holiday_weight", "wmae"), expected_after_rerun
    )


@pytest.mark.parametrize(
    ("job", "condition", "column"),
    [
        ("forecast_metrics_by_horizon", "pooled", "wmae"),
        ("error_breakdown", "dimension = 'history'", "wmae"),
        (
            "model_comparison",
            "segment = 'all' AND horizon_group = 'all' AND metric_name = 'wmae'",
            "metric_value",
        ),
    ],
)
def test_reports_apply_holiday_weight(two_models, job, condition, column):
    report_df = two_models(job, holiday_weight=3).where(
        f"model_name = 'adaboost' AND {condition}"
    )
    assert_rows(report_df.select(column), [(18.0,)])


def test_seasonal_baseline_department_backtest_and_training_with_custom_holiday_weight(
    given,
):
    run = given(
        make_sales_rows(1, {-52: 10, -51: 30, 0: 14})
        + make_sales_rows(1, {2: 0.5}, dept=2, holidays=[2])
    )
    backtest_df = run("dept_naive_backtest").drop("wmape")
    history_metrics = (1, 0, 4.0)
    cold_start_metrics = (1, 1, 19.5)
    expected = [
        ("normal", *history_metrics),
        ("has_history", *history_metrics),
        ("near_zero", *cold_start_metrics),
        ("cold_start", *cold_start_metrics),
    ]
    assert_rows(backtest_df, [("all", 2, 1, (4 + 5 * 19.5) / 6), *expected])
    scores_df = run("baseline_training_run", holiday_weight=3).drop(
        "model_name", "wmape"
    )
    assert_rows(
        scores_df, [(2, 2, 1, (4 + 3 * 19.5) / 4), (2, 2, 1, (6 + 3 * 19.5) / 4)]
    )


def test_chain_trends_by_week_and_month(given):
    run = given(
        make_sales_rows(1, [10, 20, 30], first_week=-2) + make_sales_rows(2, {0: 30}),
        holiday_weeks=[(week_end_date(-1), "feast")],
    )
    expected_trends = [
        (10.0, 15.0, 30.0, -5.0),
        (20.0, 30.0, 30.0, -10.0),
        (60.0, 30.0, 30.0, 30.0),
    ]
    assert_rows(
        run("chain_decomposition"),
        [
            (week_end_date(week), *row, 0.0)
            for week, row in enumerate(expected_trends, -2)
        ],
    )
    assert_rows(
        run("monthly_sales_trend"), [("2011-12", 2, 1, 15.0), ("2012-01", 2, 2, 30.0)]
    )
    expected_profile = [
        (2011, 1, 10.0, 10.0, False, 23, 2),
        (2011, 1, 20.0, 20.0, True, 30, 1),
    ]
    assert_rows(
        run("weekly_sales_profile").drop("week_end"),
        [*expected_profile, (2012, 2, 60.0, 30.0, False, None, None)],
    )
    calendar_df = (
        run("holiday_calendar_features").where("store = 1").drop("store", "week_end")
    )
    assert_rows(
        calendar_df,
        [
            (51, week_end_date(-1), 7, False),
            (52, week_end_date(-1), 0, True),
            (1, None, None, False),
        ],
    )


def test_missing_conditions_are_counted_once_and_forward_filled_per_store(given):
    run = given(
        store_conditions=[
            make_conditions_row(1, -1),
            make_conditions_row(1, 0, 0.0, 200),
            make_conditions_row(1, 1),
            make_conditions_row(1, 1),
            make_conditions_row(2, 0),
        ]
    )
    audit_df = (
        run("condition_missing_audit").where("column_name = 'cpi'").drop("column_name")
    )
    assert_rows(
        audit_df,
        [
            (
                3,
                0.75,
                2,
                week_end_date(-1),
                week_end_date(1),
                week_end_date(0),
                week_end_date(0),
                3,
                2,
                week_end_date(0),
            )
        ],
    )
    monthly_df = (
        run("monthly_missing_rates")
        .where("column_name = 'markdown1'")
        .drop("column_name")
    )
    assert_rows(
        monthly_df, [("2011-12", 1, 1, 1.0, 0.0), ("2012-01", 3, 2, 2 / 3, 1 / 3)]
    )
    weekly_df = (
        run("weekly_missing_counts")
        .where("column_name = 'cpi'")
        .select("week_end", "n_null")
    )
    assert_rows(weekly_df, [(week_end_date(week), 1) for week in (-1, 0, 1)])
    filled_df = run("macro_forward_fill").select(
        "store", "cpi", "cpi_is_forward_filled"
    )
    assert_rows(
        filled_df,
        [(1, None, False), (1, 200.0, False), (1, 200.0, True), (2, None, False)],
    )


def test_data_quality_checks_count_duplicates_nulls_and_mismatches(given):
    sales = [
        *make_sales_rows(1, [5, None], holidays=[0]),
        *make_sales_rows(1, [5], holidays=[0]),
        *make_sales_rows(1, [-10], dept=2),
    ]
    run = given(
        sales, store_conditions=[make_conditions_row(1, 0)] * 2, stores=[(1, "A", 9)]
    )
    overview_df = (
        run("dataset_overview")
        .where("table_name IN ('dept_sales', 'stores')")
        .drop("table_name")
    )
    assert_rows(
        overview_df,
        [(4, 6, 1, week_end_date(0), week_end_date(1), 1), (1, 3, 1, None, None, 0)],
    )
    null_profile_df = (
        run("null_profile").where("table_name = 'dept_sales'").drop("table_name")
    )
    assert_rows(null_profile_df, [("weekly_sales", 1, 25.0), ("loaded_at", 4, 100.0)])
    assert_rows(
        run("holiday_source_mismatches"), [("train", 1, week_end_date(0), False, 3, 2)]
    )
    assert_rows(run("join_integrity_audit"), [(1, 4, 2, 3, 4, 1, 7, False)])
    expected_sign_audit = [
        ("raw", 2012, 3, 1, 0, 0, -10.0, 0.0, -10.0, None),
        ("store_week", 2012, 1, 0, 1, 1, 0.0, 0.0, 0.0, 0),
    ]
    assert_rows(run("sales_sign_audit"), expected_sign_audit)


def test_distribution_of_five_weeks_with_one_outlier(given):
    conditions = [
        make_conditions_row(1, 0),
        make_conditions_row(1, 1, -1.0),
        make_conditions_row(1, 2),
        make_conditions_row(1, 3, 0.0),
    ]
    run = given(make_sales_rows(1, [0, 10, 20, 30, 100]), store_conditions=conditions)
    # With a mean of 32, the squared deviations sum to 6280 and the cubed deviations sum to 269280.
    skewness = 269280 / 5 / (6280 / 5) ** 1.5 * math.sqrt(20) / 3
    expected_stats = (
        "y",
        5,
        32.0,
        math.sqrt(1570),
        0.0,
        10.0,
        20.0,
        30.0,
        100.0,
        20.0,
        skewness,
    )
    assert_rows(run("numeric_describe").where("column_name = 'y'"), [expected_stats])
    correlations_df = run("correlation_matrix").where(
        "column_a = 'y' AND column_b IN ('y', 'lag_1', 'temperature')"
    )
    expected = [
        ("y", 5, 1.0, 1),
        ("lag_1", 4, 1400 / math.sqrt(500 * 5000), 2),
        ("temperature", 4, None, None),
    ]
    assert_rows(correlations_df.drop("column_a"), expected)
    box_plots_df = (
        run("sales_box_plots").where("dimension = 'holiday'").drop("dimension")
    )
    assert_rows(box_plots_df, [("regular", 5, 10.0, 20.0, 30.0, 0.0, 30.0, 1)])
    bins_df = (
        run("sales_histograms")
        .where("population = 'raw' AND n > 0")
        .select("bin", "lower_edge", "n")
    )
    assert_rows(bins_df, [(edge + 1, float(edge), 1) for edge in (0, 10, 20, 30, 99)])
    expected_markdown_effect = [
        ("markdown", week_end_date(1), 2, 20.0, 15.0, 20.0, 25.0),
        ("none", week_end_date(1), 1, 20.0, 20.0, 20.0, 20.0),
    ]
    assert_rows(run("markdown_effect"), expected_markdown_effect)
    whiskers_df = run("markdown_box_plots").select("n", "whisker_low", "whisker_high")
    assert_rows(whiskers_df, [(2, 10.0, 30.0), (1, 20.0, 20.0)])


def test_holiday_effect_labels_by_week_and_rounds_millions_half_to_even(given):
    run = given(
        make_sales_rows(1, {0: 10_000, 1: 40_000, 5: 35_000, 9: 5_000}, holidays=[5, 9])
    )
    effect_df = run("holiday_effect").select(
        "holiday_name", "n", "median_sales", "mean_millions"
    )
    expected_holidays = [
        ("Super Bowl", 1, 35e3, 0.04),
        ("Other Holiday", 1, 5e3, 0.0),
        ("All Holidays", 2, 20e3, 0.02),
    ]
    assert_rows(effect_df, [("Regular Week", 2, 25e3, 0.02), *expected_holidays])


def test_store_and_department_sales_rankings_and_volatility(given):
    sales = (
        make_sales_rows(1, [10, 20, 30], -2)
        + make_sales_rows(2, [29, 30, 31], -2, dept=2)
        + make_sales_rows(3, [-50], dept=3)
    )
    run = given(sales, stores=[(1, "A", 5), (2, "A", 4), (3, None, None)])
    expected_pareto = [
        (2, 90.0, 1, 0.9, 0.9),
        (1, 60.0, 2, 0.6, 1.5),
        (3, -50.0, 3, -0.5, 1.0),
    ]
    assert_rows(run("dept_pareto").drop("is_top_ten"), expected_pareto)
    ranking_df = run("store_sales_ranking").select(
        "store", "mean_sales", "mean_rank", "mover"
    )
    assert_rows(
        ranking_df,
        [(2, 30.0, 1, "fast"), (1, 20.0, 2, "medium"), (3, -50.0, 3, "slow")],
    )
    store_types_df = run("store_type_summary").select(
        "store_type", "n_stores", "mean_level", "n_sized", "size_correlation"
    )
    assert_rows(
        store_types_df,
        [
            ("A", 2, 25.0, 2, -1.0),
            ("unknown", 1, -50.0, 0, None),
            ("all", 3, 0.0, 2, -1.0),
        ],
    )
    volatility_rows = sorted(
        run("store_volatility")
        .select("store", "cv", "is_volatile", "cv_rank")
        .collect()
    )
    assert volatility_rows == [(1, 0.5, True, 1), (2, 1 / 30, False, 2)]
    assert_rows(
        run("store_target_encoding"),
        [(1, 2, True, 15.0), (2, 2, True, 29.5), (3, 0, False, 22.25)],
    )


def test_split_timeline_flags_request_overlapping_calibration(given):
    run = given(
        make_sales_rows(1, [1] * 5, -2),
        dept_requests=[(1, 1, week_end_date(2)), (1, 1, week_end_date(3))],
    )
    timeline_df = run("split_timeline").select(
        "split", "n_rows", "first_week", "gap_days", "in_order", "n_overlap"
    )
    expected_earlier_splits = [
        ("train", 2, week_end_date(-2), None, True, 0),
        ("tune", 1, week_end_date(0), 7, True, 0),
    ]
    assert_rows(
        timeline_df,
        [
            *expected_earlier_splits,
            ("calib", 2, week_end_date(1), 7, True, 0),
            ("test", 2, week_end_date(2), 0, False, 1),
        ],
    )


VALID_FILES = {
    "train": "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,1,2012-01-06,-3,TRUE\n",
    "test": "Store,Dept,Date,IsHoliday\r\n1,1,2013-01-04,FALSE",
    "features": "Store,Date,Temperature,Fuel_Price,CPI,Unemployment,IsHoliday\r1,2012-01-06,4,3,NA,,FALSE\r",
    "stores": "Store,Type,Size\n1,A,10\n",
}
# Synthetic deliveries; all but the first are deliberately invalid.
DELIVERIES = {
    "": VALID_FILES,
    "long one/é": VALID_FILES | {"stores": "Store,Type,Size\n1,A,10\n\n"},
    "bad": VALID_FILES | {"stores": "Store,Size\nx,\ny,1\n", "test": ""},
    "half": {"train": VALID_FILES["train"]},
    "stray": {"prices": "Price\n1\n"},
}


def test_delivery_validation_matches_for_table_and_csv_inputs(
    spark, given, tmp_path, caplog
):
    file_rows = [(0, "train", "train.csv", datetime(2012, 1, 1), 7, "superseded")]
    for folder, contents_by_kind in DELIVERIES.items():
        (tmp_path / "csv" / folder).mkdir(parents=True, exist_ok=True)
        for kind, content in contents_by_kind.items():
            (tmp_path / "csv" / folder / f"{kind}.csv").write_bytes(content.encode())
            file_rows.append(
                (
                    len(file_rows),
                    kind,
                    f"{folder}/{kind}.csv".lstrip("/"),
                    datetime(2013, 1, 1),
                    1,
                    content,
                )
            )
    run = given(raw_files=file_rows)
    failures_df = (
        run("raw_file_contract_report")
        .where("file_kind = 'stores'")
        .drop("file_id", "file_kind")
    )
    assert_rows(
        failures_df,
        [
            ("Type", "missing_column", 1, 1),
            ("Store", "type", 2, 2),
            ("Size", "null", 1, 2),
        ],
    )

    expected = [
        ("", 0, 4, 0, 0, "ready"),
        ("long one/é", 0, 5, 1, 0, "miscounted"),
        ("bad", 0, 4, 2, 8, "invalid"),
        ("half", 3, 1, 0, 0, "incomplete"),
        ("stray", 4, 0, 0, 0, "incomplete"),
    ]
    assert_rows(run("delivery_folder_gate", out_dir=tmp_path / "out"), expected)
    assert "2 rows instead of 1" in caplog.text
    findings_df = spark.read.parquet(VersionedFolder(spark, tmp_path / "out").latest())
    assert_rows(
        findings_df.groupBy("problem").count(),
        [("missing", 7), ("miscounted", 3), ("failures", 7)],
    )
    expected_row_counts = {f"{kind}.csv": 1 for kind in VALID_FILES}
    assert_rows(
        run(
            "delivery_folder_gate",
            csv_dir=tmp_path / "csv",
            expected_rows=expected_row_counts,
        ),
        expected,
    )
