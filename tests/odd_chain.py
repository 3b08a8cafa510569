"""Synthetic dataset for a small retail chain, covering the edge cases that the jobs must handle."""

import json
import random
from datetime import datetime, time, timedelta
from pathlib import Path

from tests.support import week_end_date, write_rows

NAN = float("nan")
PAST, FUTURE = range(-105, 48), range(48, 88)
HOLIDAYS = [
    week
    for week in [*PAST, *FUTURE]
    if week_end_date(week).isocalendar().week in (6, 36, 47, 52)
]

# Store 4 opens late and has no stores row, 5 has constant sales, 6 has one week, 7 nets to zero and 8 has midweek dates.
OPEN_WEEKS = {
    1: PAST,
    2: PAST,
    3: [*range(-105, -40), *range(-31, 48)],
    4: range(20, 48),
    8: range(-70, 10),
}
STORE_ROWS = [
    (1, "A", None),
    (2, "a ", 900),
    (3, "", 500),
    (5, None, 500),
    (7, "é", 1),
    (9, "A", 7),
    (11, "Z", 2),
]

# Synthetic raw files, intentionally malformed.
RAW_FILES = [
    (
        "train",
        "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,1,2012-01-06,10.5,TRUE\n\n1,1,2012-01-06,-3,false\n",
        3,
    ),
    (
        "train",
        "IsHoliday,Date,Note,Weekly_Sales,Dept,Store,Store\r\nTrue,2012-02-29,é,7,2,3,x\r\n",
        2,
    ),
    (
        "train",
        "Store,Dept,Date,Weekly_Sales,IsHoliday\r1,1,2011-02-29,1e3,yes\r 1,١,2012-1-6,.5,TRUE\r1,1\r\r",
        None,
    ),
    (
        "train",
        "Store,Dept,Date,Weekly_Sales,IsHoliday\n1234567890123456789,NA,0000-01-01,NaN,true ",
        1,
    ),
    ("train", "store,Dept,Date,IsHoliday\n1,x,2012-01-06,\n", 1),
    ("test", "Store,Dept,Date,IsHoliday,Weekly_Sales\n007,1,2013-01-04,FALSE,oops", 1),
    ("test", "\nStore,Dept,Date,IsHoliday\n", 1),
    (
        "features",
        "Store,Date,Temperature,Fuel_Price,CPI,Unemployment,IsHoliday\n1,2012-01-06,-4.5,3,NA,,false\n",
        1,
    ),
    (
        "features",
        "Store,Date,Temperature,Fuel_Price,IsHoliday,CPI,Unemployment,MarkDown2\n1,2012-01-06,1,3,true",
        1,
    ),
    (
        "features",
        "Store,Date,Temperature,Fuel_Price,IsHoliday,CPI,MarkDown1\n1,2012-01-06,,3,true,2,+5\n",
        1,
    ),
    ("stores", 'Store,Type,Size\n1,a ,10\n2,NA,20\n3,"B,C",30\n4,日本,40\n', 4),
    ("stores", None, 3),
    ("stores", "", 0),
    ("prices", "Store,Price\n1,2\n", 1),
]

_SETTINGS = {
    "split": {"train_end_date": "2011-12-31", "valid_end_date": "2012-12-31"},
    "tree": {"max_depth": 3, "min_samples_leaf": 10},
}
_MANIFEST = {
    "config_snapshot": _SETTINGS,
    "metrics_summary": {"naive": {"wmae": 5.5, "wmape": 1}},
    "horizon_weeks": 52,
}

# Synthetic manifests: the first two are valid, the rest are intentionally malformed or have the wrong types.
MANIFEST_DETAILS = [
    json.dumps(_MANIFEST),
    "\n " + json.dumps(_MANIFEST, indent=2) + "\n",
    json.dumps(_MANIFEST)[:-1],
    json.dumps(_MANIFEST) + " x",
    json.dumps(_MANIFEST) + ", {}",
    json.dumps([_MANIFEST]),
    str(_MANIFEST),
    None,
    "",
    "null",
    "{}",
    '{"metrics_summary": {}, "horizon_weeks": 2.5, "config_snapshot": []}',
    '{"metrics_summary": [1], "horizon_weeks": "52", "config_snapshot": {"tree": {"max_depth": {"a": 1}}}}',
    '{"metrics_summary": {"a": {"wmae": 1}, "a": {"wmae": 2}, "A": 7, "b.c": null, "é": {"wmae": "3", "wmape": true}}}',
    '{"config_snapshot": {"split": {"train_end_date": "2012-12-31", "valid_end_date": "2012-12-01"}}}',
    '{"config_snapshot": {"split": {"train_end_date": "2012-02-30", "valid_end_date": 20121231}}}',
]


def write_edge_case_dataset(data_dir: Path) -> None:
    """Write all edge-case tables to ``data_dir``."""
    rng = random.Random(7)
    tables = {
        "dept_sales": _add_duplicates(_generate_sales(rng), rng),
        "dept_requests": _add_duplicates(_generate_requests(rng), rng),
        "store_conditions": _add_duplicates(_generate_conditions(rng), rng),
        "stores": STORE_ROWS,
        "holiday_weeks": [(week_end_date(week), "feast") for week in HOLIDAYS],
        "raw_files": [
            (
                file_id,
                kind,
                f"{kind}_{file_id}.csv",
                datetime(2013, 1, 1),
                expected_row_count,
                text,
            )
            for file_id, (kind, text, expected_row_count) in enumerate(RAW_FILES)
        ],
        "scoring_uploads": _generate_uploads(rng),
        "forecast_log": _add_duplicates(_generate_forecasts(rng), rng),
        "attribution_log": _add_duplicates(_generate_attributions(rng), rng),
        "run_manifests": [
            (write_id, *record)
            for write_id, record in enumerate(_generate_manifest_writes())
        ],
        "run_history": _add_duplicates(_generate_history(rng), rng),
    }
    for table_name, rows in tables.items():
        write_rows(data_dir, table_name, rows)


def _add_duplicates(rows, rng):
    rows = list(rows)
    return rows + rng.choices(rows, k=len(rows) // 10)


def _inject_missing_value(value, rng, probability=0.06):
    return rng.choice([None, NAN]) if rng.random() < probability else value


def _generate_holiday_flag(week, rng):
    return rng.choice([None, True, False]) if rng.random() < 0.05 else week in HOLIDAYS


def _generate_sales(rng):
    def build_row(store, dept, week, amount, day_offset=0):
        week_end = week_end_date(week) + timedelta(days=day_offset)
        loaded_at = datetime.combine(week_end, time(23, 30)) + timedelta(
            days=rng.choice([1, 1, 1, 7, 8, 120])
        )
        return (
            store,
            dept,
            week_end,
            amount,
            _generate_holiday_flag(week, rng),
            loaded_at,
        )

    for store, weeks in OPEN_WEEKS.items():
        for dept in range(1, 7 if store == 1 else 3):
            for week in weeks:
                base_amount = round(
                    rng.gauss(1000 * store + 400 * (week in HOLIDAYS), 200), 2
                )
                amount = (
                    rng.choice([0.0, 0.03, -4200.0, 12.3451])
                    if rng.random() < 0.04
                    else base_amount
                )
                if rng.random() < 0.93:
                    yield build_row(
                        store,
                        dept,
                        week,
                        _inject_missing_value(amount, rng),
                        -2 if store == 8 and week % 5 == 0 else 0,
                    )
    yield from (build_row(5, 1, week, 0.0) for week in range(-30, 30))
    yield from (
        build_row(6, 9, 3, 0.4),
        build_row(7, 1, -3, 50.0),
        build_row(7, 1, -2, -50.0),
        build_row(10, 8, 5, None),
    )


def _generate_requests(rng):
    for store, dept in [
        (1, 1),
        (1, 70),
        (2, 1),
        (2, 6),
        (4, 1),
        (9, 1),
        (9, 71),
        (10, 8),
        (11, 72),
        (12, 73),
    ]:
        for week in range(47, 89):
            yield store, dept, week_end_date(week), _generate_holiday_flag(week, rng)
    yield from (
        (3, 1, week_end_date(-35), None),
        (2, 1, week_end_date(50) + timedelta(days=1), True),
    )


def _generate_conditions(rng):
    for store in (1, 2, 3, 5, 8, 9):
        for week in [*PAST, *FUTURE]:
            markdowns = [
                (
                    _inject_missing_value(rng.choice([0.0, -5.0, 80.5]), rng, 0.8)
                    if week > -12
                    else None
                )
                for _ in range(5)
            ]
            has_indices = store != 2 and -90 < week < 75
            macro_indices = [
                _inject_missing_value(level + week // 8, rng) if has_indices else None
                for level in (200.0, 20.0)
            ]
            temperature = _inject_missing_value(round(rng.uniform(-10, 90), 1), rng)
            if rng.random() < 0.95:
                yield store, week_end_date(
                    week
                ), temperature, 3.3, *markdowns, *macro_indices, _generate_holiday_flag(
                    week, rng
                )


def _generate_uploads(rng):
    for row_id in range(80):
        upload_id = row_id // 8
        model = [
            "naive52",
            "decision_tree",
            "Naive52",
            "decision_tree ",
            "random_forest",
        ][upload_id % 5]
        numeric_values = [
            _inject_missing_value(rng.choice([0.0, -20.0, 900.0, 4100.5]), rng, 0.2)
            for _ in range(15)
        ]
        actual = None if upload_id == 3 else numeric_values[0]
        store_week_key = (
            rng.choice([1, 2, None]),
            rng.choice([week_end_date(40), None]),
        )
        calendar_features = (2012, rng.choice([10, None]), rng.choice([41, None]), 1)
        upload_metadata = (
            datetime(2013, 1, 1),
            model,
            11 if upload_id == 6 else 1 + upload_id,
        )
        yield row_id, upload_id, *upload_metadata, *store_week_key, actual, rng.choice(
            [0, 1, None]
        ), 900, *numeric_values[1:], *calendar_features


def _generate_forecasts(rng):
    runs = {
        "full/é 1": (
            ["naive", "boosted_trees", "boosted_trees_tuned", "Naive"],
            range(-2, 60),
        ),
        "short_20130101_000000": (["_tuned", "", "adaboost"], range(44, 47)),
    }
    for run_id, (models, weeks) in runs.items():
        for model in models:
            for store in (1, 2, 4, 5, 9):
                for week in weeks:
                    forecast = _inject_missing_value(
                        round(rng.gauss(4000, 2500), -1), rng
                    )
                    yield run_id, model, store, week_end_date(week), rng.choice(
                        [0, 1, 4, 5, 13, 40]
                    ), forecast


def _generate_attributions(rng):
    for model in ("boosted_trees", "flat"):
        for fold in (1, 2, 5):
            for week in range(12):
                effects = [
                    {
                        "feature": rng.choice(
                            ["lag_1", "Lag_1", "cpi", "size", f"only_{fold}", None]
                        ),
                        "feature_value": _inject_missing_value(
                            float(rng.choice([0, 0, 0, 1, rng.randint(2, 50)])),
                            rng,
                            0.2,
                        ),
                        "effect": _inject_missing_value(
                            0.0 if model == "flat" else float(rng.randint(-4, 4)), rng
                        ),
                    }
                    for _ in range(6)
                ]
                logged_effects = rng.choice(
                    [effects, effects, [*effects, None], [], None]
                )
                yield "full/é 1", model, fold, 1, week_end_date(week), logged_effects


def _generate_manifest_writes():
    started_at = datetime(2013, 3, 1, 8, 0, 0, 250)
    finished_at = started_at + timedelta(seconds=90.5)
    for i, details in enumerate(MANIFEST_DETAILS):
        run_id = f"fit_20130301_0800{i:02d}"
        yield run_id, "fit", started_at, finished_at, "success", ["reports"], details
        yield run_id, "fit", started_at, started_at, "running", ["reports"], None
    for run_id in [
        "fit_20130301_080000_2",
        "_20130301_080000",
        "fit_20130301_080000\n",
        "𐀀_20130301_080000",
        "x",
    ]:
        yield run_id, "fit", started_at, finished_at, "failed", [
            "reports",
            "reports",
            None,
        ], MANIFEST_DETAILS[0]
        yield run_id, "fit", started_at, finished_at, "success", [
            "Reports"
        ], MANIFEST_DETAILS[0]
    yield "ｚ_20130301_080000", "fit", started_at, started_at, "running", [
        "reports",
        "drafts",
    ], MANIFEST_DETAILS[0]
    yield "full/é 1", "full", started_at, finished_at, "success", [
        "predictions"
    ], MANIFEST_DETAILS[0]
    yield "short_20130101_000000", "full", started_at, finished_at + timedelta(
        days=1
    ), "failed", ["predictions"], MANIFEST_DETAILS[0]
    yield "quiet_20130101_000000", "full", started_at, finished_at, "Success", [], MANIFEST_DETAILS[
        0
    ]


def _generate_history(rng):
    for i in range(40):
        run_id = f"fit_20130301_07{i:02d}00"
        started_at = datetime(2013, 2, 1 + i // 3)
        for model in ("naive", "boosted_trees"):
            error_metrics = [
                _inject_missing_value(float(rng.randint(1, 99)), rng, 0.2)
                for _ in range(2)
            ]
            yield run_id, started_at, "fit", model, *error_metrics, None, rng.choice(
                ["success", "success", "failed"]
            )
    yield "fit_20130301_080000", datetime(
        2013, 3, 1
    ), "fit", "naive", 1.0, 2.0, 0.9, "failed"
