"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import assert_rows, week_end_date, collect_sorted_rows, write_rows
from tillcast.settings import FeatureSettings
from tillcast.sources import tables
from tillcast.sources.published import KeyedTable
from tillcast.streaming.conditions import stream_latest_macro
from tillcast.streaming.features import incremental_feature_refresh
from tillcast.streaming.sales import stream_forecast_monitor, stream_store_week_rollup
from tillcast.streaming.uploads import stream_upload_scoring

SOURCE_TABLE_BY_STREAM = {
    stream_store_week_rollup: "dept_sales",
    stream_forecast_monitor: "dept_sales",
    stream_latest_macro: "store_conditions",
    stream_upload_scoring: "scoring_uploads",
}


def read_shuffled_rows(data_dir, table_name):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]
    return random.Random(3).sample(rows, len(rows))


@pytest.fixture
def inbox(odd_chain, tmp_path):
    """Create an input directory containing only the forecast log."""
    write_rows(
        tmp_path / "inbox",
        "forecast_log",
        read_shuffled_rows(odd_chain, "forecast_log"),
    )
    return tmp_path / "inbox"


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_STREAM)
def test_stream_without_input_files_returns_empty_table(spark, inbox, job):
    (inbox / f"{SOURCE_TABLE_BY_STREAM[job]}.parquet").mkdir()
    assert job(spark, inbox).count() == 0


def test_late_arriving_row_updates_its_week_and_dependent_lag_features(spark, tmp_path):
    def write_batch(name, month_day, *rows):
        sales = [
            (store, 1, week_end_date(week), amount, False, datetime(2012, *month_day))
            for store, week, amount in rows
        ]
        write_rows(tmp_path, "dept_sales", sales, name)

    def refresh_and_collect_changes():
        features_df = incremental_feature_refresh(
            spark,
            tmp_path,
            tmp_path / "out",
            features=FeatureSettings(lags=(2,), windows=()),
        )
        return collect_sorted_rows(
            features_df.where("change_kind <> 'unchanged'").select(
                "week_end", "change_kind", "y", "lag_2w"
            )
        )

    write_batch(
        "old",
        (10, 31),
        *((store, week, 10.004) for store in (1, 2) for week in range(4)),
    )
    write_batch("late", (11, 1), (1, 0, 5.004), (1, 4, 7.0))
    expected = [
        (week_end_date(0), "updated", 15.01, None),
        (week_end_date(2), "updated", 10.0, 15.01),
        (week_end_date(4), "inserted", 7.0, 10.0),
    ]
    assert refresh_and_collect_changes() == expected
    assert refresh_and_collect_changes() == expected

    write_batch("later", (11, 2), (2, 3, -1.0), (2, 2, 0.0))
    assert refresh_and_collect_changes() == [(week_end_date(3), "updated", 9.0, 10.0)]


def test_equal_or_earlier_load_times_are_merged_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    def write_batch(name, amount, *month_day):
        write_rows(
            tmp_path,
            "dept_sales",
            [(1, 1, week_end_date(0), amount, False, datetime(2012, *month_day))],
            name,
        )

    def run_refresh(dir_name):
        return collect_sorted_rows(
            incremental_feature_refresh(spark, tmp_path, tmp_path / dir_name).drop(
                "change_kind"
            )
        )

    def upsert_then_fail(table, changes_df, original_upsert=KeyedTable.upsert):
        original_upsert(table, changes_df)
        raise RuntimeError("stopped before the merge was committed")

    write_batch("old", 10.0, 10, 1)
    write_batch("new", 5.0, 11, 3)
    assert run_refresh("kept")[0][2] == 15.0
    write_batch("equal", 100.0, 11, 3)
    write_batch("earlier", 1000.0, 11, 2)
    write_batch("before_the_cut_off", 10_000.0, 9, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_refresh("kept")
    merged_rows = run_refresh("kept")
    assert merged_rows[0][2] == 11_115.0 and merged_rows == run_refresh(
        "kept"
    ) == run_refresh("from_scratch")


def write_sales_batch(data_dir, month, *rows):
    """Write a file of (store, week, amount) rows with a load timestamp in the given month of 2012."""
    loaded_at = month and datetime(2012, month, 1)
    sales = [
        (store, 1, None if week is None else week_end_date(week), y, False, loaded_at)
        for store, week, y in rows
    ]
    write_rows(data_dir, "dept_sales", sales, f"month-{month}")


def test_refresh_scans_sales_and_stored_table_once(spark, tmp_path, monkeypatch):
    def with_row_counter(df, accumulator):
        return df.where(
            F.udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )

    n_sales_read = spark.sparkContext.accumulator(0)
    n_stored_read = spark.sparkContext.accumulator(0)
    original_read = KeyedTable.read
    monkeypatch.setattr(
        tables, "nan_as_null", lambda df: with_row_counter(df, n_sales_read)
    )
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda *args: with_row_counter(original_read(*args), n_stored_read),
    )
    write_sales_batch(tmp_path, 10, *((1, week, 10.0) for week in range(6)))
    write_sales_batch(tmp_path, 11, (1, 3, 5.0), (1, 6, 7.0))
    incremental_feature_refresh(spark, tmp_path)
    assert (n_sales_read.value, n_stored_read.value) == (8, 6)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_refresh_handles_null_keys_duplicates_and_empty_batch(spark, tmp_path):
    def run_refresh():
        return incremental_feature_refresh(
            spark,
            tmp_path,
            tmp_path / "out",
            features=FeatureSettings(lags=(), windows=(1,)),
        )

    write_sales_batch(
        tmp_path,
        10,
        (1, 0, 1.0),
        (1, 1, 2.0),
        (2, None, 3.0),
        (2, 0, 4.0),
        (None, 0, 5.0),
        (3, 0, 6.0),
    )
    write_sales_batch(
        tmp_path,
        11,
        (1, None, 7.0),
        (1, 2, 8.0),
        (1, 2, 8.0),
        (2, 1, 9.0),
        (None, 1, 10.0),
        (3, 1, None),
    )
    write_sales_batch(tmp_path, None, (4, 0, 11.0))
    expected = [
        (1, None, 7.0, None, "inserted"),
        (1, week_end_date(0), 1.0, 7.0, "updated"),
        (1, week_end_date(1), 2.0, 1.0, "unchanged"),
        (1, week_end_date(2), 16.0, 2.0, "inserted"),
        (2, None, 3.0, None, "inserted"),
        (2, week_end_date(0), 4.0, 3.0, "unchanged"),
        (2, week_end_date(1), 9.0, 4.0, "inserted"),
        (3, week_end_date(0), 6.0, None, "unchanged"),
        (4, week_end_date(0), 11.0, None, "inserted"),
        (None, week_end_date(0), 5.0, None, "unchanged"),
        (None, week_end_date(1), 10.0, None, "inserted"),
    ]
    assert_rows(run_refresh(), expected)
    write_sales_batch(tmp_path, 12, (1, 0, None))
    assert_rows(run_refresh(), expected)


@pytest.mark.parametrize(
    ("month", "change_kind"), [(10, "unchanged"), (11, "inserted")]
)
def test_refresh_handles_all_sales_before_or_after_cutoff(
    spark, tmp_path, month, change_kind
):
    write_sales_batch(tmp_path, month, (1, 0, 10.0))
    assert_rows(
        incremental_feature_refresh(spark, tmp_path).select("y", "change_kind"),
        [(10.0, change_kind)],
    )
