"""Tests for raw file ingestion, data contracts and strict mode."""

from datetime import datetime

import pytest

from tests.odd_chain import RAW_FILES
from tests.support import (
    copy_with_overrides,
    assert_rows,
    week_end_date,
    collect_sorted_rows,
    session_settings,
    write_rows,
)
from tillcast.errors import DataContractError
from tillcast.plans import ingestion
from tillcast.plans.features import feature_matrix_build
from tillcast.plans.quality import table_contract_report
from tillcast.sources.published import VersionedFolder
from tillcast.sources.tables import Tables

SALES_HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday\n"


def write_raw_file(data_dir, file_id, kind, text):
    write_rows(
        data_dir,
        "raw_files",
        [(file_id, kind, f"{kind}.csv", datetime(2013, 1, 1), None, text)],
        f"f{file_id}",
    )


def test_invalid_files_and_lines_are_quarantined_with_all_failure_reasons(
    spark, tmp_path
):
    # The invalid values are synthetic test data.
    write_raw_file(
        tmp_path,
        1,
        "train",
        SALES_HEADER + "1,1,2012-01-06,-5,false\nx,1,2012-01-06,NA,false\n",
    )
    write_raw_file(tmp_path, 2, "stores", "Store,Type\n1,A")
    write_raw_file(tmp_path, 3, "prices", "Price")
    ingested_df = ingestion.ingest_raw_files(spark, tmp_path, tmp_path / "out")

    assert collect_sorted_rows(
        ingested_df.select("file_id", "line_no", "weekly_sales")
    ) == [(1, 2, -5.0)]
    quarantine_df = spark.read.parquet(
        f"{VersionedFolder(spark, tmp_path / 'out').latest()}/quarantine"
    )
    assert collect_sorted_rows(
        quarantine_df.select("file_id", "line_no", "reason", "failures.check_name")
    ) == [
        (1, 3, "bad_value", ["type", "null"]),
        (2, 1, "missing_column", ["missing_column"]),
        (2, 2, "missing_column", []),
        (3, 1, "unknown_kind", []),
    ]


def test_rerun_ingests_only_new_files_and_output_is_readable_as_tables(spark, tmp_path):
    write_raw_file(tmp_path, 1, "train", SALES_HEADER + "1,1,2012-01-06,5,false")
    ingestion.ingest_raw_files(spark, tmp_path, tmp_path / "out")
    assert ingestion.ingest_raw_files(spark, tmp_path, tmp_path / "out").count() == 1
    write_raw_file(tmp_path, 2, "train", SALES_HEADER + "1,1,2012-01-13,6,true")
    assert ingestion.ingest_raw_files(spark, tmp_path, tmp_path / "out").count() == 2

    assert len(VersionedFolder(spark, tmp_path / "out").versions()) == 2
    sales_df = Tables(spark, tmp_path / "out").sales
    assert collect_sorted_rows(sales_df) == [
        (1, 1, week_end_date(0), 5.0, False),
        (1, 1, week_end_date(1), 6.0, True),
    ]


def test_strict_ingestion_writes_nothing_on_contract_violation(
    spark, odd_chain, tmp_path
):
    with pytest.raises(DataContractError, match="lines break their contract"):
        ingestion.ingest_raw_files(spark, odd_chain, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()


def test_csv_folder_ingestion_matches_raw_files_table_ingestion(
    spark, odd_chain, tmp_path
):
    for file_id, (kind, text, _) in enumerate(RAW_FILES):
        (tmp_path / f"{kind}_{file_id}.csv").write_bytes((text or "").encode())
    expected_df = ingestion.ingest_raw_files(spark, odd_chain).drop("file_id")
    assert_rows(
        ingestion.ingest_csv_folder(spark, tmp_path).drop("file_id"),
        collect_sorted_rows(expected_df),
    )


def test_csv_folder_ingestion_is_incremental_with_special_characters_in_paths(
    spark, tmp_path
):
    (tmp_path / "in" / "drop 1").mkdir(parents=True)

    def ingest_stores():
        return collect_sorted_rows(
            ingestion.ingest_csv_folder(
                spark, tmp_path / "in", tmp_path / "out"
            ).select("store")
        )

    (tmp_path / "in" / "drop 1" / "stores [100%].csv").write_text(
        "Store,Type,Size\n1,A,5"
    )
    assert ingest_stores() == ingest_stores() == [(1,)]
    (tmp_path / "in" / "stores.csv").write_text("Store,Type,Size\n2,A,5")
    assert ingest_stores() == [(1,), (2,)]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"1,{line_no},2012-01-06,1,false\r\n" for line_no in range(2, 400)]
    (tmp_path / "train.csv").write_bytes((SALES_HEADER + "".join(lines)).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        ingested_df = ingestion.ingest_csv_folder(spark, tmp_path, strict=True)
    assert_rows(
        ingested_df.select("line_no", "dept"),
        [(line_no, line_no) for line_no in range(2, 400)],
    )


def test_csv_folder_can_be_used_as_data_dir(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        SALES_HEADER + "1,1,2011-12-30,5.5,TRUE\n1,2,2011-12-30,1,TRUE\n"
    )
    (tmp_path / "stores.csv").write_bytes(b"Store,Type,Size\r1,A,100\r")
    (tmp_path / "features.csv").write_text(
        "Date,Store,Temperature,Fuel_Price,MarkDown1,CPI,Unemployment,IsHoliday\n2011-12-30,1,30,3,NA,210,NA,TRUE\n"
    )
    features_df = feature_matrix_build(spark, tmp_path)
    assert collect_sorted_rows(
        features_df.select("y", "cpi", "unemployment", "has_markdown_5", "store_type")
    ) == [(6.5, 210.0, None, False, "A")]


def test_row_count_mismatch_only_logs_warning(spark, odd_chain, caplog):
    ingestion.raw_file_row_counts(spark, odd_chain)
    assert "1 files differ from their announced row count" in caplog.text


def test_strict_rollup_reports_conflicts_and_keeps_previous_version(spark, tmp_path):
    write_rows(tmp_path, "dept_requests", [(1, 1, week_end_date(5), False)])
    write_rows(
        tmp_path,
        "dept_sales",
        [(1, 1, week_end_date(0), 5.0, False), (1, 2, week_end_date(0), 5.0, None)],
    )
    ingestion.store_week_rollup(spark, tmp_path, tmp_path / "out", strict=True)
    previous_version = VersionedFolder(spark, tmp_path / "out").latest()

    write_rows(tmp_path, "dept_sales", [(1, 3, week_end_date(0), 5.0, True)], "late")
    with pytest.raises(
        DataContractError,
        match="1 store-weeks have conflicting holiday flags.*train 1 2012-01-06",
    ):
        ingestion.store_week_rollup(spark, tmp_path, tmp_path / "out", strict=True)
    assert VersionedFolder(spark, tmp_path / "out").latest() == previous_version


def test_contracts_reject_missing_and_mistyped_columns_but_allow_extra_columns(
    spark, sample, tmp_path
):
    invalid_data_dir = copy_with_overrides(
        sample,
        tmp_path,
        dept_sales="SELECT * EXCLUDE (dept) REPLACE (weekly_sales::TEXT AS weekly_sales) FROM dept_sales",
        store_conditions="SELECT * EXCLUDE (markdown2), 1 AS extra FROM store_conditions",
    )
    schema_checks_df = table_contract_report(spark, invalid_data_dir).where(
        "check_name RLIKE '^(missing|type)_'"
    )
    assert collect_sorted_rows(
        schema_checks_df.select("table_name", "check_name", "passed")
    ) == [
        ("dept_sales", "missing_dept", False),
        ("dept_sales", "type_weekly_sales", False),
    ]
    with pytest.raises(
        DataContractError, match="missing_dept.*stores: null_store_size"
    ):
        table_contract_report(spark, invalid_data_dir, strict=True)
    with pytest.raises(DataContractError, match="missing_dept, type_weekly_sales"):
        ingestion.store_week_rollup(spark, invalid_data_dir)


@pytest.mark.parametrize("job", [ingestion.sales_with_conditions, feature_matrix_build])
def test_join_fan_out_raises_contract_error(spark, sample, tmp_path, job):
    duplicate_stores_dir = copy_with_overrides(
        sample, tmp_path, stores="SELECT * FROM stores UNION ALL SELECT * FROM stores"
    )
    with pytest.raises(DataContractError, match="changed the row count"):
        job(spark, duplicate_stores_dir)
