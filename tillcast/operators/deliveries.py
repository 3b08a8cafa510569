"""Line-level validation and parsing of delivered CSV files.

Files are unquoted. Columns are matched by exact header name and may appear in any order. Each file's header
is resolved to field positions once, so every line can then be parsed independently in any task.
"""

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.parsing import parse_value
from tillcast.operators.combining import join_lookup, union_all
from tillcast.sources.contracts import FILE_KINDS, NULL_TOKENS

LINE_END = r"\r\n|\r|\n"
FILE_COLUMNS = ["file_id", "file_kind", "file_name"]

_LINES_PER_CHUNK = 10_000
_VALUE_TYPES = sorted(
    {field.type for contract in FILE_KINDS.values() for field in contract.fields}
)
_RULES_SCHEMA = "map<string, array<struct<header: string, type: string, nullable: boolean, required: boolean>>>"


def _contract_rules() -> Column:
    """Return the contract's field rules for a row's ``file_kind``, or null if the kind is unknown."""
    rules_by_kind = {
        kind: [asdict(field) for field in contract.fields]
        for kind, contract in FILE_KINDS.items()
    }
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(rules_by_kind)), _RULES_SCHEMA), F.col("file_kind")
    )


def _header_positions(header: Column) -> Column:
    """Return the 1-based header position of each contract field, or 0 if the field is missing."""
    names = F.split(header, ",")
    return F.transform(
        _contract_rules(),
        lambda rule: F.array_position(names, rule["header"]).cast("int"),
    ).alias("positions")


def _field_at(position: Column) -> Column:
    """Return the element of ``fields`` at a 1-based position, or null if it is missing or a null token."""
    value = F.get("fields", position - 1)
    return F.when(~value.isin(*NULL_TOKENS), value)


def lines_of_texts(raw_files: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into numbered lines, repartitioning large files across multiple tasks."""
    files = raw_files.select(
        *FILE_COLUMNS,
        F.split(F.coalesce("file_text", F.lit("")), LINE_END).alias("lines"),
    )
    with_positions = files.select("*", _header_positions(F.col("lines")[0]))
    lines = with_positions.select(
        *FILE_COLUMNS, "positions", F.posexplode_outer("lines").alias("index", "line")
    )
    repartitioned = lines.repartition(
        "file_id", F.floor(F.col("index") / _LINES_PER_CHUNK)
    )
    return repartitioned.withColumn("line_no", F.col("index") + 1).drop("index")


def with_header_positions(lines: DataFrame) -> DataFrame:
    """Add each file's header field positions to lines that were read from a folder."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_id", _header_positions(F.col("line"))
    )
    return join_lookup(lines, headers, ["file_id"])


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate every non-empty line and list its ``failures``. File-level failures go on the header line.

    ``file_ok`` is true if the file is of a known kind and has all required columns.
    """
    is_header = F.col("line_no") == 1

    def is_missing(rule: Column, position: Column) -> Column:
        return rule["required"] & (position == 0)

    def validate_field(rule: Column, position: Column) -> Column:
        raw_value = _field_at(position)
        type_mismatches = [
            F.when(rule["type"] == name, parse_value(raw_value, name).isNull())
            for name in _VALUE_TYPES
        ]
        failed_check = (
            F.when(is_header, F.when(is_missing(rule, position), "missing_column"))
            .when(
                raw_value.isNull(), F.when((position > 0) & ~rule["nullable"], "null")
            )
            .when(F.coalesce(*type_mismatches), "type")
        )
        return F.struct(
            rule["header"].alias("column_name"), failed_check.alias("check_name")
        )

    failures = F.filter(
        F.zip_with(_contract_rules(), "positions", validate_field),
        lambda result: result["check_name"].isNotNull(),
    )
    file_ok = F.array_contains(
        F.zip_with(_contract_rules(), "positions", is_missing), True
    ).eqNullSafe(False)
    tokenized = lines.where(is_header | (F.col("line") != "")).withColumn(
        "fields", F.split("line", ",")
    )
    return tokenized.select(
        *lines.columns,
        F.coalesce(failures, F.array()).alias("failures"),
        file_ok.alias("file_ok"),
    )


def _is_valid_line() -> Column:
    return F.col("file_ok") & (F.array_size("failures") == 0)


def parse_valid_lines(validated: DataFrame, kind: str) -> DataFrame:
    """Parse the valid data lines of the given file kind into typed rows."""
    valid_lines = validated.where(
        _is_valid_line() & (F.col("line_no") > 1) & (F.col("file_kind") == kind)
    )
    typed_columns = [
        _field_at(F.col("positions")[index]).cast(field.type).alias(field.name)
        for index, field in enumerate(FILE_KINDS[kind].fields)
    ]
    return valid_lines.withColumn("fields", F.split("line", ",")).select(
        "file_id", "line_no", "file_kind", *typed_columns
    )


def get_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, rejection reason and line-level failures."""
    reason = (
        F.when(~F.col("file_kind").isin(*FILE_KINDS), "unknown_kind")
        .when(~F.col("file_ok"), "missing_column")
        .otherwise("bad_value")
    )
    return validated.where(~_is_valid_line()).select(
        *FILE_COLUMNS, "line_no", "line", reason.alias("reason"), "failures"
    )


def count_failures(validated: DataFrame) -> DataFrame:
    """Count failing lines per file, column and check, and report the first failing line number."""
    # inline_outer keeps the optimizer from adding a filter that would parse every line twice.
    failures = validated.select(
        "file_id", "file_kind", "line_no", F.inline_outer("failures")
    )
    return (
        failures.where(F.col("check_name").isNotNull())
        .groupBy("file_id", "column_name", "check_name", "file_kind")
        .agg(F.count("*").alias("n_bad"), F.min("line_no").alias("first_line"))
    )


def count_data_lines() -> Column:
    """Count the lines after the header in ``file_text``, including empty ones. Null text yields null."""
    text = F.col("file_text")
    ends_with_newline = text.endswith("\n") | text.endswith("\r")
    return (F.regexp_count(text, F.lit(LINE_END)) - ends_with_newline.cast("int")).cast(
        "bigint"
    )


def reconcile_row_counts(raw_files: DataFrame) -> DataFrame:
    """Compare each file's data line count, including empty lines, with the sender's ``expected_rows``."""
    surplus = F.col("n_rows") - F.col("expected_rows")
    status = (
        F.when(F.col("n_rows").isNull(), "missing")
        .when(F.col("expected_rows").isNull(), "unstated")
        .when(surplus == 0, "ok")
        .otherwise("warning")
    )
    row_counts = raw_files.select(
        "file_id", count_data_lines().alias("n_rows"), "expected_rows"
    )
    return row_counts.withColumns({"surplus": surplus, "verdict": status})


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file of each of the four kinds per ``folder``, with null file columns for missing kinds."""
    folder = F.regexp_replace("file_name", r"/?[^/]*\z", "").alias("folder")
    other_columns = files.drop("received_at", "file_id", "file_kind").columns
    file_struct = F.struct("received_at", "file_id", *other_columns)
    latest_per_kind = [
        F.max(F.when(F.col("file_kind") == kind, file_struct)).alias(kind)
        for kind in FILE_KINDS
    ]
    latest = files.groupBy(folder).agg(*latest_per_kind)
    return latest.unpivot("folder", list(FILE_KINDS), "file_kind", "file").select(
        "folder", "file_kind", "file.*"
    )


def find_delivery_issues(latest_files: DataFrame, failures: DataFrame) -> DataFrame:
    """List missing files, row count mismatches and contract failures. ``latest_files`` must include ``n_rows``."""

    def build_issues(
        files: DataFrame, problem: str, n: Column, detail: Column
    ) -> DataFrame:
        issue_columns = [
            F.lit(problem).alias("problem"),
            n.alias("n"),
            detail.alias("detail"),
        ]
        return files.select("folder", "file_kind", "file_name", *issue_columns)

    mismatch_detail = F.format_string(
        "%d rows instead of %d", "n_rows", "expected_rows"
    )
    failure_detail = F.format_string(
        "%s in %s, first on line %d", "check_name", "column_name", "first_line"
    )
    file_failures = latest_files.where("n_rows IS NOT NULL").join(
        failures.drop("file_kind"), "file_id"
    )
    return union_all(
        [
            build_issues(
                latest_files.where("n_rows IS NULL"),
                "missing",
                F.lit(1),
                F.lit("not delivered"),
            ),
            build_issues(
                latest_files.where("n_rows <> expected_rows"),
                "miscounted",
                F.lit(1),
                mismatch_detail,
            ),
            build_issues(file_failures, "failures", F.col("n_bad"), failure_detail),
        ]
    )


def summarize_folder_status(latest_files: DataFrame, issues: DataFrame) -> DataFrame:
    """Aggregate row and issue counts per folder, deriving ``verdict`` from the most severe issue type."""

    def count_issues(problem: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("problem") == problem, F.col("n"))))

    status = (
        F.when(count_issues("missing") > 0, "incomplete")
        .when(count_issues("failures") > 0, "invalid")
        .when(count_issues("miscounted") > 0, "miscounted")
        .otherwise("ready")
    )
    per_folder = union_all([latest_files.select("folder", "n_rows"), issues]).groupBy(
        "folder"
    )
    return per_folder.agg(
        count_issues("missing").cast("int").alias("n_missing"),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        count_issues("miscounted").cast("int").alias("n_miscounted"),
        count_issues("failures").alias("n_failures"),
        status.alias("verdict"),
    )
