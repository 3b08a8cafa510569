"""Ingestion jobs: load delivered files into typed tables and aggregate department rows to store-weeks."""

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import CONDITION_COLUMNS, STORE_WEEK_KEYS
from tillcast.concurrency import map_concurrently
from tillcast.operators import deliveries
from tillcast.operators.combining import join_lookup, union_all
from tillcast.operators.panel import (
    STORE_ATTRIBUTES,
    enrich_sales,
    roll_up_to_store_week,
)
from tillcast.operators.validation import (
    report_rows,
    require_schema,
    require_unique_key,
)
from tillcast.sources import contracts
from tillcast.sources.csv_files import list_deliveries, list_files, read_lines
from tillcast.sources.published import (
    VersionedFolder,
    publish,
    write_table,
    write_tables,
)
from tillcast.sources.scratch import materialize, materialize_with_counts
from tillcast.sources.tables import Tables

_ISSUE_MESSAGES = {
    "missing": "files are missing",
    "miscounted": "files differ from their announced row count",
    "failures": "contract checks fail",
}


def ingest_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the CSV content of ``raw_files`` into one typed table per file kind, and return all rows loaded so far.

    Invalid files and lines are written to ``quarantine`` with a reason; in strict mode they fail the load
    before anything is written. The job is idempotent: each file is loaded only once. Other jobs can then
    use ``out_dir`` as their ``data_dir``.
    """
    files = Tables(spark, data_dir).read("raw_files")
    return _commit_load(
        files, deliveries.lines_of_texts, VersionedFolder(spark, out_dir), strict
    )


def ingest_csv_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Like ``ingest_raw_files``, but load a folder of CSV files prefixed with their kind, e.g. ``train_04.csv``.

    Large files are read in parallel blocks. Zero-byte files are treated as not yet delivered.
    """

    def read_csv_lines(files: DataFrame) -> DataFrame:
        return deliveries.with_header_positions(read_lines(files))

    return _commit_load(
        list_files(spark, str(data_dir)),
        read_csv_lines,
        VersionedFolder(spark, out_dir),
        strict,
    )


def _commit_load(
    files: DataFrame,
    line_reader: Callable[[DataFrame], DataFrame],
    output_folder: VersionedFolder,
    strict: bool,
) -> DataFrame:
    """Atomically commit the typed tables, quarantined lines and file list for files not yet ingested."""
    if output_folder.versions():
        files = files.join(
            output_folder.read_appended("file_id bigint", "files"),
            "file_id",
            "left_anti",
        )
    validated, n_lines = materialize_with_counts(
        deliveries.validate_lines(line_reader(files)), F.count("*")
    )
    typed_tables = {
        contract.table: deliveries.parse_valid_lines(validated, kind)
        for kind, contract in contracts.FILE_KINDS.items()
    }
    if n_lines:
        quarantine = deliveries.get_quarantined_lines(validated)
        report_rows(
            quarantine.select("file_name", "line_no", "reason"),
            "lines break their contract",
            strict,
        )
        headers = validated.where(F.col("line_no") == 1).select(
            *deliveries.FILE_COLUMNS, "file_ok"
        )
        with output_folder.new_version() as version_dir:
            write_tables(
                {**typed_tables, "quarantine": quarantine, "files": headers},
                version_dir,
            )
    loaded = union_all(
        output_folder.read_appended(df.schema, name)
        for name, df in typed_tables.items()
    )
    return loaded.select(
        "file_id",
        "line_no",
        "file_kind",
        *contracts.SALES.columns,
        *CONDITION_COLUMNS,
        *STORE_ATTRIBUTES,
    )


def raw_file_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all contract violations in the delivered files: missing columns, disallowed nulls and type mismatches."""
    lines = deliveries.lines_of_texts(Tables(spark, data_dir).read("raw_files"))
    return deliveries.count_failures(deliveries.validate_lines(lines))


def raw_file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivered file's actual and expected row counts. Mismatches are logged without failing the job."""
    counts = materialize(
        deliveries.reconcile_row_counts(Tables(spark, data_dir).read("raw_files"))
    )
    report_rows(
        counts.where(F.col("verdict") == "warning"),
        "files differ from their announced row count",
    )
    return counts


def delivery_folder_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    expected_rows: Mapping[str, int] = MappingProxyType({}),
) -> DataFrame:
    """Check whether each delivery folder is ready for a run: four files matching their contracts and row counts.

    Only the latest file of each kind per folder is checked. Files come from ``raw_files`` or, if given,
    from ``csv_dir``, with ``expected_rows`` keyed by file name. Missing files, row count mismatches and
    contract violations are published to ``out_dir`` and do not fail the job.
    """
    if csv_dir is None:
        files = Tables(spark, data_dir).read("raw_files")
        files_with_counts = files.withColumn(
            "n_rows", deliveries.count_data_lines()
        ).drop("file_text")
        latest_files = materialize(deliveries.get_latest_files(files_with_counts))
        lines = deliveries.lines_of_texts(
            join_lookup(files, latest_files.select("file_id"), ["file_id"], "left_semi")
        )
    else:
        latest_files, lines = _read_latest_csv_files(
            list_deliveries(spark, str(csv_dir), expected_rows)
        )
    issues = publish(
        deliveries.find_delivery_issues(
            latest_files, deliveries.count_failures(deliveries.validate_lines(lines))
        ),
        out_dir,
    )
    for issue_type, message in _ISSUE_MESSAGES.items():
        report_rows(
            issues.where(F.col("problem") == issue_type).select(
                "folder", "file_kind", "detail"
            ),
            message,
        )
    return deliveries.summarize_folder_status(latest_files, issues)


def _read_latest_csv_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest files with ``n_rows``, and their lines. A zero-byte file yields one empty line."""
    latest_files = materialize(deliveries.get_latest_files(files))
    lines = latest_files.where("size = 0").selectExpr(
        *deliveries.FILE_COLUMNS, "1 AS line_no", "'' AS line"
    )
    if not latest_files.where("size > 0").isEmpty():
        lines = lines.union(read_lines(latest_files.where("size > 0")))
    counts = lines.groupBy("file_id").agg((F.count("*") - 1).alias("n_rows"))
    return latest_files.join(
        counts, "file_id", "left"
    ), deliveries.with_header_positions(lines)


def store_week_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Aggregate sales (``train``) and requests (``test``) to store-weeks and publish both tables atomically.

    Store-weeks with conflicting holiday flags are logged; in strict mode they prevent publishing.
    """
    tables = Tables(spark, data_dir)
    sales = require_schema(contracts.SALES, tables.sales)
    requests = require_schema(contracts.REQUESTS, tables.requests)
    sources = {
        "train": (sales, contracts.STORE_WEEK_SALES),
        "test": (requests.drop("weekly_sales"), contracts.STORE_WEEK_REQUESTS),
    }
    with VersionedFolder(spark, out_dir).new_version() as version_dir:

        def write_rollup(source: str) -> DataFrame:
            df, contract = sources[source]
            written_df = write_table(
                require_schema(contract, roll_up_to_store_week(df)),
                f"{version_dir}/{contract.table}",
            )
            return written_df.select(F.lit(source).alias("source"), "*")

        rollups = union_all(map_concurrently(spark, write_rollup, sources))
        conflicts = rollups.where("flag_conflict").select("source", *STORE_WEEK_KEYS)
        report_rows(conflicts, "store-weeks have conflicting holiday flags", strict)
    return rollups


def sales_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sales row with weekly conditions and store attributes.

    The row count is preserved: both joins are left joins, the conditions feed is deduplicated, and a
    duplicate store key fails the job.
    """
    tables = Tables(spark, data_dir)
    return enrich_sales(
        tables.sales,
        tables.conditions,
        require_unique_key(contracts.STORES, tables.stores),
    )
