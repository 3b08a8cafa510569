"""Shared test helpers for Spark sessions, data directories, DuckDB queries and result assertions."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillcast.plain_sql import with_shared_ctes
from tillcast.session import build_session


def start_session() -> SparkSession:
    """Start the local Spark session shared by all tests."""
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.log.level": "ERROR",
        # The optimizing JIT compiler, large memory pages and checksum files only add overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.buffer.pageSize": "1m",
        "spark.shuffle.checksum.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    return build_session("local[4]", options)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set the environment variable TEST_DATA_DIR to the folder that holds {name}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def week_end_date(week: int) -> date:
    """Return the end date of the given week. Week 0 is the first validation week and ends on 2012-01-06."""
    return date(2012, 1, 6) + timedelta(weeks=week)


def write_rows(
    data_dir: Path, table_name: str, rows: Iterable[Sequence], part: str = "part-0"
) -> None:
    """Write rows to a table as a Parquet part file, using the sample data's schema. Short rows are padded with nulls."""
    schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{table_name}.parquet")
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"{part}.parquet")


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def query_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its sorted rows."""
    return collect_sorted_rows(run_sql(with_shared_ctes(sql), data_dir))


def copy_with_overrides(data_dir: str, target_dir: Path, **overrides: str) -> str:
    """Mirror a data directory with symlinks, replacing the named tables with SQL query results over the original."""
    target_dir.mkdir(parents=True, exist_ok=True)
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in overrides:
            pq.write_table(
                run_sql(overrides[path.stem], data_dir), target_dir / path.name
            )
        else:
            (target_dir / path.name).symlink_to(path)
    return str(target_dir)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        float(f"{value:.6e}") for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, sorted so that floating-point noise does not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _is_close(first: object, second: object) -> bool:
    if isinstance(first, tuple):
        return len(first) == len(second) and all(map(_is_close, first, second))
    if isinstance(first, float) and isinstance(second, int | float):
        return math.isclose(first, second, rel_tol=1e-8, abs_tol=1e-6)
    return first == second


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order and within floating-point tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual_rows, expected_rows)
        if not _is_close(row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first:\n  found  {mismatches[0][0]}\n  wanted {mismatches[0][1]}"


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the result has the expected column names, types and rows."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(field.name, field.type) for field in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(table, collect_sorted_rows(expected))
