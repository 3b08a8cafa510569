"""Helpers for listing, reading and writing CSV files."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources.contracts import NULL_TOKENS, Contract
from tillcast.sources.filesystem import Folder
from tillcast.sources.literals import create_local_df
from tillcast.sources.scratch import materialize

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new folder, preserving whitespace."""
    writer = df.write.partitionBy(*partition_by)
    writer.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv`` losslessly, and fail if the headers or values do not match ``schema``.

    An empty field is read as null regardless of ``nullValue``. Setting it to a different token prevents
    quoted empty strings from also being read as null.
    """
    options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": "\0",
        **_CSV_OPTIONS,
    }
    return spark.read.csv(path, schema, **options)


def read_typed_csv(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """Read trusted CSV files and cast them to the contract's types, matching columns by header or name in any order.

    Missing columns are not added and extra columns remain strings. A value that cannot be cast fails the job.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    renamed_df = raw_df.withColumnsRenamed(
        {field.header: field.name for field in contract.fields}
    )
    return renamed_df.withColumns(
        {
            field.name: F.when(
                ~F.col(field.name).isin(*NULL_TOKENS), F.col(field.name)
            ).cast(field.type)
            for field in contract.fields
            if field.name in renamed_df.columns
        }
    )


def _file_identity_columns(uri_col: str) -> list[Column]:
    """Return ``file_id`` (URI hash), ``file_kind`` (alphabetic prefix of the base name) and ``file_name`` (URI)."""
    kind = F.regexp_extract(uri_col, "/([A-Za-z]*)[^/]*$", 1)
    return [
        F.xxhash64(uri_col).alias("file_id"),
        kind.alias("file_kind"),
        F.col(uri_col).alias("file_name"),
    ]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-empty ``*.csv`` file under a folder, without reading file contents."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files.select(*_file_identity_columns("_metadata.file_path"), "path")


def list_deliveries(
    spark: SparkSession, folder: str, expected_rows: Mapping[str, int]
) -> DataFrame:
    """List all ``*.csv`` files under a folder, including empty ones, with timestamp, size and expected row count.

    ``file_name`` is the path relative to ``folder``. ``expected_rows`` is looked up by that path, then by base name.
    """
    file_rows = [
        (
            *file,
            expected_rows.get(
                file.name, expected_rows.get(file.name.rpartition("/")[2])
            ),
        )
        for file in Folder(spark, folder).files()
        if file.name.endswith(".csv")
    ]
    schema = "name string, path string, uri string, received_at bigint, size bigint, expected_rows bigint"
    files = create_local_df(spark, file_rows, schema).select(
        *_file_identity_columns("uri"), "*"
    )
    return files.withColumn("file_name", F.col("name")).drop("name", "uri")


def read_lines(files: DataFrame) -> DataFrame:
    """Read the listed files with 1-based line numbers, even when a large file is split across tasks.

    Only the paths are collected to the driver, which holds them for any scan. Lines within a block get
    consecutive IDs, so only one row per block needs to be sorted.
    """
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
        for file in files.select("path").collect()
    ]
    raw_lines = files.sparkSession.read.text(escaped_paths).select(
        *_file_identity_columns("_metadata.file_path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
    )
    lines = materialize(raw_lines)
    blocks = lines.groupBy("file_id", "block").agg(
        F.count("*").alias("n"), F.min("id").alias("first_id")
    )
    n_preceding_lines = F.sum("n").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - F.col("n")
    offsets = blocks.select(
        "file_id", "block", (n_preceding_lines + 1 - F.col("first_id")).alias("shift")
    )
    line_no = (F.col("id") + F.col("shift")).cast("int").alias("line_no")
    return lines.join(offsets, ["file_id", "block"]).select(
        "file_id", "file_kind", "file_name", line_no, "line"
    )
