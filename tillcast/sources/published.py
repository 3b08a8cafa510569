"""Atomic publishing of results as versioned Parquet and CSV folders.

Each write goes to a new numbered folder and becomes visible only once its commit marker exists. Nothing is
overwritten, so an interrupted job leaves earlier results intact, readers see a consistent snapshot, and
no folder has to be renamed, which object stores cannot do atomically. Each folder expects one writer at a
time. Superseded versions are not cleaned up automatically.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.concurrency import map_concurrently
from tillcast.errors import MissingResultsError
from tillcast.sources.filesystem import Folder
from tillcast.sources.literals import create_local_df
from tillcast.sources.scratch import resolve_output_folder

_STARTED, _COMMITTED = ".started", ".committed"


class VersionedFolder:
    """A folder of numbered versions (``v000001``, ``v000002``, ...). Uses a new scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None):
        self.spark = spark
        self.path = resolve_output_folder(spark, path)
        self._markers = Folder(spark, f"{self.path}/_versions")

    def _numbers(self, suffix: str) -> list[int]:
        return sorted(
            int(name.removesuffix(suffix))
            for name in self._markers.names()
            if name.endswith(suffix)
        )

    def _path_of(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        return [self._path_of(version) for version in self._numbers(_COMMITTED)]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        version_paths = self.versions()
        if not version_paths:
            raise MissingResultsError(f"Nothing has been published in {self.path} yet.")
        return version_paths[-1]

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version's path, and commit the version if the block exits without an exception."""
        candidates = count(max(self._numbers(_STARTED), default=0) + 1)
        version = next(
            candidate
            for candidate in candidates
            if self._markers.claim(f"{candidate}{_STARTED}")
        )
        yield self._path_of(version)
        self._markers.claim(f"{version}{_COMMITTED}")

    def read_appended(self, schema: StructType | str, table: str = "") -> DataFrame:
        """Read all committed versions of an append-only table. The result is empty if there are none."""
        return self.spark.read.schema(schema).parquet(
            *(f"{version_path}/{table}" for version_path in self.versions())
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def publish(df: DataFrame, path: str | None) -> DataFrame:
    """Commit ``df`` as the latest version of the table at ``path`` and return the written rows."""
    with VersionedFolder(df.sparkSession, path).new_version() as version_path:
        return write_table(df, version_path)


def publish_datasets(
    spark: SparkSession,
    sections: Mapping[str, Mapping[str, Callable[[], DataFrame]]],
    path: str | None,
) -> DataFrame:
    """Build named datasets concurrently, publish them as one version and return their row and column counts."""
    entries = [
        (section, name) for section, datasets in sections.items() for name in datasets
    ]
    with VersionedFolder(spark, path).new_version() as version_path:

        def write_dataset(entry: tuple[str, str]) -> tuple[str, str, int, int]:
            section, name = entry
            written_df = write_table(
                sections[section][name](), f"{version_path}/{name}"
            )
            return section, name, written_df.count(), len(written_df.columns)

        index_rows = map_concurrently(spark, write_dataset, entries)
    return create_local_df(
        spark,
        index_rows,
        "section string, dataset string, n_rows bigint, n_columns int",
    )


def publish_by_run(
    df: DataFrame, path: str | None, file_format: str = "parquet"
) -> DataFrame:
    """Replace the partitions of the runs in ``df``, leave other runs unchanged and return the written rows.

    Partition values are URL-encoded because a ``run_id`` can contain arbitrary characters.
    """
    spark = df.sparkSession
    encoded_run_id = F.replace(F.url_encode("run_id"), F.lit("*"), F.lit("%2A"))
    with VersionedFolder(spark, path).new_version() as version_path:
        df.withColumn("run", encoded_run_id).write.partitionBy("run").save(
            version_path, file_format
        )
    return spark.read.load(version_path, file_format, df.schema).drop("run")


def read_by_run(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest partition of every run that ``publish_by_run`` has written to ``path``."""
    latest_partitions = {
        name: f"{version_path}/{name}"
        for version_path in VersionedFolder(spark, path).versions()
        for name in Folder(spark, version_path).names()
        if name.startswith("run=")
    }
    if not latest_partitions:
        raise MissingResultsError(f"No run has been published in {path} yet.")
    return spark.read.load(list(latest_partitions.values()), file_format)


class KeyedTable:
    """A merge-on-read table with one current row per key, maintained by upserts.

    An upsert writes only the changed rows, and a read returns the latest row per key. The table is
    compacted into a full snapshot after ``compact_every`` versions, which caps the versions a read scans.
    Upserts are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self._folder = VersionedFolder(spark, path)
        self._keys = list(keys)
        self._compact_every = compact_every

    def _live_parts(self) -> list[str]:
        """Return the paths of the latest full snapshot and all subsequent deltas, newest first."""
        part_paths = []
        for version_path in reversed(self._folder.versions()):
            if Folder(self._folder.spark, version_path).has("full"):
                return [*part_paths, f"{version_path}/full"]
            part_paths.append(f"{version_path}/changes")
        return part_paths

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._folder.versions())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the latest row per key. If ``schema`` is given, a table that was never written reads as empty."""
        spark = self._folder.spark
        part_paths = self._live_parts()
        if not part_paths:
            if schema is None:
                raise MissingResultsError(
                    f"Nothing has been stored in {self._folder.path} yet."
                )
            return create_local_df(spark, [], schema)
        df = spark.read.parquet(*part_paths)
        columns = df.drop("_version").columns
        if len(part_paths) > 1:
            latest_values = [
                F.max_by(name, "_version").alias(name)
                for name in columns
                if name not in self._keys
            ]
            df = df.groupBy(*self._keys).agg(*latest_values)
        return df.select(*columns)

    def last_written(self) -> DataFrame:
        """Read only the latest version: the last upsert, or the whole table if it was just compacted."""
        return self._folder.spark.read.parquet(self._live_parts()[0]).drop("_version")

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df``, which must have unique keys, and return the written rows."""
        n_parts = len(self._live_parts())
        if n_parts >= self._compact_every:
            self._commit(self.read(), "full")
        return self._commit(updates_df, "changes" if n_parts else "full")

    def _commit(self, df: DataFrame, part_name: str) -> DataFrame:
        with self._folder.new_version() as version_path:
            versioned_df = df.withColumn(
                "_version", F.lit(int(version_path.rpartition("/v")[2]))
            )
            return write_table(versioned_df, f"{version_path}/{part_name}").drop(
                "_version"
            )
