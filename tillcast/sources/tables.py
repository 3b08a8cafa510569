"""Batch and streaming readers for the input tables in a data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import MARKDOWN_COLUMNS
from tillcast.sources import contracts
from tillcast.sources.contracts import Contract
from tillcast.sources.csv_files import read_typed_csv
from tillcast.sources.filesystem import Folder
from tillcast.sources.published import VersionedFolder
from tillcast.sources.runs import RunStore

_UPLOAD_COLUMNS = "row_id bigint, upload_id bigint, uploaded_at timestamp_ntz, model_name string, horizon int"

# A stream cannot infer its schema from files that have not arrived yet.
STREAM_SCHEMAS = {
    "dept_sales": f"{contracts.SALES.ddl}, loaded_at timestamp_ntz",
    "store_conditions": contracts.CONDITIONS.ddl,
    "scoring_uploads": f"{_UPLOAD_COLUMNS}, {contracts.PREPARED.ddl}",
}


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. In Spark, NaN propagates through sums and ranks above any number."""
    exprs = [
        f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*exprs)


class Tables:
    """Lazy access to the tables in ``data_dir``, each stored as ``<name>.parquet``.

    The four input tables fall back to the raw files ``train.csv``, ``test.csv``, ``features.csv`` and
    ``stores.csv``, then to the typed loads published by ingestion. The four log tables are read from the
    run store in ``runs_dir`` if given; otherwise a missing log falls back to a run store in ``data_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, runs_dir: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, data_dir)
        self._runs_dir = runs_dir

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table by name."""
        return nan_as_null(
            self._spark.read.parquet(f"{self._folder.path}/{name}.parquet")
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a file stream. The brace glob allows either a single file or a folder."""
        reader = self._spark.readStream.schema(STREAM_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return nan_as_null(reader.parquet(f"{self._folder.path}/{{{name}.parquet}}"))

    def _input(self, kind: str) -> DataFrame:
        contract = contracts.FILE_KINDS[kind]
        if not self._folder.has(f"{contract.table}.parquet"):
            if self._folder.has(f"{kind}.csv"):
                return read_typed_csv(
                    self._spark, f"{self._folder.path}/{kind}.csv", contract
                )
            versioned_folder = VersionedFolder(self._spark, self._folder.path)
            if versioned_folder.versions():
                return versioned_folder.read_appended(contract.ddl, contract.table)
        return self.read(contract.table)

    def _log(self, name: str) -> DataFrame:
        run_store = RunStore(self._spark, self._runs_dir or self._folder.path)
        use_run_store = self._runs_dir or (
            not self._folder.has(f"{name}.parquet") and run_store.exists()
        )
        return run_store.log(name) if use_run_store else self.read(name)

    @cached_property
    def sales(self) -> DataFrame:
        """Raw sales per store, department and week."""
        return self._input("train")

    @cached_property
    def requests(self) -> DataFrame:
        """The department-weeks to forecast."""
        return self._input("test")

    @cached_property
    def conditions(self) -> DataFrame:
        """Weather, prices, promotions and economic indices per store-week. Missing markdown columns are null."""
        conditions_df = self._input("features")
        missing_columns = [
            name for name in MARKDOWN_COLUMNS if name not in conditions_df.columns
        ]
        return conditions_df.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("double"))
        )

    @cached_property
    def stores(self) -> DataFrame:
        """Type and floor area, one row per store."""
        return self._input("stores")

    @cached_property
    def holiday_weeks(self) -> DataFrame:
        """The retail chain's fixed holiday calendar."""
        return self.read("holiday_weeks")

    @cached_property
    def forecast_log(self) -> DataFrame:
        """Point forecasts per run, model and store-week."""
        return self._log("forecast_log")

    @cached_property
    def attribution_log(self) -> DataFrame:
        """Feature attributions per run, model, fold and store-week."""
        return self._log("attribution_log")

    @cached_property
    def manifests(self) -> DataFrame:
        """Run manifests, one row per manifest write."""
        return self._log("run_manifests")

    @cached_property
    def history(self) -> DataFrame:
        """Reported metrics per run and model."""
        return self._log("run_history")

    @property
    def inputs(self) -> dict[Contract, DataFrame]:
        """The four input tables, keyed by data contract."""
        return {
            contracts.SALES: self.sales,
            contracts.REQUESTS: self.requests,
            contracts.CONDITIONS: self.conditions,
            contracts.STORES: self.stores,
        }
