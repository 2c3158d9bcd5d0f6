"""Readers for the landing folder: Parquet tables from earlier runs, typed but not validated or deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerfold.datasets import TEXT_DATASETS, Dataset
from tickerfold.operators.conform import conform_to_schema
from tickerfold.sources import staged
from tickerfold.sources.files import Folder, create_empty_df
from tickerfold.tables import Columns, columns, to_ddl

RESPONSE_COLUMNS = columns(
    bigint="response_id",
    timestamp="fetched_at",
    string="data_source symbol period body",
    int="year quarter status",
)

_SHARED_TEXT_TABLE = "company_texts"
_TEXT_SOURCES = {dataset.source for dataset in TEXT_DATASETS}
_DATES_LANDED_AS_TEXT = ("fillingdate", "accepteddate", "estimatedate")


def get_landing_table_name(dataset: Dataset) -> str:
    """Return a dataset's landing table name. Transcripts and press releases share a table."""
    return _SHARED_TEXT_TABLE if dataset.source in _TEXT_SOURCES else dataset.table_name


def get_landing_schema(dataset: Dataset) -> Columns:
    """Return the schema of a dataset's landing table."""
    string_date_cols = {
        name: "string" for name in _DATES_LANDED_AS_TEXT if name in dataset.fields
    }
    return (
        columns(bigint="ingest_seq", timestamp="fetched_at")
        | dataset.fields
        | string_date_cols
    )


def clean_landed_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse dates and null out non-finite numbers in a dataset's batch or streaming rows. Duplicates are kept."""
    if dataset.source in _TEXT_SOURCES:
        raw_df = raw_df.filter(f"data_source = '{dataset.source}'")
    return conform_to_schema(raw_df, dataset)


class Landing:
    """A folder of ``<table>.parquet`` files or folders. Missing tables are read as empty DataFrames."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no landing folder at {path}")

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's landing table without filtering or cleaning it."""
        return self._read(get_landing_table_name(dataset), get_landing_schema(dataset))

    def rows(self, dataset: Dataset) -> DataFrame:
        """Read and clean all rows of a dataset."""
        return clean_landed_rows(self.raw(dataset), dataset)

    def by_table(self, *datasets: Dataset) -> dict[str, DataFrame]:
        """Return the cleaned rows of each dataset, keyed by table name."""
        return {dataset.table_name: self.rows(dataset) for dataset in datasets}

    def by_metric_type(self, *datasets: Dataset) -> dict[str, DataFrame]:
        """Return the cleaned rows of each dataset, keyed by metric type."""
        return {dataset.metric_type: self.rows(dataset) for dataset in datasets}

    def responses(self) -> DataFrame:
        """Read the fetch log, with one row per API request."""
        return self._read("api_responses", RESPONSE_COLUMNS)

    def staged_files(self) -> DataFrame:
        """Read one row per staged CSV file from the ``staged_files`` folder, falling back to the Parquet table."""
        if self._folder.exists("staged_files"):
            return staged.read_csv_folder(
                self.spark, f"{self._folder.uri}/staged_files"
            )
        return self._read("staged_files", columns(string="file_name content"))

    def peers(self) -> DataFrame:
        """Read the stored peer lists, with one row per directed edge."""
        edge_schema = columns(
            bigint="id",
            string="symbol peer_symbol company_name",
            timestamp="updated_at",
        )
        return self._read("stock_peers", edge_schema)

    def _read(self, table_name: str, schema: Columns) -> DataFrame:
        if not self._folder.exists(f"{table_name}.parquet"):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self._folder.uri}/{table_name}.parquet"
        )
