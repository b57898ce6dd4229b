"""Readers for a folder of input tables, one `<name>.parquet` file or folder per table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.sources import schemas
from gaugehouse.sources.files import Folder
from gaugehouse.sources.table import Table

# Maps each input table to the warehouse table that holds its current rows.
WAREHOUSE_TABLES = {
    "landing": "landing",
    "stored_types": "measurement_type_dim",
    "stored_stations": "station_dim",
    "stored_measurements": "measurement",
}


@dataclass(frozen=True)
class Inputs:
    """The input tables in `folder`, each read with its declared schema.

    The folder may also be a warehouse root. The landing and stored inputs are then read from the
    current warehouse tables, so every report can run directly against the warehouse.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self._root.path}/{table}.parquet"

    def locations(self, table: str, schema: str) -> list[str]:
        """Return the paths of a table's current Parquet files."""
        warehouse_table = self._in_warehouse(table, schema)
        return warehouse_table.locations() if warehouse_table else [self.path(table)]

    @property
    def landing(self) -> DataFrame:
        """One row per message delivery."""
        return self._read("landing", schemas.LANDING)

    @property
    def requests(self) -> DataFrame:
        """One row per API request planned by the fetcher."""
        return self._read("api_requests", schemas.API_REQUESTS)

    @property
    def responses(self) -> DataFrame:
        """One row per HTTP call for a single page; may contain duplicates."""
        return self._read("api_responses", schemas.API_RESPONSES)

    @property
    def runs(self) -> DataFrame:
        """One row per fetcher run."""
        return self._read("fetch_runs", schemas.FETCH_RUNS)

    @property
    def facts(self) -> DataFrame:
        """The fact table as of the last load."""
        return self._read(
            "stored_measurements", f"{schemas.READING}, {schemas.LOAD_TIMESTAMP}"
        )

    @property
    def stations(self) -> DataFrame:
        """The station dimension as of the last load."""
        return self._read(
            "stored_stations", f"{schemas.STATION}, {schemas.LOAD_TIMESTAMP}"
        )

    @property
    def types(self) -> DataFrame:
        """The measurement type dimension as of the last rebuild."""
        return self._read(
            "stored_types", f"{schemas.MEASUREMENT_TYPE}, {schemas.LOAD_TIMESTAMP}"
        )

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.folder)

    def _in_warehouse(self, table: str, schema: str) -> Table | None:
        if table not in WAREHOUSE_TABLES or self._root.exists(f"{table}.parquet"):
            return None
        warehouse_table = Table(
            self.spark, f"{self._root.path}/{WAREHOUSE_TABLES[table]}", schema
        )
        return warehouse_table if warehouse_table.exists() else None

    def _read(self, table: str, schema: str) -> DataFrame:
        if warehouse_table := self._in_warehouse(table, schema):
            return warehouse_table.read()
        df = self.spark.read.schema(schema).parquet(self.path(table))
        # Drop any extra columns added by partition discovery.
        return df.selectExpr(*schemas.column_names(schema))
