"""Warehouse maintenance: stable station surrogate keys and fact table clustering."""

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.numbering import with_row_number
from gaugehouse.plans.warehouse.models import FACT_SORT_ORDER
from gaugehouse.sources.table import Table

ROWS_PER_FILE = 20_000_000
MIN_FILES = 16


class RowsChangedError(RuntimeError):
    """Raised when a rewrite that should change only the file layout also changes the data."""


def get_station_key_table(spark: SparkSession, path: str) -> Table:
    """Return the table that persists each station's surrogate key across loads."""
    return Table(
        spark, path, "station_id string, station_key bigint", "Stable keys of stations"
    )


def assign_station_keys(key_table: Table, stations: DataFrame) -> None:
    """Assign sequential surrogate keys to the non-null `id`s that have no key yet.

    Keys are append-only and written in one commit, so retrying an interrupted run reassigns none.
    """
    existing_keys = key_table.read()
    ids = stations.where("id IS NOT NULL").selectExpr("id AS station_id").distinct()
    max_key = existing_keys.selectExpr("coalesce(max(station_key), 0)").first()[0]
    new_ids = ids.join(existing_keys, "station_id", "left_anti")
    key_table.append(
        with_row_number(new_ids, ["station_id"], "station_key", first=max_key + 1)
    )


def cluster_facts(facts: Table, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Cluster the table by date, then station, so that each file covers a narrow range.

    Parquet statistics then allow file skipping for filters on date, or on date and station. The
    rewrite is committed only if the new files have the same row count and checksum.
    """
    df = facts.read()
    expected = _compute_fingerprint(df)

    def verify_fingerprint(written: DataFrame) -> None:
        if (actual := _compute_fingerprint(written)) != expected:
            raise RowsChangedError(
                f"expected {expected.asDict()}, wrote {actual.asDict()}"
            )

    num_files = max(MIN_FILES, math.ceil(expected.row_count / rows_per_file))
    # The row hash lets a skewed date and station pair be split across range partitions.
    clustered = df.repartitionByRange(
        num_files, *FACT_SORT_ORDER, F.xxhash64(*df.columns)
    )
    facts.replace(clustered, verify=verify_fingerprint, rebalance=False)


def compute_daily_inventory(facts: DataFrame) -> DataFrame:
    """Summarize the contents of the fact table by date."""
    station_stats = aggregate(
        facts,
        ["measurement_date", "station_id"],
        facts="count(*)",
        null_values="count_if(measurement IS NULL)",
        loaded_at="max(loaded_at)",
    )
    daily_types = facts.selectExpr("measurement_date", "measurement_type_id").distinct()
    return aggregate(
        union_by_name([station_stats, daily_types]),
        ["measurement_date"],
        facts="sum(facts)",
        null_values="sum(null_values)",
        stations="count(station_id)",
        types="count(measurement_type_id)",
        first_station_id="min(station_id)",
        last_station_id="max(station_id)",
        last_loaded_at="max(loaded_at)",
    )


def _compute_fingerprint(df: DataFrame) -> Row:
    row_hash = f"CAST(xxhash64({', '.join(df.columns)}) AS DECIMAL(28, 0))"
    return aggregate(df, [], row_count="count(*)", checksum=f"sum({row_hash})").first()
