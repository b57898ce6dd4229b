"""Entry points that run the warehouse loads on a directory of read-only input tables.

Loads are idempotent: rerunning with the same `work_dir` and `loaded_at` resumes an interrupted load
without repeating completed steps. A later `loaded_at` starts a new load into the same tables.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse import period
from gaugehouse.plans.warehouse import (
    delta,
    maintenance,
    models,
    reports,
    rollback,
    upkeep,
)
from gaugehouse.plans.warehouse.incremental import VersionedFacts
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.messages import (
    DATATYPE,
    MEASUREMENT,
    STATION,
    get_keyed_messages,
)
from gaugehouse.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def measurement_merge_since(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    first_load_end: datetime = period.FIRST_LOAD_END,
    since: datetime = period.SECOND_LOAD_START,
) -> DataFrame:
    """After an initial load, merge only the recent messages and return the changed rows."""
    landing = Inputs(spark, data_dir).landing
    facts = VersionedFacts(
        spark, f"{work_dir or create_scratch_folder(spark)}/versioned_measurement"
    )
    if not facts.table.exists():
        facts.merge(landing, before=first_load_end)
    return facts.merge(landing, since=since).drop("version_message_id")


def temperature_mart_as_of(
    spark: SparkSession, data_dir: str, *, instant: datetime = period.PAST_REPORT_TIME
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the temperature table from landing."""
    return models.get_temperature_as_of(Inputs(spark, data_dir).landing, instant)


def temperature_mart_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    loaded_at: datetime = period.LANDED_LOAD_TIME,
) -> DataFrame:
    """Update the temperature table incrementally and return the rows added or removed."""
    inputs = Inputs(spark, data_dir)
    mart = delta.IncrementalTemperatureMart(
        spark, work_dir or create_scratch_folder(spark)
    )
    mart.start_from(inputs)
    mart.load(inputs.landing, inputs.types, loaded_at.isoformat())
    return mart.changes.read()


def station_surrogate_keys(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to stored stations, then to landed ones, and compare the two loads."""
    inputs = Inputs(spark, data_dir)
    key_table = maintenance.get_station_key_table(
        spark, f"{work_dir or create_scratch_folder(spark)}/station_keys"
    )
    maintenance.assign_station_keys(key_table, inputs.stations)
    stored_ids = inputs.stations.selectExpr("id AS station_id").distinct()
    first_load = key_table.read().join(stored_ids, "station_id")
    maintenance.assign_station_keys(
        key_table, get_keyed_messages(inputs.landing, STATION)
    )
    return (
        key_table.read()
        .join(
            first_load.withColumnRenamed("station_key", "first_load_key"),
            "station_id",
            "left",
        )
        .selectExpr("*", "first_load_key IS NULL AS is_new")
    )
