"""Entry points that run the data quality checks on a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.key_tests import RESULT_SCHEMA, failed_tests, require_passing
from gaugehouse.plans.quality import checks, repair
from gaugehouse.plans.warehouse.models import build_temperature_rows
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.messages import MEASUREMENT, READING_KEY, get_keyed_messages
from gaugehouse.sources.scratch import create_scratch_folder
from gaugehouse.sources.table import Table

log = logging.getLogger(__name__)


def warehouse_key_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Test that the keys of the four warehouse tables are unique and not null.

    All tests run, and the overall result is logged. With `must_pass`, any failure also raises
    `KeyTestError` after the results are written.
    """
    inputs = Inputs(spark, data_dir)
    types = inputs.types
    stations = inputs.stations
    facts = inputs.facts
    temperature = build_temperature_rows(facts, stations, types)
    results = checks.run_warehouse_key_tests(types, stations, facts, temperature)
    stored_results = _stored(results, work_dir, "stored_key_tests", RESULT_SCHEMA)
    log.info("key tests: %s", "; ".join(failed_tests(stored_results)) or "all passed")
    if must_pass:
        require_passing(stored_results)
    return stored_results


def unique_key_violations(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write and return the duplicate keys in the dimension and fact tables."""
    inputs = Inputs(spark, data_dir)
    duplicate_keys = checks.report_duplicate_keys(
        inputs.types, inputs.stations, inputs.facts
    )
    return _stored(
        duplicate_keys, work_dir, "repeated_keys", checks.DUPLICATE_KEYS_SCHEMA
    )


def null_key_violations(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write and return the dimension and fact rows that have a null key column."""
    inputs = Inputs(spark, data_dir)
    null_key_rows = checks.report_null_keys(inputs.types, inputs.stations, inputs.facts)
    return _stored(null_key_rows, work_dir, "null_keys", checks.NULL_KEYS_SCHEMA)


def concatenated_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct fact keys that collide when concatenated for the uniqueness test."""
    return checks.find_key_collisions(Inputs(spark, data_dir).facts)


def mart_dropped_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned facts, which joins drop because their station or type is unknown."""
    inputs = Inputs(spark, data_dir)
    return checks.find_orphaned_facts(inputs.facts, inputs.stations, inputs.types)


def station_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and landed readings that fail the station join only due to case or padding."""
    inputs = Inputs(spark, data_dir)
    landing_keys = get_keyed_messages(inputs.landing, MEASUREMENT).selectExpr(
        *READING_KEY
    )
    readings = inputs.facts.selectExpr(*READING_KEY).union(landing_keys).distinct()
    return checks.find_station_id_variants(readings, inputs.stations)


def _stored(df: DataFrame, work_dir: str | None, name: str, schema: str) -> DataFrame:
    spark = df.sparkSession
    table = Table(spark, f"{work_dir or create_scratch_folder(spark)}/{name}", schema)
    table.replace(df)
    return table.read()
