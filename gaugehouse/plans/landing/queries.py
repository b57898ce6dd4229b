"""Entry points that run the landing jobs on a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans.landing import compaction, profiles, screening, views
from gaugehouse.plans.landing.tables import get_landing_table
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.messages import DATATYPE, MEASUREMENT, STATION
from gaugehouse.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)


def datatype_messages_view(
    spark: SparkSession, data_dir: str, *, replace: bool = False
) -> DataFrame:
    """Create the view `datatype_messages`: measurement type messages as string columns."""
    landing = Inputs(spark, data_dir).landing
    return views.register_message_view(landing, DATATYPE, replace=replace)


def station_messages_view(
    spark: SparkSession, data_dir: str, *, replace: bool = False
) -> DataFrame:
    """Create the view `station_messages`: station messages as string columns."""
    landing = Inputs(spark, data_dir).landing
    return views.register_message_view(landing, STATION, replace=replace)


def measurement_messages_view(
    spark: SparkSession, data_dir: str, *, replace: bool = False
) -> DataFrame:
    """Create the view `measurement_messages`: measurement messages as string columns."""
    landing = Inputs(spark, data_dir).landing
    return views.register_message_view(landing, MEASUREMENT, replace=replace)


def landing_quarantine(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write valid messages to the accepted table and return the rest with rejection reasons."""
    landing = Inputs(spark, data_dir).landing
    result = screening.validate_landing(
        landing, work_dir or create_scratch_folder(spark)
    )
    log.info("messages rejected per reason: %s", result.rejected)
    return result.quarantine.read().selectExpr(
        "message_id",
        "publish_time",
        "record_type",
        "reason",
        "bad_field",
        "deliveries",
        "data",
    )


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models would fail a strict load, and the first blocking message for each.

    `Warehouse(strict=True)` runs the same check and, if it fails, aborts before writing anything.
    """
    return screening.report_blocking_messages(Inputs(spark, data_dir).landing)


def landing_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, redeliveries, invalid messages and bytes per publish date and kind."""
    return profiles.profile_daily_deliveries(Inputs(spark, data_dir).landing)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show schema drift: the fields and JSON types that occur in each kind of payload."""
    return profiles.profile_payload_fields(Inputs(spark, data_dir).landing)


def landing_compaction(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write a landing table without redeliveries or superseded messages, and return its rows."""
    target = get_landing_table(
        spark, f"{work_dir or create_scratch_folder(spark)}/compacted_landing"
    )
    return compaction.compact_landing(Inputs(spark, data_dir).landing, target)
