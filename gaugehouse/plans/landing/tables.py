"""Landing and quarantine tables for raw messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.dates import utc_date
from gaugehouse.functions.literals import instant_literal
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import (
    KIND_OR_OTHER,
    KIND_PARTITION,
    RecordKind,
    record_type_sql,
)
from gaugehouse.sources.table import Table

PARTITION_BY_KIND = {
    KIND_PARTITION: f"transform(array({record_type_sql('attributes')}), record_type -> {KIND_OR_OTHER})[0]"
}
PARTITION_BY_PUBLISH_DATE = {"publish_date": utc_date("publish_time")}
# Table property that records the last landing version processed by a downstream table.
LANDING_VERSION_KEY = "landing_version"


def get_landing_table(spark: SparkSession, path: str) -> Table:
    """Return a table with the landing schema, partitioned by kind and UTC publish date."""
    description = "Messages as they were delivered"
    return Table(
        spark,
        path,
        schemas.LANDING,
        description,
        partition_by=PARTITION_BY_KIND | PARTITION_BY_PUBLISH_DATE,
    )


def get_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return a table for rejected messages with their raw payload, reason and delivery count."""
    schema = f"{schemas.QUARANTINE}, deliveries bigint"
    return Table(spark, path, schema, "Messages that were set aside, and why")


def find_first_appended_day(
    landing: Table, kind: RecordKind, after_version: int, up_to_version: int
) -> datetime:
    """Return the start of the earliest publish date with appends of `kind` between two versions.

    Returns `datetime.max` if there were none. Does not open any data files.
    """
    prefix = f"{KIND_PARTITION}={kind.name}/publish_date="
    partitions = (
        name
        for name in landing.appended_partitions(after_version, up_to_version)
        if name.startswith(prefix)
    )
    days = (datetime.fromisoformat(name.removeprefix(prefix)) for name in partitions)
    return min(days, default=datetime.max)


def filter_published_between(
    landing: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Filter to `since <= publish_time < before`, pruning by `publish_date` if it is present."""
    for bound, time_operator, date_operator in (since, ">=", ">="), (before, "<", "<="):
        if bound:
            landing = landing.where(
                f"publish_time {time_operator} {instant_literal(bound)}"
            )
        if bound and "publish_date" in landing.columns:
            landing = landing.where(
                f"publish_date {date_operator} {utc_date(instant_literal(bound))}"
            )
    return landing
