"""Handle invalid messages by quarantining them or failing before anything is written."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.sizing import partition_for_grouping
from gaugehouse.plans.landing.tables import get_quarantine_table
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import KINDS, RecordKind, judged_messages
from gaugehouse.sources.scratch import staged
from gaugehouse.sources.table import Table

# Target warehouse table for each kind of message.
MODEL_OF_KIND = {
    "datatype": "measurement_type_dim",
    "station": "station_dim",
    "measurement": "measurement",
}


class BlockedLoadError(ValueError):
    """Raised when a strict load encounters a message that it cannot convert."""


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and quarantine tables, and the number of rejected messages per reason."""

    accepted: Table
    quarantine: Table
    rejected: dict[str, int]


def validate_landing(landing: DataFrame, root: str) -> ValidationResult:
    """Split landing into valid deliveries and a quarantine with one row per rejected message.

    Landing is parsed once, and valid rows are neither sorted nor shuffled. Partitioning the write
    by validation status would force each task to sort all the payloads that it reads.
    """
    spark = landing.sparkSession
    columns = schemas.column_names(schemas.QUARANTINE)
    quarantine = get_quarantine_table(spark, f"{root}/quarantine")
    accepted = Table(
        spark, f"{root}/accepted", schemas.LANDING, "Deliveries of good messages"
    )
    with staged(judged_messages(landing).selectExpr(*columns)) as validated:
        rejected = validated.where("reason IS NOT NULL")
        quarantine.replace(
            aggregate(
                partition_for_grouping(rejected, columns),
                columns,
                deliveries="count(*)",
            )
        )
        accepted.replace(validated.where("reason IS NULL"))

    counts = quarantine.read().groupBy("reason").count().collect()
    return ValidationResult(accepted, quarantine, dict(sorted(counts)))


def report_blocking_messages(
    landing: DataFrame, kinds: Sequence[RecordKind] = KINDS
) -> DataFrame:
    """Count the messages that would block a strict load of each model, and report the earliest.

    A message is blocking if its payload is not valid UTF-8 or a field fails type conversion.
    Malformed JSON alone yields null fields and does not block the load.
    """
    is_blocking = "NOT is_valid_utf8(CAST(data AS STRING)) OR bad_field IS NOT NULL"
    columns = (
        "record_type",
        "message_id",
        "publish_time",
        f"coalesce({is_blocking}, false) AS blocks",
    )
    messages = partition_for_grouping(
        landing,
        ["message_id"],
        lambda df: judged_messages(df, *kinds).selectExpr(*columns),
    )
    counts = aggregate(
        messages.distinct(),
        ["record_type"],
        messages="count(*)",
        blocking="count_if(blocks)",
        earliest="min(struct(publish_time, message_id)) FILTER (WHERE blocks)",
    )
    values_sql = ", ".join(
        f"('{kind.name}', '{MODEL_OF_KIND[kind.name]}')" for kind in kinds
    )
    models = landing.sparkSession.sql(
        f"VALUES {values_sql} AS models (record_type, model)"
    )
    return models.join(counts, "record_type", "left").selectExpr(
        "model",
        "coalesce(messages, 0) AS messages",
        "coalesce(blocking, 0) AS blocking",
        "earliest.message_id AS first_message_id",
        "coalesce(blocking, 0) > 0 AS would_stop",
    )


def require_convertible(
    landing: DataFrame, kinds: Sequence[RecordKind] = KINDS
) -> None:
    """Raise `BlockedLoadError` if any message of the given kinds would block a strict load."""
    blocked_models = (
        report_blocking_messages(landing, kinds).where("would_stop").collect()
    )
    if blocked_models:
        raise BlockedLoadError(
            "; ".join(
                f"{row.model}: {row.blocking} blocking messages, first {row.first_message_id}"
                for row in sorted(blocked_models)
            )
        )
