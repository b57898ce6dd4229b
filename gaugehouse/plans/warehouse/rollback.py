"""Roll back a faulty fetch from the facts. A later merge cannot, because merges never delete."""

from datetime import datetime

from pyspark.sql import DataFrame

from gaugehouse.functions.literals import (
    to_naive_utc,
    instant_literal,
    timestamp_ntz_literal,
)
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.plans.landing.compaction import superseded_until
from gaugehouse.plans.warehouse.loads import Warehouse, load_time
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import MEASUREMENT, MESSAGE_ORDER, get_keyed_messages
from gaugehouse.sources.table import Table


class CompactedHistoryError(ValueError):
    """Raised when compaction may have dropped messages that a rollback needs to restore."""


def roll_back_measurements(
    warehouse: Warehouse,
    landing: DataFrame,
    start: datetime,
    end: datetime,
    loaded_at: datetime | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Roll back the measurements published from `start` (inclusive) to `end` (exclusive).

    `landing` contains the messages the warehouse was loaded from. A reading with no other message
    reverts to the warehouse's initial stored facts, or is deleted. The time range is recorded
    first so that later loads skip its messages, which remain in landing. The facts are then updated
    in a single commit, once per time range.

    An already compacted range raises `CompactedHistoryError` before anything is written. With
    `force`, it is rolled back using the remaining messages.

    Returns the affected rows. Their `action` is earlier_message, stored_value or deleted.
    """
    rollback_id = (
        f"{to_naive_utc(start):%Y%m%dT%H%M%S%f}-{to_naive_utc(end):%Y%m%dT%H%M%S%f}"
    )
    step = f"rollback of {rollback_id}"
    facts = warehouse.facts
    compacted_until = superseded_until(warehouse.landing)
    if to_naive_utc(start) <= compacted_until and not (
        force or warehouse.withdrawals.holds(step)
    ):
        raise CompactedHistoryError(
            f"landing has been compacted up to {compacted_until} UTC"
        )
    start_sql = instant_literal(start)
    end_sql = instant_literal(end)
    audit_table = Table(
        warehouse.spark,
        f"{warehouse.root}/rollbacks/{rollback_id}",
        f"{schemas.READING}, {schemas.LOAD_TIMESTAMP}, action string, withdrawn_measurement double",
        "The fact rows that a rollback restored or deleted",
    )
    time_range = warehouse.spark.sql(
        f"SELECT '{rollback_id}' AS name, {start_sql} AS start, {end_sql} AS end"
    )
    warehouse.withdrawals.append(time_range, step=step)
    if not facts.holds(step):
        active_messages = landing.where(
            f"NOT {warehouse.is_withdrawn(besides=rollback_id)}"
        )
        range_filter = f"publish_time >= {start_sql} AND publish_time < {end_sql}"
        initial_facts = facts.read_written(
            after=0, up_to=1 if facts.version(1).adopted else 0
        )
        audit_table.replace(
            _compute_corrections(
                active_messages, initial_facts, range_filter, load_time(loaded_at)
            )
        )
        corrections = audit_table.read()
        restored = corrections.where("action <> 'deleted'").select(facts.schema.names)
        facts.rewrite(
            facts.partitions_of(corrections),
            lambda df: df.join(corrections, MEASUREMENT.key, "left_anti").unionByName(
                restored
            ),
            step=step,
        )
    return audit_table.read().select(
        *MEASUREMENT.key, "action", "withdrawn_measurement", "measurement"
    )


def _compute_corrections(
    landing: DataFrame, initial_facts: DataFrame, range_filter: str, loaded_at: datetime
) -> DataFrame:
    message_struct = f"struct({', '.join(MESSAGE_ORDER)}, measurement)"
    affected = aggregate(
        get_keyed_messages(landing, MEASUREMENT),
        MEASUREMENT.key,
        newest=f"max({message_struct})",
        remaining=f"max({message_struct}) FILTER (WHERE NOT ({range_filter}))",
    ).where("NOT newest <=> remaining")
    loaded_at_sql = timestamp_ntz_literal(loaded_at)
    originals = initial_facts.selectExpr(
        *MEASUREMENT.key, "struct(measurement, loaded_at) AS original"
    )
    return (
        prepare_for_skew_join(affected)
        .join(originals, MEASUREMENT.key, "left")
        .selectExpr(
            *MEASUREMENT.key,
            """CASE
                WHEN remaining IS NOT NULL THEN 'earlier_message'
                WHEN original IS NOT NULL THEN 'stored_value'
                ELSE 'deleted'
            END AS action""",
            "newest.measurement AS withdrawn_measurement",
            "IF(remaining IS NULL, original.measurement, remaining.measurement) AS measurement",
            f"IF(remaining IS NULL, original.loaded_at, {loaded_at_sql}) AS loaded_at",
        )
    )
