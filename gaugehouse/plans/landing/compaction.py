"""Compact the landing table to the messages that can still affect a load."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from gaugehouse.operators.columns import union_by_name
from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.operators.sizing import partition_for_grouping
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import (
    KINDS,
    MEASUREMENT,
    MESSAGE_ORDER,
    RecordKind,
    is_kind,
    judged_messages,
    get_combined_key_columns,
    get_combined_value_columns,
)
from gaugehouse.sources.scratch import COMPRESSION, materialize
from gaugehouse.sources.table import Table

_RAW_COLUMNS = ("subscription_name", "data", "attributes")
_SUPERSEDED_UNTIL = "superseded_until"
_EPOCH = datetime(1970, 1, 1)


def get_latest_and_rejected_messages(
    landing: DataFrame,
    *kinds: RecordKind,
    require_key: bool = False,
    ignored_key_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid message per key and all rejected messages in one scan and shuffle.

    Valid messages have typed columns and `kept_as = 'newest'`. Rejected messages are deduplicated
    and have `kept_as = 'rejected'`, a `reason` and the raw payload. Null keys are grouped together,
    unless `require_key` rejects them as `missing_key`. `deliveries` counts the landing rows that
    each output row represents. `ignored_key_columns` are excluded from the deduplication key.
    """

    def validate(deliveries: DataFrame) -> DataFrame:
        validated = judged_messages(deliveries, *kinds)
        if not require_key:
            return validated
        return validated.selectExpr(
            "* EXCEPT (reason)",
            "IF(keyed, NULL, coalesce(reason, 'missing_key')) AS reason",
        )

    raw_exprs = (f"IF(reason IS NULL, NULL, {name}) AS {name}" for name in _RAW_COLUMNS)
    extra_columns = [*get_combined_value_columns(kinds), *raw_exprs, "bad_field"]
    return _select_latest_or_rejected(
        landing, validate, kinds, extra_columns, ignored_key_columns
    )


def select_latest_of_kind(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Select the valid rows of one kind from the output of `get_latest_and_rejected_messages`."""
    latest = messages.where(f"kept_as = 'newest' AND {is_kind(kind)}")
    return latest.selectExpr(*kind.columns, *MESSAGE_ORDER)


def rejected(messages: DataFrame) -> DataFrame:
    """Select the rows to quarantine from the output of `get_latest_and_rejected_messages`."""
    return messages.where("kept_as = 'rejected'")


def compact_landing(
    landing: DataFrame, target: Table, exempt_condition: str = "false"
) -> DataFrame:
    """Overwrite `target` with the latest valid message per key and all rejected messages.

    `landing` may be read from `target` itself. Rows matching `exempt_condition` are retained
    unchanged and do not supersede other rows. Returns the retained non-exempt messages with
    `kept_as` and `rows_replaced`, the number of landing rows that each represents.
    """
    candidates = landing.where(f"NOT {exempt_condition}")
    deduplicated = _select_latest_or_rejected(
        candidates, judged_messages, KINDS, list(_RAW_COLUMNS)
    )
    # Sorting in publish order puts similar rows together, which improves compression.
    compacted = materialize(
        deduplicated.sortWithinPartitions(*MESSAGE_ORDER).selectExpr(
            *schemas.column_names(schemas.LANDING),
            "record_type",
            "kept_as",
            "deliveries AS rows_replaced",
        ),
        compression=COMPRESSION,
    )
    is_superseding = (
        f"kept_as = 'newest' AND rows_replaced > 1 AND {is_kind(MEASUREMENT)}"
    )
    max_publish_micros = (
        compacted.where(is_superseding)
        .selectExpr("unix_micros(max(publish_time))")
        .first()[0]
    )
    watermark = superseded_until(target)
    if max_publish_micros is not None:
        watermark = max(watermark, _EPOCH + timedelta(microseconds=max_publish_micros))
    rows = union_by_name([compacted, landing.where(exempt_condition)])
    target.replace(rows, properties={_SUPERSEDED_UNTIL: watermark.isoformat()})
    return compacted.drop("record_type")


def superseded_until(landing: Table) -> datetime:
    """Return the latest UTC publish time of a measurement that superseded rows in a compaction."""
    watermark = landing.version().properties.get(_SUPERSEDED_UNTIL)
    return datetime.fromisoformat(watermark) if watermark else datetime.min


def _select_latest_or_rejected(
    landing: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    kinds: tuple[RecordKind, ...],
    extra_columns: list[str],
    ignored_key_columns: Sequence[str] = (),
) -> DataFrame:
    key_columns = get_combined_key_columns(kinds)
    # Deduplicate a rejected message only against its own redeliveries.
    rejected_id = "IF(reason IS NULL, NULL, message_id) AS rejected_id"
    columns = [*key_columns, rejected_id, *MESSAGE_ORDER, "reason", *extra_columns]
    dedup_key = [
        *(name for name in key_columns if name not in ignored_key_columns),
        "rejected_id",
    ]
    partitioned = partition_for_grouping(
        landing, dedup_key, lambda df: validate(df).selectExpr(*columns)
    )
    latest = get_latest_per_key(
        partitioned, dedup_key, MESSAGE_ORDER, count_as="deliveries"
    )
    return latest.selectExpr(
        "* EXCEPT (rejected_id)", "IF(reason IS NULL, 'newest', 'rejected') AS kept_as"
    )
