"""Measurement history reconstructed from landed messages."""

from dataclasses import replace

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import utc_date, utc_instant
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.operators.runs import find_value_runs
from gaugehouse.plans.gaps.window import LOOKBACK_DAYS
from gaugehouse.sources.messages import (
    MEASUREMENT,
    MESSAGE_ORDER,
    READING_KEY,
    RecordKind,
    PayloadField,
    get_valid_messages,
    get_keyed_messages,
)

_MEASUREMENT_WITH_FLAGS = replace(
    MEASUREMENT,
    value_members=(*MEASUREMENT.value_members, PayloadField("attributes", "flags")),
)


def union_observations(facts: DataFrame, landing: DataFrame) -> DataFrame:
    """Union stored facts and valid measurement deliveries, tagged with origin and timestamp."""
    stored = facts.selectExpr(
        "'stored' AS origin",
        *MEASUREMENT.columns,
        "CAST(NULL AS STRING) AS message_id",
        f"{utc_instant('loaded_at')} AS seen_at",
    )
    landed = get_valid_messages(landing, MEASUREMENT).selectExpr(
        "'landing' AS origin",
        *MEASUREMENT.columns,
        "message_id",
        "publish_time AS seen_at",
    )
    return stored.unionByName(landed)


def get_message_value_runs(landing: DataFrame, kind: RecordKind) -> DataFrame:
    """Deduplicate the keyed messages of `kind` and find runs of consecutive equal values."""
    messages = get_keyed_messages(landing, kind).distinct()
    return find_value_runs(messages, kind.key, MESSAGE_ORDER, kind.values)


def find_revisions(landing: DataFrame) -> DataFrame:
    """Return the messages that changed a reading's value from that of the previous message."""
    return (
        get_message_value_runs(landing, MEASUREMENT)
        .where("run_no > 1")
        .selectExpr(
            *READING_KEY,
            "run_no - 1 AS revision_no",
            "message_id",
            "publish_time",
            "previous.measurement AS previous_measurement",
            "measurement",
        )
    )


def compute_arrival_lags(
    landing: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count readings by type and by days between measurement and first publication.

    Window partitions have one row per distinct lag, so their size is bounded by the date range.
    """
    readings = aggregate(
        get_keyed_messages(landing, MEASUREMENT),
        READING_KEY,
        arrived="min(publish_time)",
    )
    lag_expr = f"datediff({utc_date('arrived')}, measurement_date) AS lag_days"
    return aggregate(
        readings, ["measurement_type_id", lag_expr], readings="count(*)"
    ).selectExpr(
        "*",
        """sum(readings) OVER (PARTITION BY measurement_type_id ORDER BY lag_days)
            / sum(readings) OVER (PARTITION BY measurement_type_id) AS cumulative_share""",
        f"lag_days BETWEEN 0 AND {lookback_days} AS within_lookback",
    )


def count_flags(landing: DataFrame) -> DataFrame:
    """Count current readings by type, quality flag and source flag.

    Payload flags are comma-separated: measurement, quality, source and reading time.
    """
    messages = get_keyed_messages(landing, _MEASUREMENT_WITH_FLAGS).drop("measurement")
    return aggregate(
        get_latest_per_key(messages, READING_KEY, MESSAGE_ORDER),
        [
            "measurement_type_id",
            "nullif(split_part(flags, ',', 2), '') AS quality_flag",
            "nullif(split_part(flags, ',', 3), '') AS source_flag",
        ],
        readings="count(*)",
        stations="count(DISTINCT station_id)",
    ).selectExpr(
        "*",
        "readings / sum(readings) OVER (PARTITION BY measurement_type_id) AS share_of_type",
    )
