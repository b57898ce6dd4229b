"""Dry-run analysis of fact table merges."""

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import utc_date
from gaugehouse.operators.columns import aggregate, all_not_null, union_by_name
from gaugehouse.sources.messages import MEASUREMENT, READING_KEY, get_keyed_messages

_PUBLISH_DATE = f"{utc_date('publish_time')} AS publish_date"
_MESSAGE = "struct(publish_time, message_id, measurement)"


def find_ambiguous_daily_keys(landing: DataFrame) -> DataFrame:
    """Find duplicate keys that would make `merge_into` reject a publish day's batch of messages.

    A key is `tied` if its latest messages have the same publish time but different values.
    """
    batch_key = ["publish_date", *READING_KEY]
    messages = get_keyed_messages(landing, MEASUREMENT).distinct()
    value_counts = aggregate(
        messages,
        [_PUBLISH_DATE, *READING_KEY, "measurement"],
        messages="count(*)",
        latest="max(unix_micros(publish_time))",
    )
    max_latest_value = "max(struct(latest, measurement)).measurement"
    min_latest_value = "min(struct(-latest, measurement)).measurement"
    return aggregate(
        value_counts,
        batch_key,
        messages="sum(messages)",
        distinct_values="count(*)",
        tied=f"NOT {max_latest_value} <=> {min_latest_value}",
    ).where("messages > 1")


def count_merge_changes(landing: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the keys per type that a merge would insert, update, rewrite unchanged or not touch.

    Messages and facts are unioned and grouped by key, which takes one shuffle and no join.
    """
    incoming = get_keyed_messages(landing, MEASUREMENT).selectExpr(
        *READING_KEY, f"{_MESSAGE} AS sent"
    )
    stored = facts.where(all_not_null(READING_KEY)).selectExpr(
        *READING_KEY, "struct(measurement) AS held"
    )
    key_outcomes = aggregate(
        union_by_name([incoming, stored]),
        READING_KEY,
        outcome="""CASE
            WHEN max(held) IS NULL THEN 'inserted'
            WHEN max(sent) IS NULL THEN 'untouched'
            WHEN min(held).measurement <=> max(sent).measurement
                AND max(held).measurement <=> max(sent).measurement THEN 'unchanged'
            ELSE 'changed' END""",
    )
    outcomes = ("inserted", "changed", "unchanged", "untouched")
    count_exprs = {outcome: f"count_if(outcome = '{outcome}')" for outcome in outcomes}
    return aggregate(key_outcomes, ["measurement_type_id"], **count_exprs)


def audit_latest_only_merge(landing: DataFrame) -> DataFrame:
    """Compare each reading's true value with the result of one latest-only merge per publish day.

    No day-by-day replay is needed. Each merge writes either that day's latest message per station
    and type or one that is already stored, so the final table holds the most recent such message
    for each reading. Window partitions have one row per measurement date.
    """
    daily_latest = aggregate(
        get_keyed_messages(landing, MEASUREMENT),
        [*READING_KEY, _PUBLISH_DATE],
        sent=f"max({_MESSAGE})",
    ).selectExpr(
        "*",
        "sent = max(sent) OVER (PARTITION BY station_id, measurement_type_id, publish_date) AS won",
    )
    readings = aggregate(
        daily_latest,
        READING_KEY,
        newest="max(sent)",
        written="max(sent) FILTER (WHERE won)",
    )
    return readings.selectExpr(
        *READING_KEY,
        "newest.measurement",
        "written.measurement AS replayed_measurement",
        """CASE WHEN written IS NULL THEN 'lost'
            WHEN written.measurement <=> newest.measurement THEN 'current'
            ELSE 'stale' END AS outcome""",
    )
