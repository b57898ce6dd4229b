"""Load measurements directly from fetched pages and replay stored facts as messages."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.dates import utc_instant
from gaugehouse.functions.numbers import is_finite
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.concurrency import run_concurrently
from gaugehouse.operators.multiset import repeat_rows
from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.plans.warehouse.models import PARTITION_BY_MONTH
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import (
    MEASUREMENT,
    READING_KEY,
    validate_records,
    get_keyed_messages,
    to_envelopes,
)
from gaugehouse.sources.pages import (
    accepted_pages,
    data_requests,
    page_index,
    page_records,
)
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.table import Table

REPLAY_SUBSCRIPTION = "replay"


class HistoryLoader:
    """Bulk-loads facts from fetched pages, for date ranges too large for the message topic."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.facts = Table(
            spark,
            f"{root}/history",
            f"{schemas.READING}, request_id bigint",
            "Measurements loaded straight from fetched pages",
            partition_by=PARTITION_BY_MONTH,
        )
        self.quarantine = Table(
            spark,
            f"{root}/rejected_records",
            "request_id bigint, record_no bigint, reason string, bad_field string, record string",
            "Fetched records that give no fact, and why",
        )

    def run(self, requests: DataFrame, responses: DataFrame) -> None:
        """Rebuild the fact and quarantine tables, keeping the last record received per reading."""
        records = materialize(
            _parse_measurement_records(
                responses, _get_accepted_data_pages(requests, responses)
            ).selectExpr(
                *MEASUREMENT.columns,
                "request_id",
                "record_no",
                "received_at",
                "IF(keyed, NULL, coalesce(reason, 'missing_key')) AS reason",
                "bad_field",
                "IF(keyed, NULL, data) AS record",
            )
        )
        valid_records = records.where("reason IS NULL").drop(
            "reason", "bad_field", "record"
        )
        latest_records = get_latest_per_key(
            valid_records, READING_KEY, ["received_at", "request_id", "record_no"]
        )
        run_concurrently(
            self.spark,
            lambda: self.facts.replace(latest_records),
            lambda: self.quarantine.replace(records.where("reason IS NOT NULL")),
        )


def count_refetched_readings(
    requests: DataFrame, responses: DataFrame, landing: DataFrame
) -> DataFrame:
    """Count the readings of each successful station request that were known before it was made.

    A reading is known from the first time it was published or successfully requested.
    """
    pages = _get_accepted_data_pages(requests, responses)
    fetched = materialize(
        _parse_measurement_records(responses, pages)
        .where("keyed")
        .selectExpr(*READING_KEY, "request_id", "requested_at")
        .distinct()
    )
    occurrences = fetched.selectExpr(*READING_KEY, "requested_at AS seen_at").union(
        get_keyed_messages(landing, MEASUREMENT).selectExpr(
            *READING_KEY, "publish_time"
        )
    )
    first_seen = aggregate(occurrences, READING_KEY, first_seen="min(seen_at)")
    counts = aggregate(
        fetched.join(prepare_for_skew_join(first_seen), list(READING_KEY)),
        ["request_id"],
        readings="count(*)",
        known="count_if(first_seen < requested_at)",
    )
    return (
        requests.join(pages.selectExpr("request_id").distinct(), "request_id")
        .join(counts, "request_id", "left")
        .selectExpr(
            "request_id",
            "run_id",
            "station_id",
            "coalesce(readings, 0) AS readings",
            "coalesce(known, 0) AS known_readings",
            "coalesce(readings - known, 0) AS new_readings",
        )
    )


def count_returned_days(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the requested days that returned at least one reading, per station request.

    `stray_records` counts valid records from another station or outside the requested date range.
    """
    station_requests = data_requests(requests)
    records = _parse_measurement_records(
        responses, _get_accepted_data_pages(requests, responses)
    ).where("keyed")
    daily_counts = aggregate(
        records,
        ["request_id", "station_id AS reporter", "measurement_date"],
        records="count(*)",
    )
    matches_request = (
        "reporter = station_id AND measurement_date BETWEEN start_date AND end_date"
    )
    return aggregate(
        station_requests.join(daily_counts, "request_id", "left"),
        ["request_id", "run_id", "station_id"],
        days_asked="greatest(max(datediff(end_date, start_date)) + 1, 0)",
        days_answered=f"CAST(count_if({matches_request}) AS INT)",
        stray_records=f"coalesce(sum(records) FILTER (WHERE ({matches_request}) IS NOT TRUE), 0)",
    )


def build_replay_messages(facts: DataFrame) -> DataFrame:
    """Build one measurement message per fact, using its load time as the publish time.

    The message id combines a hash of the fact with its sequence number among duplicates, so ids
    are independent of row order and stable across task retries.
    """
    # Cast to string because grouping by a double would normalize -0.0 to 0.0.
    value_expr = (
        f"IF({is_finite('measurement')}, CAST(measurement AS STRING), NULL) AS value"
    )
    fact_counts = aggregate(
        facts, [*READING_KEY, value_expr, "loaded_at"], copies="count(*)"
    )
    records = repeat_rows(fact_counts, "copies", number_as="copy_no").selectExpr(
        """to_json(named_struct(
            'datatype', measurement_type_id,
            'date', concat(CAST(measurement_date AS STRING), 'T00:00:00'),
            'station', station_id,
            'value', CAST(value AS DOUBLE)
        ), map('ignoreNullFields', 'false')) AS json""",
        f"{utc_instant('loaded_at')} AS publish_time",
        "md5(concat(unix_micros(publish_time), json)) AS digest",
        f"concat_ws(':', '{REPLAY_SUBSCRIPTION}', digest, copy_no) AS message_id",
        f"'{MEASUREMENT.name}' AS record_type",
    )
    return to_envelopes(records, REPLAY_SUBSCRIPTION)


def _get_accepted_data_pages(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Materialize accepted pages so the planner sees them, not the bodies, as the small side."""
    pages = materialize(page_index(responses))
    return materialize(accepted_pages(data_requests(requests), pages))


def _parse_measurement_records(responses: DataFrame, pages: DataFrame) -> DataFrame:
    return validate_records(page_records(responses, pages), MEASUREMENT)
