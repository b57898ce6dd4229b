"""Station change history, which the SCD Type 1 station dimension does not retain."""

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import utc_date
from gaugehouse.functions.geo import distance_m, is_valid_position
from gaugehouse.operators.columns import (
    aggregate,
    select_with_pushdown_barrier,
    union_by_name,
)
from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.operators.runs import find_value_runs
from gaugehouse.plans.audit.history import get_message_value_runs
from gaugehouse.plans.warehouse.models import IS_TEMPERATURE
from gaugehouse.sources.messages import (
    MEASUREMENT,
    MESSAGE_ORDER,
    STATION,
    is_kind,
    judged_messages,
    get_keyed_messages,
    filter_by_kinds,
    with_fields,
)
from gaugehouse.sources.scratch import materialize


def build_station_versions(landing: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and position."""
    return get_message_value_runs(landing, STATION).selectExpr(
        "id",
        "run_no AS version_no",
        *STATION.values,
        "publish_time AS valid_from",
        "following.publish_time AS valid_to",
        "run_length AS messages",
    )


def find_relocations(landing: DataFrame) -> DataFrame:
    """Find changes in each station's position, ignoring messages without valid coordinates."""
    position_cols = ["latitude", "longitude"]
    with_position = get_keyed_messages(landing, STATION).where(
        is_valid_position(*position_cols)
    )
    messages = with_position.selectExpr("id", *position_cols, *MESSAGE_ORDER).distinct()
    return (
        find_value_runs(messages, STATION.key, MESSAGE_ORDER, position_cols)
        .where("run_no > 1")
        .selectExpr(
            "id",
            "run_no - 1 AS move_no",
            "publish_time AS noticed_at",
            *position_cols,
            f"{distance_m('previous', 'struct(latitude, longitude)')} AS distance_m",
        )
    )


def find_delisted_stations(
    landing: DataFrame, stored: DataFrame, runs: DataFrame
) -> DataFrame:
    """Find stored or published stations not seen since the last full listing started.

    Merges never delete, so the fetcher keeps requesting these stations. Any parseable station
    message with an id counts as listing that station. A listing is full if the run that published
    it finished; if there is none, the result is empty. `days_absent` counts up to that run's UTC
    start date. Both it and `last_listed` are null for a station that appears in no message.
    """
    messages = with_fields(filter_by_kinds(landing, STATION), {STATION.name: ["id"]})
    listings = materialize(
        select_with_pushdown_barrier(messages, ["publish_time"], {"id": "id_field"})
    ).dropna()
    stations = aggregate(
        union_by_name([listings, stored.select("id").dropna()]),
        ["id"],
        last_seen="max(publish_time)",
    )
    return (
        stations.withColumn(
            "list_start", _get_last_full_listing_time(listings, runs).scalar()
        )
        .where("list_start IS NOT NULL AND (last_seen >= list_start) IS NOT TRUE")
        .selectExpr(
            "id",
            f"{utc_date('last_seen')} AS last_listed",
            f"datediff({utc_date('list_start')}, last_listed) AS days_absent",
        )
    )


def join_temperatures_to_stations_as_of(landing: DataFrame) -> DataFrame:
    """Join each current temperature to its station's latest listing as of the measurement date.

    Readings that predate all listings use the earliest one. Listings and readings are deduplicated
    per day and share one window partition per station, whose size is bounded by the date range.
    """
    events = (
        judged_messages(landing, STATION, MEASUREMENT)
        .where(f"keyed AND ({IS_TEMPERATURE}) IS NOT FALSE")
        .selectExpr(
            "coalesce(station_id, id) AS station_id",
            "measurement_type_id",
            f"coalesce(measurement_date, {utc_date('publish_time')}) AS measurement_date",
            "measurement",
            f"IF({is_kind(STATION)}, struct(elevation, latitude, longitude), NULL) AS listed",
            *MESSAGE_ORDER,
        )
    )
    window = "PARTITION BY station_id ORDER BY measurement_date"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    site_expr = f"coalesce(last(listed, true) OVER ({window}), first(listed, true) OVER ({window} {full_frame}))"
    return (
        get_latest_per_key(events, MEASUREMENT.key, MESSAGE_ORDER)
        .selectExpr("*", f"{site_expr} AS site")
        .where("listed IS NULL AND site IS NOT NULL")
        .selectExpr(*MEASUREMENT.key, "measurement AS celsius", "site.*")
    )


def _get_last_full_listing_time(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the start of the last finished run that listed a station, using day as a join key."""
    run_days = f"sequence({utc_date('started_at')}, {utc_date('finished_at')})"
    publish_times = listings.selectExpr(
        "publish_time", f"{utc_date('publish_time')} AS day"
    ).distinct()
    return (
        publish_times.join(runs.selectExpr("*", f"explode({run_days}) AS day"), "day")
        .where("publish_time BETWEEN started_at AND finished_at")
        .selectExpr("max(started_at)")
    )
