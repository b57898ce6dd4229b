"""Station data completeness reports.

Facts are pre-aggregated to one row per station and date, so downstream work per station is bounded
by the number of dates rather than the station's row count.
"""

from pyspark.sql import DataFrame

from gaugehouse.functions.literals import text_list
from gaugehouse.functions.numbers import is_finite
from gaugehouse.operators.columns import aggregate, all_not_null
from gaugehouse.plans.gaps.backfill import station_ids
from gaugehouse.plans.gaps.window import LookBack
from gaugehouse.plans.warehouse.models import IS_TEMPERATURE, TEMPERATURE_TYPES

_STATION_DAY_KEY = ["station_id", "day_"]


def build_station_day_grid(
    stations: DataFrame, facts: DataFrame, window: LookBack
) -> DataFrame:
    """Return one row per station and window date, with counts of facts and measurement types."""
    daily_counts = aggregate(
        _filter_facts_to_window(facts, window),
        _STATION_DAY_KEY,
        facts="count(*)",
        types="count(DISTINCT measurement_type_id)",
        has_temperature=f"bool_or({IS_TEMPERATURE})",
    )
    grid = station_ids(stations).selectExpr(
        "station_id", f"explode({window.dates}) AS day_"
    )
    return grid.join(daily_counts, _STATION_DAY_KEY, "left").selectExpr(
        "day_",
        "station_id",
        "coalesce(facts, 0) AS facts",
        "coalesce(types, 0) AS types",
        """CASE WHEN facts IS NULL THEN 'missing' WHEN has_temperature THEN 'temperature'
            ELSE 'other' END AS state""",
    )


def find_temperature_gaps(
    stations: DataFrame, facts: DataFrame, window: LookBack
) -> DataFrame:
    """Find each station, window date and temperature type that has no finite reading.

    Only stations that have ever reported a temperature are included. A gap is `hidden` if another
    fact on that date causes the standard gap view to treat the day as present.
    """
    temperature_stations = (
        facts.where(IS_TEMPERATURE).selectExpr("station_id").distinct()
    )
    is_valid_temperature = f"{IS_TEMPERATURE} AND {is_finite('measurement')}"
    daily_types = aggregate(
        _filter_facts_to_window(facts, window),
        _STATION_DAY_KEY,
        held=f"collect_set(measurement_type_id) FILTER (WHERE {is_valid_temperature})",
    )
    missing_types_sql = (
        f"array_except(array{text_list(TEMPERATURE_TYPES)}, coalesce(held, array()))"
    )
    return (
        station_ids(stations)
        .join(temperature_stations, "station_id")
        .selectExpr("station_id", f"explode({window.dates}) AS day_")
        .join(daily_types, _STATION_DAY_KEY, "left")
        .selectExpr(
            *_STATION_DAY_KEY,
            f"explode({missing_types_sql}) AS measurement_type_id",
            "held IS NOT NULL AS hidden",
        )
    )


def find_gap_spans(facts: DataFrame, window: LookBack) -> DataFrame:
    """Find each range of missing dates between a station's consecutive reports.

    `days_beyond_lookback` counts the gap days before the window, which will not be fetched again.
    """
    previous_date_sql = (
        "lag(measurement_date) OVER (PARTITION BY station_id ORDER BY measurement_date)"
    )
    return (
        _get_reported_days(facts)
        .selectExpr(
            "*", f"datediff(measurement_date, {previous_date_sql}) - 1 AS gap_days"
        )
        .where("gap_days > 0")
        .selectExpr(
            "station_id",
            "date_sub(measurement_date, gap_days) AS gap_start",
            "date_sub(measurement_date, 1) AS gap_end",
            "gap_days",
        )
        .selectExpr(
            "*",
            f"least(gap_days, greatest(datediff({window.first}, gap_start), 0)) "
            "AS days_beyond_lookback",
        )
    )


def compute_station_coverage(
    stations: DataFrame, facts: DataFrame, window: LookBack
) -> DataFrame:
    """Compute completeness and freshness per station. `dormant` means no reports in the window."""
    history = aggregate(
        _get_reported_days(facts).where(f"measurement_date <= {window.last}"),
        ["station_id"],
        first_date="min(measurement_date)",
        last_date="max(measurement_date)",
        days="CAST(count(*) AS INT)",
    )
    return (
        station_ids(stations)
        .join(history, "station_id", "left")
        .selectExpr(
            "station_id",
            "first_date",
            "last_date",
            "coalesce(days, 0) AS days_reported",
            f"days / (datediff({window.last}, first_date) + 1) AS coverage",
            f"datediff({window.last}, last_date) AS days_silent",
            f"coalesce(last_date < {window.first}, true) AS dormant",
        )
    )


def _filter_facts_to_window(facts: DataFrame, window: LookBack) -> DataFrame:
    window_facts = facts.where(window.covers("measurement_date"))
    return window_facts.withColumnRenamed("measurement_date", "day_")


def _get_reported_days(facts: DataFrame) -> DataFrame:
    key_columns = ["station_id", "measurement_date"]
    return facts.where(all_not_null(key_columns)).selectExpr(*key_columns).distinct()
