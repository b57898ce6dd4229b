"""Reports on each station's daily time series."""

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import month_start
from gaugehouse.operators.columns import aggregate
from gaugehouse.plans.climate.readings import (
    SERIES_KEY,
    aggregate_daily_values,
    temperature_readings,
    filter_valid_readings,
)
from gaugehouse.plans.gaps.window import LOOKBACK_DAYS
from gaugehouse.sources.messages import READING_KEY

EXTREMES_TOP_N = 3
OUTLIER_THRESHOLD_DEGREES = 12.0
NEIGHBOUR_DAYS = 3
MIN_NEIGHBOURS = 3

_SERIES_WINDOW = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY measurement_date"


def compute_daily_ranges(facts: DataFrame) -> DataFrame:
    """Compute the lowest TMIN and highest TMAX per station and day, and flag reversed pairs."""
    return aggregate(
        temperature_readings(facts),
        ["station_id", "measurement_date"],
        tmin="min(measurement) FILTER (WHERE measurement_type_id = 'TMIN')",
        tmax="max(measurement) FILTER (WHERE measurement_type_id = 'TMAX')",
    ).selectExpr("*", "tmax - tmin AS range_celsius", "tmin > tmax AS reversed")


def summarize_by_month(facts: DataFrame) -> DataFrame:
    """Aggregate daily values by station, measurement type and calendar month."""
    return aggregate(
        aggregate_daily_values(filter_valid_readings(facts)),
        [*SERIES_KEY, f"{month_start('measurement_date')} AS month_start"],
        days_reported="CAST(count(*) AS INT)",
        days_missing="day(last_day(min(measurement_date))) - CAST(count(*) AS INT)",
        min_value="min(measurement)",
        max_value="max(measurement)",
        avg_value="avg(measurement)",
        total_value="sum(measurement)",
    )


def compute_rolling_means(
    facts: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute rolling mean temperatures over trailing calendar days. Gaps are not filled."""
    trailing_window = (
        f"({_SERIES_WINDOW} RANGE BETWEEN {lookback_days} PRECEDING AND CURRENT ROW)"
    )
    previous_day_window = (
        f"({_SERIES_WINDOW} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return aggregate_daily_values(temperature_readings(facts)).selectExpr(
        *READING_KEY,
        "measurement AS celsius",
        f"CAST(count(*) OVER {trailing_window} AS INT) AS days_in_window",
        f"avg(measurement) OVER {trailing_window} AS window_avg",
        f"measurement - max(measurement) OVER {previous_day_window} AS change_from_yesterday",
    )


def find_daily_extremes(facts: DataFrame, top_n: int = EXTREMES_TOP_N) -> DataFrame:
    """Return each day's `top_n` warmest stations by TMAX and coldest stations by TMIN.

    Spark pushes the rank limit down to each task, so no single task ranks all of a day's stations.
    """
    scored = aggregate(
        temperature_readings(facts),
        [
            "measurement_date",
            "IF(measurement_type_id = 'TMAX', 1, -1) AS sign",
            "station_id",
        ],
        score="max(IF(measurement_type_id = 'TMAX', measurement, -measurement))",
    )
    return scored.selectExpr(
        "measurement_date",
        "IF(sign = 1, 'warmest', 'coldest') AS ranking",
        """row_number() OVER (PARTITION BY measurement_date, sign ORDER BY score DESC, station_id)
            AS place""",
        "station_id",
        "score * sign AS celsius",
    ).where(f"place <= {top_n}")


def find_outliers(
    facts: DataFrame, threshold: float = OUTLIER_THRESHOLD_DEGREES
) -> DataFrame:
    """Find daily temperatures more than `threshold` degrees from the median of surrounding days."""
    preceding_window = (
        f"({_SERIES_WINDOW} RANGE BETWEEN {NEIGHBOUR_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    following_window = (
        f"({_SERIES_WINDOW} RANGE BETWEEN 1 FOLLOWING AND {NEIGHBOUR_DAYS} FOLLOWING)"
    )
    neighbour_values = f"collect_list(measurement) OVER {preceding_window} || collect_list(measurement) OVER {following_window}"
    middle_pair_sum = (
        "get(around, int((size(around) - 1) / 2)) + get(around, int(size(around) / 2))"
    )
    return (
        aggregate_daily_values(temperature_readings(facts))
        .selectExpr("*", f"sort_array({neighbour_values}) AS around")
        .selectExpr(
            *READING_KEY,
            "measurement AS celsius",
            "size(around) AS neighbours",
            f"({middle_pair_sum}) / 2 AS local_median",
        )
        .selectExpr("*", "celsius - local_median AS deviation")
        .where(
            f"neighbours >= {MIN_NEIGHBOURS} AND abs(round(deviation, 6)) > {threshold}"
        )
    )
