"""Fall back to the nearest station's reading when a maximum temperature is missing."""

from pyspark.sql import DataFrame

from gaugehouse.functions.geo import is_valid_position
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.spatial import find_nearest_within
from gaugehouse.plans.climate.readings import temperature_readings, unambiguous_stations
from gaugehouse.plans.gaps.window import LookBack
from gaugehouse.sources.scratch import materialize

BACKUP_RADIUS_M = 100_000


def find_backup_stations(
    stations: DataFrame,
    facts: DataFrame,
    window: LookBack,
    radius_m: int = BACKUP_RADIUS_M,
) -> DataFrame:
    """For each station and window date missing TMAX, find the nearest station that reported it.

    Only stations with a valid, unambiguous position that have ever reported TMAX are included. The
    backup columns are null if there is no match within `radius_m` metres.
    """
    tmax_readings = temperature_readings(facts).where("measurement_type_id = 'TMAX'")
    tmax_readings = tmax_readings.selectExpr(
        "station_id AS id", "measurement_date AS day_", "measurement"
    )
    daily_tmax = aggregate(
        tmax_readings.where(window.covers("day_")),
        ["id", "day_"],
        celsius="max(measurement)",
    )
    station_days = materialize(
        unambiguous_stations(stations)
        .where(is_valid_position("latitude", "longitude"))
        .withColumnRenamed("station_id", "id")
        .join(tmax_readings.selectExpr("id").distinct(), "id")
        .selectExpr("id", "latitude", "longitude", f"explode({window.dates}) AS day_")
        .join(daily_tmax, ["id", "day_"], "left")
    )
    missing = station_days.where("celsius IS NULL")
    reported = station_days.where("celsius IS NOT NULL")
    backup_values = reported.selectExpr(
        "id AS nearest_id", "day_", "celsius AS backup_celsius"
    )
    nearest = find_nearest_within(missing, reported, ["day_"], radius_m)
    backups = nearest.join(backup_values, ["nearest_id", "day_"])
    return missing.join(backups, ["id", "day_"], "left").selectExpr(
        "id AS station_id",
        "day_",
        "nearest_id AS backup_station_id",
        "distance_m",
        "backup_celsius",
    )
