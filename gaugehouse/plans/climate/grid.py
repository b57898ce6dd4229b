"""Temperature maps built by interpolating station values onto a regular grid."""

from math import ceil, cos, degrees, floor, pi

from pyspark.sql import DataFrame

from gaugehouse.functions.geo import EARTH_RADIUS_M, distance_m, is_valid_position
from gaugehouse.operators.columns import aggregate
from gaugehouse.plans.climate.readings import (
    aggregate_daily_values,
    temperature_readings,
    unambiguous_stations,
)

SPACING_DEGREES = 0.5
SEARCH_RADIUS_M = 50_000


def find_nearby_grid_points(
    stations: DataFrame, spacing: float, radius_m: int
) -> DataFrame:
    """Pair each station with every grid point within `radius_m` metres and add the `distance`.

    Points are derived from the station's position one grid row at a time, so the full grid is never
    built or searched. Rows wrap at the antimeridian and are included in full near a pole.
    """
    # Add a one-metre margin because distances are rounded.
    angular_radius = min((radius_m + 1) / EARTH_RADIUS_M, pi)
    step = f"{spacing!r}D"
    last_row = floor(90 / spacing)

    def index_range_expr(
        centre: str, half_width: str, min_index: int, max_index: int
    ) -> str:
        low = f"greatest(ceil(({centre} - {half_width}) / {step}), {min_index})"
        high = f"least(floor(({centre} + {half_width}) / {step}), {max_index})"
        return f"IF({low} <= {high}, sequence({low}, {high}), array())"

    cosine = f"""try_divide(
        {cos(angular_radius)!r}D - sin(radians(latitude)) * sin(radians(grid_latitude)),
        cos(radians(latitude)) * cos(radians(grid_latitude)))"""
    row_indexes = index_range_expr(
        "latitude", f"{degrees(angular_radius)!r}D", -last_row, last_row
    )
    west = ceil(-180 / spacing)
    east = ceil(180 / spacing) - 1
    column_indexes = " || ".join(
        index_range_expr(f"longitude + {offset}", "half_width", west, east)
        for offset in (-360, 0, 360)
    )
    grid_point = "named_struct('latitude', grid_latitude, 'longitude', grid_longitude)"
    return (
        stations.selectExpr("*", f"explode({row_indexes}) AS grid_row")
        .selectExpr("*", f"grid_row * {step} AS grid_latitude")
        .selectExpr(
            "*", f"degrees(acos(least(greatest({cosine}, -1), 1))) AS half_width"
        )
        .selectExpr("*", f"explode(array_distinct({column_indexes})) AS grid_column")
        .selectExpr("*", f"grid_column * {step} AS grid_longitude")
        .selectExpr(
            "station_id",
            "grid_latitude",
            "grid_longitude",
            f"{distance_m('struct(latitude, longitude)', grid_point)} AS distance",
        )
        .where(f"distance <= {radius_m}")
    )


def interpolate_temperature_grid(
    facts: DataFrame,
    stations: DataFrame,
    spacing: float = SPACING_DEGREES,
    radius_m: int = SEARCH_RADIUS_M,
) -> DataFrame:
    """Compute the count and weighted mean temperature of nearby stations per day, type and point.

    Daily values use inverse distance weighting (power 2), with a minimum distance of one metre.
    """
    with_position = unambiguous_stations(stations).where(
        is_valid_position("latitude", "longitude")
    )
    weights = find_nearby_grid_points(with_position, spacing, radius_m).selectExpr(
        "* EXCEPT (distance)", "pow(greatest(distance, 1), -2) AS weight"
    )
    return aggregate(
        aggregate_daily_values(temperature_readings(facts)).join(weights, "station_id"),
        ["measurement_date", "measurement_type_id", "grid_latitude", "grid_longitude"],
        stations="count(*)",
        celsius="sum(weight * measurement) / sum(weight)",
    )
