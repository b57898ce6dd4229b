"""Coordinates and distances on a spherical Earth, in degrees and metres."""

EARTH_RADIUS_M = 6_371_000


def is_valid_position(latitude: str, longitude: str) -> str:
    """Check that the latitude and longitude are within their valid ranges."""
    return f"({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180)"


def to_cartesian(latitude: str, longitude: str) -> dict[str, str]:
    """Convert to Earth-centred x, y and z coordinates in metres.

    A grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    parallel_radius = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return {
        "x": f"{parallel_radius} * cos(radians({longitude}))",
        "y": f"{parallel_radius} * sin(radians({longitude}))",
        "z": f"{EARTH_RADIUS_M} * sin(radians({latitude}))",
    }


def arc_length(chord_m: str) -> str:
    """Convert a chord length to a great-circle distance, both in metres."""
    return f"({2 * EARTH_RADIUS_M} * asin(least({chord_m} / {2 * EARTH_RADIUS_M}, 1)))"


def distance_m(point_a: str, point_b: str) -> str:
    """Return the great-circle distance between latitude/longitude structs, to the nearest metre."""
    haversine = f"""
        pow(sin(radians({point_b}.latitude - {point_a}.latitude) / 2), 2)
        + cos(radians({point_a}.latitude)) * cos(radians({point_b}.latitude))
            * pow(sin(radians({point_b}.longitude - {point_a}.longitude) / 2), 2)"""
    return f"CAST(floor({2 * EARTH_RADIUS_M} * asin(least(sqrt({haversine}), 1)) + 0.5) AS INT)"
