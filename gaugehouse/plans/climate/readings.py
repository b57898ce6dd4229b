"""Filtering and preparation of facts and stations for statistical analysis."""

from pyspark.sql import DataFrame

from gaugehouse.functions.numbers import floor_to_multiple, is_finite
from gaugehouse.operators.columns import aggregate, all_not_null
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.plans.warehouse.models import IS_TEMPERATURE
from gaugehouse.sources.messages import MEASUREMENT, READING_KEY

SERIES_KEY = ["station_id", "measurement_type_id"]


def filter_valid_readings(facts: DataFrame) -> DataFrame:
    """Keep facts with non-null key columns and a finite value. Duplicates are retained."""
    is_valid = f"{all_not_null(READING_KEY)} AND {is_finite('measurement')}"
    return facts.where(is_valid).selectExpr(*MEASUREMENT.columns)


def temperature_readings(facts: DataFrame) -> DataFrame:
    """Return the valid minimum and maximum temperature readings."""
    return filter_valid_readings(facts.where(IS_TEMPERATURE))


def aggregate_daily_values(readings: DataFrame) -> DataFrame:
    """Average duplicate readings into one `measurement` per station, type and date.

    Each series then has at most one row per calendar day, so downstream window partitions stay
    small even if the facts are heavily skewed towards one station.
    """
    return aggregate(readings, READING_KEY, measurement="avg(measurement)")


def unambiguous_stations(stations: DataFrame) -> DataFrame:
    """Return the `station_id` and position of each id that has exactly one row."""
    stations_by_id = aggregate(
        stations.where("id IS NOT NULL"),
        ["id AS station_id"],
        copies="count(*)",
        elevation="max(elevation)",
        latitude="max(latitude)",
        longitude="max(longitude)",
    )
    return prepare_for_skew_join(stations_by_id.where("copies = 1").drop("copies"))


def filter_stations_with_elevation(stations: DataFrame) -> DataFrame:
    """Keep stations with a unique id and a finite elevation."""
    return unambiguous_stations(stations).where(is_finite("elevation"))


def assign_elevation_bands(stations: DataFrame, band_m: int) -> DataFrame:
    """Bucket stations with a unique id and a finite elevation into bands of `band_m` metres."""
    return filter_stations_with_elevation(stations).selectExpr(
        "station_id",
        "elevation",
        f"{floor_to_multiple('elevation', band_m)} AS elevation_band",
    )
