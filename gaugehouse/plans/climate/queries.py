"""Temperature queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans.climate import geography, grid, series
from gaugehouse.sources.inputs import Inputs


def temperature_by_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the temperatures at each station elevation, for the headline chart."""
    inputs = Inputs(spark, data_dir)
    return geography.compute_mean_by_elevation(
        inputs.facts, inputs.stations, inputs.types
    )


def temperature_by_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the minimum temperature, maximum temperature and elevation per degree of latitude."""
    inputs = Inputs(spark, data_dir)
    return geography.compute_mean_by_latitude(
        inputs.facts, inputs.stations, inputs.types
    )


def colocated_station_groups(
    spark: SparkSession, data_dir: str, *, link_m: int = geography.SITE_LINK_DISTANCE_M
) -> DataFrame:
    """Group co-located station ids so that each site can be counted once."""
    return geography.group_stations_by_site(Inputs(spark, data_dir).stations, link_m)


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's daily minimum and maximum temperatures, and flag reversed pairs."""
    return series.compute_daily_ranges(Inputs(spark, data_dir).facts)


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the daily facts up to one row per station, type and month."""
    return series.summarize_by_month(Inputs(spark, data_dir).facts)


def temperature_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling mean temperatures over the trailing lookback window."""
    return series.compute_rolling_means(Inputs(spark, data_dir).facts)


def daily_temperature_extremes(
    spark: SparkSession, data_dir: str, *, places: int = series.EXTREMES_TOP_N
) -> DataFrame:
    """Rank the warmest and coldest stations for each day."""
    return series.find_daily_extremes(Inputs(spark, data_dir).facts, places)


def temperature_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = series.OUTLIER_THRESHOLD_DEGREES,
) -> DataFrame:
    """Flag temperatures that deviate sharply from the station's median on the surrounding days."""
    return series.find_outliers(Inputs(spark, data_dir).facts, threshold)


def daily_temperature_map(
    spark: SparkSession,
    data_dir: str,
    *,
    spacing: float = grid.SPACING_DEGREES,
    reach_m: int = grid.SEARCH_RADIUS_M,
) -> DataFrame:
    """Interpolate each day's minimum and maximum temperatures onto a regular grid."""
    inputs = Inputs(spark, data_dir)
    return grid.interpolate_temperature_grid(
        inputs.facts, inputs.stations, spacing, reach_m
    )
