"""Entry points that run the sketches, samples and models on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.period import FORECAST_START
from gaugehouse.plans.estimates import (
    forecast,
    imputation,
    levels,
    regression,
    sketches,
    zones,
)
from gaugehouse.sources.inputs import Inputs


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many stations report each measurement type, per day and overall."""
    return sketches.estimate_reporting_stations(Inputs(spark, data_dir).landing)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the minimum and maximum temperatures in each elevation band."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_temperature_quantiles(inputs.facts, inputs.stations)


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter stations by message volume for each publish date."""
    return sketches.find_heavy_hitter_stations(Inputs(spark, data_dir).landing)


def elevation_chart_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = sketches.SAMPLE_SIZE,
    seed: int = 0
) -> DataFrame:
    """Draw a weighted, stratified sample that keeps rare elevations visible in a scatter plot."""
    inputs = Inputs(spark, data_dir)
    return sketches.draw_stratified_sample(inputs.facts, inputs.stations, size, seed)


def temperature_elevation_latitude_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of temperature on elevation and latitude."""
    inputs = Inputs(spark, data_dir)
    return regression.fit_elevation_latitude(inputs.facts, inputs.stations)


def robust_lapse_rate(
    spark: SparkSession, data_dir: str, *, threshold: float = regression.HUBER_THRESHOLD
) -> DataFrame:
    """Estimate how fast temperature falls with elevation, using a fit robust to sensor spikes."""
    inputs = Inputs(spark, data_dir)
    return regression.fit_huber_lapse_rates(inputs.facts, inputs.stations, threshold)


def coverage_adjusted_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust station means so that stations reporting on different days are comparable."""
    return levels.compute_adjusted_means(Inputs(spark, data_dir).facts)


def temperature_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures, holding out every fifth known value to evaluate accuracy."""
    inputs = Inputs(spark, data_dir)
    return imputation.fill_temperature_gaps(
        inputs.facts, inputs.stations, held_out=imputation.HOLDOUT_DAYS
    )


def station_climate_zones(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Cluster stations into five zones by their mean minimum and maximum temperatures."""
    return zones.assign_climate_zones(Inputs(spark, data_dir).facts, seed=seed)


def failing_request_forecast(
    spark: SparkSession, data_dir: str, *, start: datetime = FORECAST_START
) -> DataFrame:
    """Train on requests before `start` to predict which later ones will fail or return no data."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_failures(
        inputs.requests, inputs.responses, inputs.runs, start
    )
