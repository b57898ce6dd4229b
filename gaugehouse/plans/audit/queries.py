"""Audit queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans.audit import history, merges, stations
from gaugehouse.sources.inputs import Inputs


def observation_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored facts with every published version of each measurement."""
    inputs = Inputs(spark, data_dir)
    return history.union_observations(inputs.facts, inputs.landing)


def measurement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in value of a refetched measurement."""
    return history.find_revisions(Inputs(spark, data_dir).landing)


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each station with its validity period."""
    return stations.build_station_versions(Inputs(spark, data_dir).landing)


def station_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station relocations, which may cause discontinuities in a temperature series."""
    return stations.find_relocations(Inputs(spark, data_dir).landing)


def delisted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations that the service has delisted but that the dimension table retains."""
    inputs = Inputs(spark, data_dir)
    return stations.find_delisted_stations(inputs.landing, inputs.stations, inputs.runs)


def temperature_at_observed_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich temperatures with the station's elevation and position as of the measurement date."""
    return stations.join_temperatures_to_stations_as_of(Inputs(spark, data_dir).landing)


def measurement_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the first-arrival lag of readings to check that the lookback is long enough."""
    return history.compute_arrival_lags(Inputs(spark, data_dir).landing)


def measurement_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quality and source flags, which the fact table does not store."""
    return history.count_flags(Inputs(spark, data_dir).landing)


def merge_duplicate_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would fail a merge of one publish day's raw batch.

    `operators.merge.merge_into` rejects such a batch and leaves its target unchanged.
    """
    return merges.find_ambiguous_daily_keys(Inputs(spark, data_dir).landing)


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that the fact merge would insert, update or leave unchanged."""
    inputs = Inputs(spark, data_dir)
    return merges.count_merge_changes(inputs.landing, inputs.facts)


def daily_merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the readings that daily latest-only merges would lose or leave stale."""
    return merges.audit_latest_only_merge(Inputs(spark, data_dir).landing)
