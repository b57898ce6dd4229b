"""Refresh the message views in scheduled runs, replacing those from the previous run."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans.landing import queries


def datatype_messages_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the view `datatype_messages`."""
    return queries.datatype_messages_view(spark, data_dir, replace=True)


def station_messages_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the view `station_messages`."""
    return queries.station_messages_view(spark, data_dir, replace=True)


def measurement_messages_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the view `measurement_messages`."""
    return queries.measurement_messages_view(spark, data_dir, replace=True)
