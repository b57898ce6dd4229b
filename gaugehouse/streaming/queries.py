"""Entry points that run the streaming jobs on a directory of input tables.

Each processes the available files and returns its output table. When rerun with the same
`work_dir`, it resumes from its checkpoint and processes only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.period import LANDED_DAY
from gaugehouse.sources import schemas
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.messages import MEASUREMENT, STATION
from gaugehouse.sources.scratch import create_scratch_folder
from gaugehouse.streaming.bursts import PublishBursts
from gaugehouse.streaming.error_rate import ApiErrorRate
from gaugehouse.streaming.gaps import GapTracker
from gaugehouse.streaming.job import read_stream
from gaugehouse.streaming.landing import KindRouter, LandingAppend, MessageDeduplicator
from gaugehouse.streaming.station_history import StationHistory
from gaugehouse.streaming.temperature import LiveElevationChart, LiveTemperature
from gaugehouse.streaming.upserts import KindUpsert


def stream_landing_append(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Append every delivery to the landing table unchanged."""
    job = LandingAppend(spark, _root(spark, work_dir, "landing_append"))
    return job.catch_up(_read_landing_stream(spark, data_dir))


def stream_message_dedup(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate deliveries so that each message is stored exactly once."""
    job = MessageDeduplicator(spark, _root(spark, work_dir, "message_dedup"))
    return job.catch_up(_read_landing_stream(spark, data_dir))


def stream_kind_router(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Route the stream to three typed tables and a quarantine, and return counts for each."""
    job = KindRouter(spark, _root(spark, work_dir, "kind_router"))
    return job.catch_up(_read_landing_stream(spark, data_dir))


def stream_station_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert station messages into the station dimension."""
    job = KindUpsert(spark, _root(spark, work_dir, "station_upsert"), STATION)
    return job.catch_up(_read_landing_stream(spark, data_dir))


def stream_measurement_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert measurements into the fact table, applying corrections however late they arrive."""
    job = KindUpsert(spark, _root(spark, work_dir, "measurement_upsert"), MEASUREMENT)
    return job.catch_up(_read_landing_stream(spark, data_dir))


def stream_station_history(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 station history, revising earlier versions for late messages."""
    job = StationHistory(spark, _root(spark, work_dir, "station_history"))
    return job.catch_up(_read_landing_stream(spark, data_dir))


def stream_temperature_mart(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain the denormalized temperature mart, handling late-arriving and changed stations."""
    job = LiveTemperature(spark, _root(spark, work_dir, "live_temperature"))
    return job.catch_up(_read_landing_stream(spark, data_dir))


def stream_temperature_by_elevation(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain mean temperatures per elevation band; a correction replaces the earlier value."""
    root = _root(spark, work_dir, "live_elevation_chart")
    job = LiveElevationChart(spark, root, Inputs(spark, data_dir).stations)
    return job.catch_up(_read_landing_stream(spark, data_dir))


def stream_publish_bursts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Group each station's messages into bursts.

    Far more messages than readings in a burst indicates a publishing loop.
    """
    job = PublishBursts(spark, _root(spark, work_dir, "publish_bursts"))
    return job.catch_up(_read_landing_stream(spark, data_dir))


def stream_api_error_rate(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Monitor the API error rate over sliding windows."""
    responses_path = Inputs(spark, data_dir).path("api_responses")
    job = ApiErrorRate(spark, _root(spark, work_dir, "api_error_rate"))
    return job.catch_up(read_stream(spark, responses_path, schemas.API_RESPONSES))


def _read_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, Inputs(spark, data_dir).path("landing"), schemas.LANDING)


def _root(spark: SparkSession, work_dir: str | None, job_name: str) -> str:
    return f"{work_dir or create_scratch_folder(spark)}/{job_name}"
