"""Entry points that run the ingest jobs and reports on a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans.ingest import history, reports
from gaugehouse.plans.landing.tables import get_landing_table
from gaugehouse.sources import schemas
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.messages import with_record_type
from gaugehouse.sources.scratch import create_scratch_folder
from gaugehouse.sources.table import Table

log = logging.getLogger(__name__)


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calls, errors, records and duration of each fetch run."""
    inputs = Inputs(spark, data_dir)
    return reports.summarize_runs(inputs.requests, inputs.responses, inputs.runs)


def page_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fetch attempt received all the records that the API declared."""
    return reports.check_attempt_completeness(Inputs(spark, data_dir).responses)


def page_offset_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that each request needs, and mark those that a resumed fetch can skip."""
    return reports.plan_pages(Inputs(spark, data_dir).responses)


def api_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HTTP calls, retries, errors and empty responses per day and endpoint."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_daily_api_usage(inputs.requests, inputs.responses)


def history_load_from_pages(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load typed facts directly from the fetched pages, bypassing the message topic."""
    inputs = Inputs(spark, data_dir)
    loader = history.HistoryLoader(spark, work_dir or create_scratch_folder(spark))
    loader.run(inputs.requests, inputs.responses)
    return loader.facts.read()


def refetch_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings of each request that were already known when it was made."""
    inputs = Inputs(spark, data_dir)
    return history.count_refetched_readings(
        inputs.requests, inputs.responses, inputs.landing
    )


def fact_replay_envelopes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored facts as messages into a new landing table, and read them back."""
    path = f"{work_dir or create_scratch_folder(spark)}/replayed_landing"
    table = Table(
        spark, path, schemas.LANDING, "Stored facts, wrapped as messages again"
    )
    table.replace(history.build_replay_messages(Inputs(spark, data_dir).facts))
    payload_schema = "station string, datatype string, date string, value double"
    return (
        with_record_type(table.read())
        .selectExpr("message_id", "record_type", "CAST(data AS STRING) AS payload")
        .selectExpr("*", f"inline(array(from_json(payload, '{payload_schema}')))")
    )


def fetch_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed messages per fetch run to find runs without messages and unmatched messages."""
    inputs = Inputs(spark, data_dir)
    return reports.count_messages_per_run(inputs.runs, inputs.landing)


def backfill_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days requested and the days returned for each station request."""
    inputs = Inputs(spark, data_dir)
    return history.count_returned_days(inputs.requests, inputs.responses)
