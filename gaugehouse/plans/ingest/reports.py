"""Reports on the fetcher's API usage."""

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import MICROS_PER_SECOND, time_bucket, utc_date
from gaugehouse.functions.literals import text_list
from gaugehouse.functions.strict_json import is_empty_object
from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.multiset import repeat_rows
from gaugehouse.operators.skew import salted_join
from gaugehouse.sources.messages import KIND_OR_OTHER, KINDS, with_record_type
from gaugehouse.sources.pages import (
    DATA_ENDPOINT,
    LIST_ENDPOINTS,
    PAGE_KEY,
    PAGE_SIZE,
    attempt_totals,
    page_index,
    request_outcomes,
)
from gaugehouse.sources.scratch import materialize


def summarize_runs(
    requests: DataFrame, responses: DataFrame, runs: DataFrame
) -> DataFrame:
    """Summarize attempts, HTTP calls, skipped stations, records and duration per run.

    Runs without requests are omitted. A run is `aborted` if a request to either list endpoint
    failed.
    """
    totals = aggregate(
        request_outcomes(requests, page_index(responses)),
        ["run_id"],
        api_call_count="sum(attempts)",
        http_call_count="sum(pages)",
        error_count=f"count_if(failed AND endpoint = '{DATA_ENDPOINT}')",
        aborted=f"bool_or(failed AND endpoint IN {text_list(LIST_ENDPOINTS)})",
        record_count="sum(records)",
    )
    duration_micros = "(unix_micros(finished_at) - unix_micros(started_at))"
    durations = runs.selectExpr(
        "run_id", f"{duration_micros} DIV {MICROS_PER_SECOND} AS duration_in_seconds"
    )
    return totals.join(durations, "run_id", "left")


def check_attempt_completeness(responses: DataFrame) -> DataFrame:
    """Compare the records received in each attempt with the total declared by the API."""
    return attempt_totals(page_index(responses)).selectExpr(
        "request_id",
        "attempt",
        "pages",
        "unsound_pages",
        "received",
        "declared",
        "complete",
    )


def plan_pages(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """List each request's pages based on its latest declared total, and flag those fetched."""
    fetched_pages = materialize(
        aggregate(
            page_index(responses).where("sound"),
            ["request_id", "CAST(page_offset AS BIGINT) AS page_offset"],
            records="max(records)",
            last_attempt="max(attempt)",
            declared="max_by(declared, attempt)",
        )
    )
    totals = aggregate(
        fetched_pages,
        ["request_id"],
        total="max_by(declared, struct(last_attempt, page_offset))",
    )
    page_counts = totals.selectExpr(
        "*", f"(greatest(total, 1) - 1) DIV {page_size} + 1 AS pages"
    )
    required_pages = repeat_rows(page_counts, "pages", number_as="page_no").selectExpr(
        "request_id", "total", f"(page_no - 1) * {page_size} + 1 AS page_offset"
    )
    expected_records = f"IF(total > 0, least(total - page_offset + 1, {page_size}), 0)"
    return required_pages.join(
        fetched_pages, ["request_id", "page_offset"], "left"
    ).selectExpr(
        "request_id",
        "page_offset",
        "total",
        f"CAST({expected_records} AS INT) AS expected_records",
        f"coalesce(records >= {expected_records}, false) AS in_hand",
    )


def compute_daily_api_usage(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count HTTP calls per UTC day and endpoint, and the daily total that the quota applies to."""
    calls = responses.selectExpr(
        *PAGE_KEY,
        f"{utc_date('received_at')} AS call_date",
        "status",
        f"{is_empty_object('body')} AS empty",
        "coalesce(octet_length(body), 0) AS bytes",
    ).distinct()
    return aggregate(
        calls.join(requests.selectExpr("request_id", "endpoint"), "request_id", "left"),
        ["call_date", "endpoint"],
        calls="count(*)",
        retries="count_if(attempt > 1)",
        timeouts="count_if(status IS NULL)",
        http_errors="count_if(status <> 200)",
        empty_answers="count_if(status = 200 AND empty)",
        body_bytes="sum(bytes)",
    ).selectExpr("*", "sum(calls) OVER (PARTITION BY call_date) AS day_calls")


def count_messages_per_run(runs: DataFrame, landing: DataFrame) -> DataFrame:
    """Count the messages of each kind published during each run.

    A crashed run is treated as active until the next run starts, regardless of the gap. Messages
    that match no run are counted under a null `run_id`. Runs are exploded into hourly buckets to
    turn the range join into an equi-join. The join is salted to handle skew, because one hour of
    a large fetch may contain a large share of all messages.
    """
    micros_per_hour = 3600 * MICROS_PER_SECOND
    later_runs_window = "ORDER BY unix_micros(started_at) RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    run_intervals = runs.withColumn(
        "last_message", landing.selectExpr("max(publish_time)").scalar()
    )
    run_intervals = run_intervals.selectExpr(
        "*", f"min(started_at) OVER ({later_runs_window}) AS next_start"
    ).selectExpr(
        "*",
        "coalesce(finished_at, next_start - INTERVAL 1 MICROSECOND, last_message) AS ended_at",
    )
    hour_buckets = f"sequence({time_bucket('started_at', micros_per_hour)}, {time_bucket('ended_at', micros_per_hour)})"
    runs_by_hour = aggregate(
        run_intervals.selectExpr("*", f"explode({hour_buckets}) AS hour"),
        ["hour"],
        going="collect_list(struct(run_id, started_at, ended_at))",
    )
    messages = with_record_type(landing).selectExpr(
        "message_id", "publish_time", f"{KIND_OR_OTHER} AS kind"
    )
    messages_with_hour = messages.distinct().selectExpr(
        "*", f"{time_bucket('publish_time', micros_per_hour)} AS hour"
    )
    active_runs = "filter(going, run -> publish_time >= run.started_at AND publish_time <= run.ended_at)"
    matched = salted_join(
        messages_with_hour, runs_by_hour, "hour", "left", spread_by="message_id"
    ).selectExpr(
        "publish_time", "kind", f"explode_outer({active_runs}.run_id) AS run_id"
    )
    kinds = [*(kind.name for kind in KINDS), "other"]
    return aggregate(
        union_by_name(
            [matched, runs.selectExpr("run_id", "finished_at IS NULL AS died")]
        ),
        ["run_id"],
        died="bool_or(died)",
        **{f"{kind}_messages": f"count_if(kind = '{kind}')" for kind in kinds},
        last_published="max(publish_time)",
    )
