"""Monitor the API error rate while a fetch is running."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.dates import daily_instants, utc_date
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.merge import append_new_rows
from gaugehouse.operators.upsert import UpsertTable
from gaugehouse.sources.pages import PAGE_KEY
from gaugehouse.sources.table import MicroBatch, Table
from gaugehouse.streaming.job import TableJob


class ApiErrorRate(TableJob):
    """Counts calls, errors and throttled calls in sliding windows over the response log.

    Calls are deduplicated and stored without their body, partitioned by day. Each batch recomputes
    the affected windows, so duplicates are ignored however late they arrive, without unbounded
    streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, root)
        self.window = f"window(received_at, '{length}', '{slide}')"
        self.calls = Table(
            spark,
            f"{root}/calls",
            "request_id bigint, attempt int, page_offset int, received_at timestamp, status int",
            "Each HTTP call once",
            partition_by={"call_date": utc_date("received_at")},
        )
        counts_table = Table(
            spark,
            f"{root}/error_rate",
            "window_start timestamp, window_end timestamp, calls bigint, errors bigint, "
            "throttled bigint",
            "Calls and errors per sliding window",
        )
        # A window's call count only increases, so the row with the highest count is the latest.
        self.counts = UpsertTable(counts_table, ["window_start"], ["calls"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("body")

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        append_new_rows(self.calls, batch, PAGE_KEY, step=step)
        affected_windows = batch.selectExpr(self.window).distinct()
        days_expr = (
            f"explode({daily_instants('window.start', 'window.end')}) AS received_at"
        )
        window_counts = aggregate(
            self.calls.read(
                self.calls.partitions_of(affected_windows.selectExpr(days_expr))
            ),
            [self.window],
            calls="count(*)",
            errors="count_if(NOT status <=> 200)",
            throttled="count_if(status = 429)",
        ).join(affected_windows, "window")
        bounds = "window.start AS window_start", "window.end AS window_end"
        self.counts.upsert(window_counts.selectExpr("*", *bounds), step=step)

    def result(self) -> DataFrame:
        return self.counts.read().selectExpr("*", "errors / calls AS error_rate")
