"""Keep the fetcher's work list up to date without waiting for a warehouse load."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.upsert import UpsertTable
from gaugehouse.plans.gaps.backfill import WORK_LIST, with_missing_days
from gaugehouse.plans.gaps.window import CURRENT_WINDOW, LookBack
from gaugehouse.sources.messages import MEASUREMENT, STATION, judged_messages
from gaugehouse.sources.scratch import cached
from gaugehouse.sources.table import MicroBatch, Table
from gaugehouse.streaming.buckets import BucketedJob

_WINDOW = "window"


class GapTracker(BucketedJob):
    """Tracks whether each station is known, and which of its days are present or missing.

    Each batch upserts only the stations that changed. Days after the window are retained so that
    the window can advance, as the default one does with the current date. Each daily advance
    rewrites the work list and drops the days that have fallen out of the window.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window: LookBack = CURRENT_WINDOW,
        *,
        buckets: int | None = None,
    ):
        super().__init__(spark, root, buckets=buckets)
        self.window = window
        table = Table(
            spark,
            f"{root}/work_list",
            f"{WORK_LIST}, known boolean, present array<date>, revision bigint",
            "The days of the look-back window that each station lacks, and the recent ones it has",
            partition_by={"bucket": self.bucket_of("station_id")},
        )
        self.work_list = UpsertTable(table, ["station_id"], ["revision"])

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        window = self.update_work_list()
        is_recent_reading = (
            f"station_id IS NOT NULL AND measurement_date >= {window.first}"
        )
        messages = judged_messages(batch, STATION, MEASUREMENT)
        updates = aggregate(
            messages.where(
                f"reason IS NULL AND (id IS NOT NULL OR {is_recent_reading})"
            ),
            ["coalesce(id, station_id) AS station_id"],
            listed="count(id) > 0",
            reported="collect_set(measurement_date)",
        )
        with cached(updates):
            joined = updates.join(
                self.work_list.lookup(updates), "station_id", "left"
            ).selectExpr(
                *updates.columns,
                "known IS TRUE AS known",
                "coalesce(present, array()) AS present",
            )
            changed = joined.where(
                "listed > known OR size(array_except(reported, present)) > 0"
            )
            merged = changed.selectExpr(
                "station_id",
                "known OR listed AS known",
                "array_union(present, reported) AS present",
            )
            self.work_list.upsert(self._revised(merged, window), step=step)

    def update_work_list(self) -> LookBack:
        """Advance the work list to today's window and return that window.

        Call this directly if no messages have arrived.
        """
        window = self.window.fixed()
        table = self.work_list.table
        if table.version().properties.get(_WINDOW) != window.dates:
            recent_days_expr = (
                f"filter(present, day -> day >= {window.first}) AS present"
            )
            stations = self.work_list.read().selectExpr(
                "station_id", "known", recent_days_expr
            )
            updated = self._revised(
                stations.where("known OR size(present) > 0"), window
            )
            table.replace(updated, properties={_WINDOW: window.dates})
        return window

    def result(self) -> DataFrame:
        gaps = self.work_list.read().where("known AND missing_count > 0")
        return gaps.select("station_id", "missing_days", "start_date", "end_date")

    def _revised(self, stations: DataFrame, window: LookBack) -> DataFrame:
        revision = self.work_list.table.version().number
        return with_missing_days(stations, window).selectExpr(
            "*", f"{revision}L AS revision"
        )
