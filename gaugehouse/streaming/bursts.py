"""Sessionization of each station's messages into bursts, to detect stuck refetch loops."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.dates import month_start, time_bucket, utc_date
from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.merge import unseen
from gaugehouse.plans.landing.tables import PARTITION_BY_PUBLISH_DATE
from gaugehouse.plans.warehouse.models import (
    PARTITION_BY_MONTH,
    FACT_SORT_ORDER,
    build_date_filter,
)
from gaugehouse.sources.messages import MEASUREMENT, READING_KEY, get_keyed_messages
from gaugehouse.sources.scratch import cached, staged
from gaugehouse.sources.table import MicroBatch, Table
from gaugehouse.streaming.job import TableJob

BURST_GAP = timedelta(minutes=30)
_SLOT_KEY = ["station_id", "slot"]


class PublishBursts(TableJob):
    """Groups each station's measurement messages into bursts that are more than `gap` apart.

    Spark's session windows require a watermark and would sort all messages of a skewed station in
    one task. Instead, time is bucketed into slots of length `gap`. Messages in the same slot always
    belong to the same burst, so only one interval per station and slot needs sorting.

    Each batch incrementally updates the counts of the bursts it starts or extends, regardless of
    their length. To deduplicate readings within a burst, it looks up `sightings` for just the
    batch's measurement dates. Readings are recounted only when a late message merges bursts.
    """

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = BURST_GAP):
        super().__init__(spark, root)
        self.gap_micros = gap // timedelta(microseconds=1)
        self.messages = Table(
            spark,
            f"{root}/messages",
            "message_id string, publish_time timestamp",
            "The id of each keyed measurement message",
            partition_by=PARTITION_BY_PUBLISH_DATE,
        )
        self.sightings = Table(
            spark,
            f"{root}/sightings",
            "station_id string, measurement_type_id string, measurement_date date, slot bigint",
            "Each reading once for every burst that brought it, with a slot of that burst",
            partition_by=PARTITION_BY_MONTH,
            sort_by=FACT_SORT_ORDER,
        )
        self.bursts = Table(
            spark,
            f"{root}/bursts",
            "station_id string, burst_start timestamp, burst_end timestamp, messages bigint, "
            "readings bigint",
            "Bursts of measurement messages per station",
            partition_by={"month": month_start(utc_date("burst_end"))},
            sort_by=["burst_end"],
        )

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        # Update each state table after the writes that depend on it, so replays are idempotent.
        with (
            staged(
                get_keyed_messages(batch, MEASUREMENT).drop("measurement")
            ) as incoming,
            cached(unseen(self.messages, incoming, ["message_id"])) as new_messages,
            cached(self._touched_bursts(new_messages)) as affected_bursts,
            cached(self._readings_in(affected_bursts, new_messages)) as readings,
        ):
            self._replace_bursts(affected_bursts, readings, step)
            self.sightings.append(readings.where("NOT sighted"), step=step)
            self.messages.append(new_messages, step=step)

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _touched_bursts(self, new_messages: DataFrame) -> DataFrame:
        """Return each burst with a new message, including totals of the stored bursts it merges."""
        intervals = aggregate(
            new_messages,
            ["station_id", f"{self._slot('publish_time')} AS slot"],
            burst_start="min(publish_time)",
            burst_end="max(publish_time)",
            messages="count(*)",
        )
        intervals = union_by_name(
            [intervals, self._bursts_near(new_messages)]
        ).selectExpr("*", "slot IS NULL AS stored")

        window_spec = "PARTITION BY station_id ORDER BY burst_start, stored"
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        previous_end = f"max(burst_end) OVER ({window_spec} {preceding_frame})"
        starts_burst = f"unix_micros(burst_start) - unix_micros({previous_end}) > {self.gap_micros}L"
        sessionized = intervals.selectExpr("*", f"{starts_burst} AS opens").selectExpr(
            "*", f"count_if(opens) OVER ({window_spec}) AS burst_no"
        )
        return aggregate(
            sessionized,
            ["station_id", "burst_no"],
            burst_start="min(burst_start)",
            burst_end="max(burst_end)",
            messages="sum(messages)",
            stored_readings="coalesce(sum(readings), 0)",
            stored_ends="collect_list(burst_end) FILTER (WHERE stored)",
            touched="NOT bool_and(stored)",
        ).where("touched")

    def _bursts_near(self, new_messages: DataFrame) -> DataFrame:
        """Return the stored bursts that overlap the batch's time range, padded by the gap."""
        start_micros, end_micros = new_messages.selectExpr(
            f"coalesce(unix_micros(min(publish_time)), 0) - {self.gap_micros}L",
            f"coalesce(unix_micros(max(publish_time)), 0) + {self.gap_micros}L",
        ).first()
        overlap_filter = f"burst_end >= timestamp_micros({start_micros}) AND burst_start <= timestamp_micros({end_micros})"
        return self.bursts.read().where(overlap_filter)

    def _readings_in(
        self, affected_bursts: DataFrame, new_messages: DataFrame
    ) -> DataFrame:
        """Return the batch's and merged bursts' readings per burst, `sighted` if already stored."""
        start_slot = self._slot("burst_start")
        end_slot = self._slot("burst_end")
        merged_bounds = affected_bursts.where("size(stored_ends) > 1").selectExpr(
            f"min({start_slot})", f"max({end_slot})"
        )
        min_slot, max_slot = merged_bounds.first()
        month_readings = self.sightings.read(self.sightings.partitions_of(new_messages))
        stored_readings = [month_readings.where(build_date_filter(new_messages))]
        if min_slot is not None:
            stored_readings.append(
                self.sightings.read().where(f"slot BETWEEN {min_slot} AND {max_slot}")
            )

        batch_readings = new_messages.selectExpr(
            *READING_KEY, f"{self._slot('publish_time')} AS slot"
        ).distinct()
        all_readings = union_by_name(
            [
                batch_readings,
                union_by_name(stored_readings).selectExpr("*", "true AS sighted"),
            ]
        )
        burst_slots = affected_bursts.selectExpr(
            "station_id",
            "burst_no",
            f"explode(sequence({start_slot}, {end_slot})) AS slot",
        )
        return aggregate(
            all_readings.join(burst_slots, _SLOT_KEY),
            [*READING_KEY, "burst_no"],
            slot="min(slot)",
            sighted="count(sighted) > 0",
        )

    def _replace_bursts(
        self, affected_bursts: DataFrame, readings: DataFrame, step: MicroBatch
    ) -> None:
        burst_key = ["station_id", "burst_no"]
        counts = aggregate(
            readings, burst_key, recounted="count(*)", added="count_if(NOT sighted)"
        )
        updated = affected_bursts.join(counts, burst_key).selectExpr(
            *("station_id", "burst_start", "burst_end", "messages"),
            "IF(size(stored_ends) > 1, recounted, stored_readings + added) AS readings",
        )
        superseded = affected_bursts.selectExpr(
            "station_id", "explode(stored_ends) AS burst_end"
        )
        self.bursts.rewrite(
            self.bursts.partitions_of(union_by_name([superseded, affected_bursts])),
            lambda stored: stored.join(
                superseded, superseded.columns, "left_anti"
            ).unionByName(updated),
            step=step,
        )

    def _slot(self, timestamp_expr: str) -> str:
        return time_bucket(timestamp_expr, self.gap_micros)
