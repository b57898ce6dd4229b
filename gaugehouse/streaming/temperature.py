"""Streaming jobs that incrementally update the temperature mart and the elevation chart."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.concurrency import run_concurrently
from gaugehouse.operators.upsert import UpsertTable
from gaugehouse.plans.climate.readings import assign_elevation_bands
from gaugehouse.plans.warehouse.incremental import with_version_columns
from gaugehouse.plans.warehouse.models import (
    PARTITION_BY_MONTH,
    IS_TEMPERATURE,
    TEMPERATURE_TYPES,
    get_latest_temperature_messages,
    build_date_filter,
    add_temperature_types,
    build_temperature_rows,
)
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import (
    DATATYPE,
    KINDS,
    MEASUREMENT,
    READING_KEY,
    STATION,
    RecordKind,
    is_kind,
    get_keyed_messages,
)
from gaugehouse.sources.scratch import cached
from gaugehouse.sources.table import MicroBatch, Table
from gaugehouse.streaming.buckets import BucketedJob
from gaugehouse.streaming.upserts import get_upsert_table

CHART_BAND_M = 250
# A temperature type can have up to two names, and a reading produces one row per name.
_ROWS_PER_READING = 2


class LiveTemperature(BucketedJob):
    """Maintains the denormalized temperature mart from a single stream of mixed record kinds.

    Each batch writes rows for its own readings, and rewrites older rows of stations that are new
    or whose values changed. It reads only those stations' buckets. Only a change to a temperature
    type's name, which affects every row, triggers a full rebuild. The mart is written before the
    batch is upserted into the latest-message tables, so if the job fails in between, the replayed
    batch detects the same changes.
    """

    def __init__(self, spark: SparkSession, root: str, *, buckets: int | None = None):
        super().__init__(spark, root, buckets=buckets)
        bucket_exprs = {
            kind: self.bucket_of(kind.key[0]) for kind in (STATION, MEASUREMENT)
        }
        self.newest = {
            kind: get_upsert_table(
                spark, f"{root}/{kind.name}", kind, bucket=bucket_exprs.get(kind)
            )
            for kind in KINDS
        }
        table = Table(
            spark,
            f"{root}/temperature",
            f"{schemas.TEMPERATURE}, revision bigint",
            "Temperatures beside their current station and type",
            partition_by=PARTITION_BY_MONTH,
        )
        self.mart = UpsertTable(
            table, [*READING_KEY, "measurement_type_name"], ["revision"]
        )

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        with cached(
            with_version_columns(get_latest_temperature_messages(batch, *KINDS))
        ) as messages:
            incoming = {
                kind: messages.where(is_kind(kind)).selectExpr(
                    *target.table.schema.names
                )
                for kind, target in self.newest.items()
            }
            counts = Counter(dict(messages.groupBy("record_type").count().collect()))
            if not self.mart.table.holds(step):
                self._update_mart(incoming, step)
            upserts = (
                partial(
                    self.newest[kind].upsert, df, step=step, row_count=counts[kind.name]
                )
                for kind, df in incoming.items()
            )
            run_concurrently(self.spark, *upserts)

    def result(self) -> DataFrame:
        return self.mart.read().drop("revision")

    def _update_mart(
        self, incoming: dict[RecordKind, DataFrame], step: MicroBatch
    ) -> None:
        revision = self.mart.table.version().number
        types = self._with_arrivals(DATATYPE, incoming)

        def build_mart_rows(readings: DataFrame, stations: DataFrame) -> DataFrame:
            denormalized = build_temperature_rows(
                readings, stations, add_temperature_types(types)
            )
            return denormalized.selectExpr("*", f"{revision}L AS revision")

        if revision == 0 or _collect_type_names(types) != _collect_type_names(
            self.newest[DATATYPE].read()
        ):
            snapshots = (
                self._with_arrivals(kind, incoming) for kind in (MEASUREMENT, STATION)
            )
            versions = (
                self.newest[MEASUREMENT].table.read().unionByName(incoming[MEASUREMENT])
            )
            row_count = _ROWS_PER_READING * versions.count()
            self.mart.table.replace(
                build_mart_rows(*snapshots), step=step, row_count=row_count
            )
            return
        readings = incoming[MEASUREMENT]
        station_updates = incoming[STATION]
        station_table = self.newest[STATION]
        station_ids = union_by_name(
            [station_updates.select("id"), readings.selectExpr("station_id AS id")]
        )
        with cached(station_table.lookup(station_ids.distinct())) as existing:
            stations = station_table.newest(existing.unionByName(station_updates))
            changed = stations.select(STATION.columns).subtract(
                existing.select(STATION.columns)
            )
            affected = self._affected(readings, changed.selectExpr("id AS station_id"))
            with cached(affected):
                row_count = _ROWS_PER_READING * affected.count()
                self.mart.upsert(
                    build_mart_rows(affected, stations), step=step, row_count=row_count
                )

    def _with_arrivals(
        self, kind: RecordKind, incoming: dict[RecordKind, DataFrame]
    ) -> DataFrame:
        target = self.newest[kind]
        return target.newest(target.table.read().unionByName(incoming[kind]))

    def _affected(self, readings: DataFrame, changed_stations: DataFrame) -> DataFrame:
        """Return the latest version of incoming readings and of all changed stations' readings."""
        target = self.newest[MEASUREMENT]
        recent = target.table.read(target.table.partitions_of(readings)).where(
            build_date_filter(readings)
        )
        historical = target.table.read(
            target.table.partitions_of(changed_stations, "bucket")
        )
        versions = [
            readings,
            recent.join(readings, list(READING_KEY), "left_semi"),
            historical.join(changed_stations, "station_id", "left_semi"),
        ]
        return target.newest(union_by_name(versions))


def _collect_type_names(types: DataFrame) -> set[tuple[str, str | None]]:
    """Collect the (id, name) pairs of the two temperature types (at most four rows)."""
    all_types = add_temperature_types(types)
    return set(
        map(tuple, all_types.where(all_types.id.isin(*TEMPERATURE_TYPES)).collect())
    )


class LiveElevationChart(BucketedJob):
    """Maintains temperature totals per day, elevation band and type, given static `stations`.

    Totals are stored per station bucket. Each batch recomputes the affected days and buckets from
    their latest readings. Subtracting replaced values instead would accumulate rounding errors
    and double-count a replayed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stations: DataFrame,
        band_width_m: int = CHART_BAND_M,
        *,
        buckets: int | None = None,
    ):
        super().__init__(spark, root, buckets=buckets)
        self.bands = assign_elevation_bands(stations, band_width_m)
        self.readings = get_upsert_table(
            spark, f"{root}/readings", MEASUREMENT, bucket=self.bucket_of("station_id")
        )
        self.totals = Table(
            spark,
            f"{root}/totals",
            "measurement_date date, bucket bigint, elevation_band double, "
            "measurement_type_id string, readings bigint, total double",
            "Temperature totals per day, bucket of stations, elevation band and type",
            partition_by=PARTITION_BY_MONTH,
        )

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        messages = get_keyed_messages(batch, MEASUREMENT)
        with cached(
            self.readings.newest(with_version_columns(messages.where(IS_TEMPERATURE)))
        ) as incoming:
            self.readings.upsert(incoming, step=step)
            table = self.readings.table
            join_keys = ["measurement_date", "bucket"]
            bucket_expr = f"{self.bucket_of('station_id')} AS bucket"
            # Small enough to broadcast: at most one row per calendar day and bucket.
            affected_keys = F.broadcast(
                incoming.selectExpr("measurement_date", bucket_expr).distinct()
            )
            versions = table.read(table.partitions_of(incoming)).where(
                build_date_filter(incoming)
            )
            latest = self.readings.newest(versions).where("measurement IS NOT NULL")
            affected_readings = latest.selectExpr("*", bucket_expr).join(
                affected_keys, join_keys, "left_semi"
            )
            new_totals = aggregate(
                affected_readings.join(self.bands, "station_id"),
                [*join_keys, "elevation_band", "measurement_type_id"],
                readings="count(*)",
                total="sum(measurement)",
            )
            self.totals.rewrite(
                self.totals.partitions_of(incoming),
                lambda df: df.join(affected_keys, join_keys, "left_anti").unionByName(
                    new_totals
                ),
                step=step,
            )

    def result(self) -> DataFrame:
        return aggregate(
            self.totals.read(),
            ["elevation_band", "measurement_type_id"],
            readings="sum(readings)",
            avg_celsius="sum(total) / sum(readings)",
        )
