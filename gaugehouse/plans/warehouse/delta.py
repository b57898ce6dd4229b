"""Maintain the temperature table incrementally instead of rebuilding it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.concurrency import run_concurrently
from gaugehouse.operators.merge import merge_into, upsert_rows
from gaugehouse.operators.multiset import apply_changes, net_changes
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.plans.warehouse.models import (
    PARTITION_BY_MONTH,
    IS_TEMPERATURE,
    get_latest_temperature_messages,
    build_temperature_rows,
)
from gaugehouse.sources import schemas
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.messages import MEASUREMENT, STATION, RecordKind, is_kind
from gaugehouse.sources.table import Table

COUNT_DELTA_COLUMN = "copies_change"
_LOAD = "load"


def compute_merge_delta(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows that merging `batch` would remove from or add to `target`, with signed counts."""
    value_struct = (
        f"struct({', '.join(name for name in batch.columns if name not in key)})"
    )
    existing = aggregate(target, [*key, f"{value_struct} AS held"], copies="count(*)")
    delta_expr = f"stack(2, held, -copies, incoming, coalesce(copies, 1L)) AS (value, {COUNT_DELTA_COLUMN})"
    return (
        batch.selectExpr(*key, f"{value_struct} AS incoming")
        .join(existing, list(key), "left")
        .where("NOT incoming <=> held")
        .selectExpr(*key, delta_expr)
        .where(f"{COUNT_DELTA_COLUMN} IS NOT NULL")
        .selectExpr(*key, "value.*", COUNT_DELTA_COLUMN)
    )


def temperature_changes(
    fact_batch: DataFrame,
    station_batch: DataFrame,
    facts: DataFrame,
    stations: DataFrame,
    types: DataFrame,
) -> DataFrame:
    """Return the temperature rows whose count changes when the two batches are merged.

    The join delta is the fact delta joined to the updated stations, plus the old facts joined to
    the station delta. Rows unaffected by either delta are never computed.
    """
    facts = facts.where(IS_TEMPERATURE).selectExpr(*MEASUREMENT.columns)
    stations = stations.selectExpr(*STATION.columns)
    fact_delta = compute_merge_delta(facts, fact_batch, MEASUREMENT.key)
    station_delta = prepare_for_skew_join(
        compute_merge_delta(stations, station_batch, STATION.key)
    )
    updated_stations = upsert_rows(stations, station_batch, STATION.key)
    delta_from_facts = build_temperature_rows(
        fact_delta, updated_stations, types, carry=[COUNT_DELTA_COLUMN]
    )
    delta_from_stations = build_temperature_rows(
        facts, station_delta, types, carry=[COUNT_DELTA_COLUMN]
    )
    return net_changes(
        delta_from_facts.unionByName(delta_from_stations), COUNT_DELTA_COLUMN
    )


class IncrementalTemperatureMart:
    """A temperature table, its source facts and stations, and the changes from its last load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.stations = Table(spark, f"{root}/maintained_stations", schemas.STATION)
        self.facts = Table(
            spark,
            f"{root}/maintained_facts",
            schemas.READING,
            partition_by=PARTITION_BY_MONTH,
        )
        self.batch = Table(
            spark,
            f"{root}/temperature_batch",
            f"record_type string, {schemas.STATION}, {schemas.READING}",
            "The newest station and temperature messages of the last load",
        )
        self.table = Table(
            spark,
            f"{root}/maintained_temperature",
            schemas.TEMPERATURE,
            "Temperatures beside their station and type, maintained by changes",
            partition_by=PARTITION_BY_MONTH,
        )
        self.changes = Table(
            spark,
            f"{root}/temperature_changes",
            f"{schemas.TEMPERATURE}, {COUNT_DELTA_COLUMN} bigint",
            "Temperature rows that the last load added or withdrew",
        )

    def start_from(self, inputs: Inputs) -> None:
        """Initialize the mart from the stored facts and stations, unless it already exists."""
        if not self.table.exists():
            self.facts.adopt(inputs.path("stored_measurements"))
            self.stations.adopt(inputs.path("stored_stations"))
            self.table.replace(
                build_temperature_rows(inputs.facts, inputs.stations, inputs.types)
            )

    def load(self, landing: DataFrame, types: DataFrame, load_id: str) -> None:
        """Load the keyed messages from landing, once per `load_id`. `types` must not change.

        Changes are recorded before they are applied. If a load is interrupted after that, the next
        call completes it first, even when called with a different `load_id`.
        """
        if last_load_id := self.changes.version().properties.get(_LOAD):
            self._apply_recorded(last_load_id)
        if self.changes.holds(load_id):
            return
        self.batch.replace(
            get_latest_temperature_messages(landing, STATION, MEASUREMENT)
        )
        snapshot = self.facts.read(), self.stations.read(), types
        changes = temperature_changes(
            self._arrived(MEASUREMENT), self._arrived(STATION), *snapshot
        )
        self.changes.replace(changes, step=load_id, properties={_LOAD: load_id})
        self._apply_recorded(load_id)

    def _arrived(self, kind: RecordKind) -> DataFrame:
        return self.batch.read().where(is_kind(kind)).select(kind.columns)

    def _apply_recorded(self, load_id: str) -> None:
        def update_mart() -> None:
            if not self.table.holds(load_id):
                changes = self.changes.read()
                self.table.rewrite(
                    self.table.partitions_of(changes),
                    lambda df: apply_changes(df, changes, COUNT_DELTA_COLUMN),
                    step=load_id,
                )

        def merge_batch(table: Table, kind: RecordKind) -> None:
            merge_into(table, self._arrived(kind), kind.key, step=load_id, grouped=True)

        run_concurrently(
            self.spark,
            update_mart,
            lambda: merge_batch(self.facts, MEASUREMENT),
            lambda: merge_batch(self.stations, STATION),
        )
