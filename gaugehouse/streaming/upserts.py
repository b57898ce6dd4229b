"""Streaming jobs that upsert the latest message for each key into a table."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.concurrency import run_concurrently
from gaugehouse.operators.upsert import UpsertTable
from gaugehouse.plans.landing.compaction import (
    get_latest_and_rejected_messages,
    select_latest_of_kind,
    rejected,
)
from gaugehouse.plans.landing.tables import get_quarantine_table
from gaugehouse.plans.warehouse.incremental import VERSION_ORDER, with_version_columns
from gaugehouse.plans.warehouse.models import PARTITION_BY_MONTH, FACT_SORT_ORDER
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import DATATYPE, MEASUREMENT, STATION, RecordKind
from gaugehouse.sources.scratch import cached
from gaugehouse.sources.table import MicroBatch, Table
from gaugehouse.streaming.job import TableJob

_LAYOUTS = {
    DATATYPE: (schemas.MEASUREMENT_TYPE, {}, ()),
    STATION: (schemas.STATION, {}, ()),
    MEASUREMENT: (schemas.READING, PARTITION_BY_MONTH, FACT_SORT_ORDER),
}


def get_upsert_table(
    spark: SparkSession, path: str, kind: RecordKind, *, bucket: str | None = None
) -> UpsertTable:
    """Return a table that stores the latest typed message of `kind` per key, with its version.

    `bucket` is an optional SQL expression over the key, used as an additional partition column.
    """
    schema, partition_by, sort_by = _LAYOUTS[kind]
    table = Table(
        spark,
        path,
        f"{schema}, {schemas.VERSION}",
        f"The newest {kind.name} message of each key",
        partition_by=partition_by | ({"bucket": bucket} if bucket else {}),
        sort_by=sort_by,
    )
    return UpsertTable(table, kind.key, VERSION_ORDER)


class KindUpsert(TableJob):
    """Upserts messages of one kind, and quarantines those that are invalid or missing a key.

    A message that arrives late never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, root: str, kind: RecordKind):
        super().__init__(spark, root)
        self.kind = kind
        self.current = get_upsert_table(spark, f"{root}/{kind.name}", kind)
        self.quarantine = get_quarantine_table(spark, f"{root}/quarantine")

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        with cached(
            get_latest_and_rejected_messages(batch, self.kind, require_key=True)
        ) as messages:
            latest = with_version_columns(select_latest_of_kind(messages, self.kind))
            run_concurrently(
                self.spark,
                lambda: self.current.upsert(
                    latest, step=step, row_count=latest.count()
                ),
                lambda: self.quarantine.append(rejected(messages), step=step),
            )

    def result(self) -> DataFrame:
        return self.current.read()
