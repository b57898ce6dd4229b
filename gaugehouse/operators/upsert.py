"""Upserts whose cost scales with batch size rather than table size."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.sources.table import MAX_WRITES, Step, Table


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table where the current row for each `key` has the highest `order` values.

    Rewriting the affected partitions would be too expensive for small streaming batches. Upserts
    append instead, and a partition's small writes are compacted to the latest row per key once it
    has more than `max_pending`. The latest row is chosen regardless of arrival time, so upserts are
    idempotent and independent of batch order. The key must determine the partition.
    """

    table: Table
    key: Sequence[str]
    order: Sequence[str]
    max_pending: int = MAX_WRITES

    def upsert(
        self, df: DataFrame, *, step: Step | None = None, row_count: int = 0
    ) -> None:
        """Insert new keys and update those with a newer row. Keys in `df` must be unique."""
        self.table.append(
            df,
            step=step,
            row_count=row_count,
            max_writes=self.max_pending,
            fold_by=self.newest,
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the current row for each key in `df`, reading only the matching partitions."""
        versions = self.table.read(self.table.partitions_of(df))
        return self.newest(versions.join(df, list(self.key), "left_semi"))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current row for each key. Compacted partitions are read without a shuffle."""
        version = self.table.version()
        requested = set(version.writes if partitions is None else partitions)
        uncompacted = requested & version.scattered(1)
        compacted_df = self.table.read(requested - uncompacted)
        return (
            compacted_df.unionByName(self.newest(self.table.read(uncompacted)))
            if uncompacted
            else compacted_df
        )

    def newest(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` and keep the latest row for each key."""
        return get_latest_per_key(
            df.selectExpr(*self.table.schema.names), self.key, self.order
        )
