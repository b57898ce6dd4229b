"""An incremental fact load that reads only recent messages instead of all of landing.

This is safe only if the target tracks row versions, so each row stores the publish time and id of
its source message, and is overwritten only by a strictly newer message.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.merge import merge_into
from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.plans.landing.tables import (
    LANDING_VERSION_KEY,
    filter_published_between,
)
from gaugehouse.plans.warehouse.models import PARTITION_BY_MONTH, FACT_SORT_ORDER
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import (
    MEASUREMENT,
    MESSAGE_ORDER,
    READING_KEY,
    get_keyed_messages,
)
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.table import Table

VERSION_ORDER = tuple(schemas.column_names(schemas.VERSION))


def with_version_columns(messages: DataFrame) -> DataFrame:
    """Rename the message publish time and id to the row version columns."""
    return messages.withColumnsRenamed(
        dict(zip(MESSAGE_ORDER, VERSION_ORDER, strict=True))
    )


class VersionedFacts:
    """A fact table with row versions and a checkpoint of the last landing version loaded."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            f"{schemas.READING}, {schemas.VERSION}",
            "The newest value of each reading, with the message that it came from",
            partition_by=PARTITION_BY_MONTH,
            sort_by=FACT_SORT_ORDER,
        )

    def read_up_to(self) -> int:
        """Return the last landing table version loaded, which is committed with the rows."""
        return int(self.table.version().properties.get(LANDING_VERSION_KEY, 0))

    def catch_up(self, landing: Table) -> DataFrame:
        """Merge messages written to landing since the last call, including late arrivals."""
        latest_version = landing.version().number
        new_messages = landing.read_written(
            after=self.read_up_to(), up_to=latest_version
        )
        return self._merge(new_messages, {LANDING_VERSION_KEY: str(latest_version)})

    def merge(
        self,
        landing: DataFrame,
        *,
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> DataFrame:
        """Merge the messages published from `since` (inclusive) to `before` (exclusive).

        Returns the rows written, each with its `action` and `previous_measurement`.
        """
        return self._merge(filter_published_between(landing, since, before), {})

    def _merge(self, landing: DataFrame, checkpoint: dict[str, str]) -> DataFrame:
        messages = with_version_columns(get_keyed_messages(landing, MEASUREMENT))
        batch = get_latest_per_key(messages, READING_KEY, VERSION_ORDER)
        if self.table.exists():
            batch = materialize(batch)
        changes = materialize(self._changes(batch))
        merge_into(
            self.table, changes, READING_KEY, properties=checkpoint, grouped=True
        )
        return changes

    def _changes(self, batch: DataFrame) -> DataFrame:
        version_struct = f"struct({', '.join(VERSION_ORDER)})"
        existing = self.table.read(self.table.partitions_of(batch)).selectExpr(
            *READING_KEY,
            "measurement AS previous_measurement",
            f"{version_struct} AS held_version",
        )
        return (
            batch.join(existing, list(READING_KEY), "left")
            .where(f"held_version IS NULL OR held_version < {version_struct}")
            .selectExpr(
                *MEASUREMENT.columns,
                "previous_measurement",
                "IF(held_version IS NULL, 'insert', 'update') AS action",
                *VERSION_ORDER,
            )
        )
