"""Landing jobs that append the raw stream, deduplicate it, or route it by record kind."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.functions.dates import month_start, utc_date
from gaugehouse.operators.columns import aggregate, all_not_null, union_by_name
from gaugehouse.operators.concurrency import run_concurrently
from gaugehouse.operators.merge import append_new_rows
from gaugehouse.plans.landing.tables import get_landing_table
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import (
    DATATYPE,
    MEASUREMENT,
    STATION,
    is_kind,
    judged_messages,
)
from gaugehouse.sources.scratch import staged
from gaugehouse.sources.table import MicroBatch, Table
from gaugehouse.streaming.job import StreamJob, TableJob


class LandingAppend(StreamJob):
    """Appends every delivery unchanged. Spark's file sink commits each batch exactly once."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.root}/landing"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.LANDING).parquet(f"{self.root}/landing")


class MessageDeduplicator(TableJob):
    """Appends each message once, dropping duplicates however late they arrive.

    Deduplicating against the target table avoids unbounded streaming state. Duplicates share a
    publish time, so only the IDs for the batch's publish dates need to be scanned.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.messages = get_landing_table(spark, f"{root}/messages")

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        append_new_rows(self.messages, batch, ["message_id"], step=step)

    def result(self) -> DataFrame:
        return self.messages.read()


class KindRouter(TableJob):
    """Routes each valid delivery to the typed table for its kind and quarantines the rest."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        layout = {
            "partition_by": {"publish_month": month_start(utc_date("publish_time"))}
        }
        schema_by_kind = {
            DATATYPE: schemas.MEASUREMENT_TYPE,
            STATION: schemas.STATION,
            MEASUREMENT: schemas.READING,
        }
        self.typed = {
            kind: Table(
                spark,
                f"{root}/{kind.name}",
                f"message_id string, publish_time timestamp, {schema}",
                f"Good {kind.name} messages, typed",
                **layout,
            )
            for kind, schema in schema_by_kind.items()
        }
        self.quarantine = Table(
            spark,
            f"{root}/quarantine",
            schemas.QUARANTINE,
            "Deliveries that fit no kind",
            **layout,
        )

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        validated = judged_messages(batch).selectExpr(
            "* EXCEPT (data)", "IF(reason IS NULL, NULL, data) AS data"
        )
        routes = {
            f"reason IS NULL AND {is_kind(kind)}": sink
            for kind, sink in self.typed.items()
        }
        routes["reason IS NOT NULL"] = self.quarantine

        def append_matching_rows(df: DataFrame, condition: str) -> None:
            # A batch spans only a month or two, so shuffling by month has no benefit.
            routes[condition].append(df.where(condition), step=step, rebalance=False)

        with staged(validated) as df:
            run_concurrently(
                self.spark,
                *(partial(append_matching_rows, df, condition) for condition in routes),
            )

    def result(self) -> DataFrame:
        """Count deliveries, distinct messages and incomplete keys per table and publish date."""
        key_checks = {
            kind.name: (table, f"NOT {all_not_null(kind.key)}")
            for kind, table in self.typed.items()
        }
        key_checks["quarantine"] = self.quarantine, "false"
        deliveries = union_by_name(
            table.read().selectExpr(
                f"'{name}' AS destination",
                "publish_time",
                "message_id",
                f"{has_null_key} AS keyless",
            )
            for name, (table, has_null_key) in key_checks.items()
        )
        return aggregate(
            deliveries,
            ["destination", f"{utc_date('publish_time')} AS publish_date"],
            deliveries="count(*)",
            messages="count(DISTINCT message_id)",
            keyless="count_if(keyless)",
        )
