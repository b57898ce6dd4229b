"""Maintain the SCD Type 2 station history from the stream."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.dates import utc_date
from gaugehouse.functions.literals import date_literal
from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.merge import unseen
from gaugehouse.operators.runs import find_value_runs
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.plans.landing.tables import PARTITION_BY_PUBLISH_DATE
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import MESSAGE_ORDER, STATION, get_keyed_messages
from gaugehouse.sources.scratch import cached, staged
from gaugehouse.sources.table import MicroBatch, Table
from gaugehouse.streaming.buckets import BucketedJob

_MESSAGE_SCHEMA = f"{schemas.STATION}, publish_time timestamp, message_id string"
_VALIDITY_COLUMNS = ("valid_from", "valid_to", "messages")
_MESSAGE_SORT_KEY = f"struct({', '.join(MESSAGE_ORDER)})"


class StationHistory(BucketedJob):
    """Maintains one row for each period in which a station's name and position were unchanged.

    A station's history is recomputed only from its earliest new message onward. Each earlier
    version is represented by a single message, weighted by its message count. In-order messages
    therefore rescan no older partitions, and a late one rescans only from its publish date onward.
    """

    def __init__(self, spark: SparkSession, root: str, *, buckets: int | None = None):
        super().__init__(spark, root, buckets=buckets)
        self.messages = Table(
            spark,
            f"{root}/messages",
            _MESSAGE_SCHEMA,
            "Each keyed station message once",
            partition_by=PARTITION_BY_PUBLISH_DATE,
        )
        self.history = Table(
            spark,
            f"{root}/history",
            f"{_MESSAGE_SCHEMA}, version_no bigint, valid_to timestamp, messages bigint",
            "The versions of each station, each with its first message",
            partition_by={"bucket": self.bucket_of("id")},
        )

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        with (
            staged(get_keyed_messages(batch, STATION)) as incoming,
            cached(unseen(self.messages, incoming, ["message_id"])) as new_messages,
        ):
            # Append the messages last so that a replayed batch identifies the same ones as new.
            if not self.history.holds(step):
                self._revise(new_messages, step)
            self.messages.append(new_messages, step=step)

    def result(self) -> DataFrame:
        history = self.history.read().withColumnRenamed("publish_time", "valid_from")
        return history.select("id", "version_no", *STATION.values, *_VALIDITY_COLUMNS)

    def _revise(self, new_messages: DataFrame, step: MicroBatch) -> None:
        min_publish_date = new_messages.selectExpr(
            utc_date("min(publish_time)")
        ).first()[0]
        if min_publish_date is None:
            return
        cutoffs = prepare_for_skew_join(
            aggregate(new_messages, ["id"], cut=f"min({_MESSAGE_SORT_KEY})")
        )
        recent_messages = self.messages.read(partition_columns=True).where(
            f"publish_date >= {date_literal(min_publish_date)}"
        )
        later_messages = recent_messages.join(cutoffs, "id").where(
            f"{_MESSAGE_SORT_KEY} > cut"
        )
        buckets = self.history.partitions_of(new_messages)
        stored_versions = self.history.read(buckets).join(cutoffs, "id")

        message_events = union_by_name([new_messages, later_messages]).selectExpr(
            "*", "1L AS messages"
        )
        events = union_by_name(
            [
                _truncate_versions_at_cutoff(stored_versions, later_messages),
                message_events,
            ]
        )
        versions = find_value_runs(
            events, STATION.key, MESSAGE_ORDER, STATION.values, weight="messages"
        )
        updated = versions.selectExpr(
            *new_messages.columns,
            "run_no AS version_no",
            "following.publish_time AS valid_to",
            "run_length AS messages",
        )
        self.history.rewrite(
            buckets,
            lambda df: df.join(cutoffs, "id", "left_anti").unionByName(updated),
            step=step,
        )


def _truncate_versions_at_cutoff(
    stored_versions: DataFrame, later_messages: DataFrame
) -> DataFrame:
    """Return the versions that start before each station's cutoff.

    The last such version counts only its messages before the cutoff.
    """
    starts_before_cutoff = f"{_MESSAGE_SORT_KEY} < cut"
    corrections = aggregate(
        union_by_name(
            [stored_versions, later_messages.selectExpr("*", "-1L AS messages")]
        ),
        ["id"],
        last_begun=f"max({_MESSAGE_SORT_KEY}) FILTER (WHERE {starts_before_cutoff})",
        correction=f"sum(IF({starts_before_cutoff}, 0, messages))",
    )
    return (
        stored_versions.where(starts_before_cutoff)
        .join(prepare_for_skew_join(corrections), "id")
        .selectExpr(
            *schemas.column_names(_MESSAGE_SCHEMA),
            f"messages + IF({_MESSAGE_SORT_KEY} = last_begun, correction, 0) AS messages",
        )
    )
