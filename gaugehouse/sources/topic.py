"""Conversion between landing rows and the records of Spark's Kafka source and sink.

With the connector on the classpath, `from_kafka(spark.readStream.format("kafka")...load())` can
be passed to any streaming job. The source must have the `includeHeaders` option enabled.
"""

from pyspark.sql import DataFrame

from gaugehouse.functions.literals import text_literal
from gaugehouse.sources.messages import record_type_sql


def to_kafka(landing: DataFrame) -> DataFrame:
    """Build Kafka records with a `record_type` header, keyed by message ID to avoid station skew."""
    header = f"named_struct('key', 'record_type', 'value', binary({record_type_sql('attributes')}))"
    return landing.selectExpr(
        "binary(message_id) AS key", "data AS value", f"array({header}) AS headers"
    )


def from_kafka(records: DataFrame, subscription: str) -> DataFrame:
    """Build landing rows, with `topic:partition:offset` as the ID and the kind from a header."""
    record_type = "try_element_at(filter(headers, header -> header.key = 'record_type'), -1).value"
    return records.selectExpr(
        f"{text_literal(subscription)} AS subscription_name",
        # Zero-pad the offset so that IDs sort in offset order when breaking timestamp ties.
        "concat_ws(':', topic, partition, lpad(offset, 19, '0')) AS message_id",
        "timestamp AS publish_time",
        "value AS data",
        f"to_json(named_struct('record_type', string({record_type}))) AS attributes",
    )
