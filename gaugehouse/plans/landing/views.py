"""Views that split the landing table by kind and unpack each payload into string columns."""

from pyspark.sql import DataFrame

from gaugehouse.operators.columns import select_with_pushdown_barrier
from gaugehouse.sources.catalog import register_view
from gaugehouse.sources.messages import (
    RecordKind,
    record_type_sql,
    filter_by_kinds,
    payload_fields_sql,
    with_fields,
)

ENVELOPE_COLUMNS = ("subscription_name", "message_id", "publish_time", "attributes")

# Payload fields exposed by the view for each kind.
VIEW_FIELDS = {
    "datatype": ("name", "id"),
    "station": ("elevation", "latitude", "longitude", "name", "id"),
    "measurement": ("attributes", "datatype", "date", "station", "value"),
}


def unpack_messages(landing: DataFrame, kind: RecordKind) -> DataFrame:
    """Return every delivery of `kind` with its fields as strings, all null if parsing fails.

    No rows are validated or dropped. A field whose name collides with an envelope column is
    prefixed with the kind.
    """
    fields = VIEW_FIELDS[kind.name]
    unpacked = with_fields(filter_by_kinds(landing, kind), {kind.name: fields})
    columns = {_get_view_column_name(kind, field): f"{field}_field" for field in fields}
    return select_with_pushdown_barrier(unpacked, ENVELOPE_COLUMNS, columns)


def build_message_view_query(landing_relation: str, kind: RecordKind) -> str:
    """Build the Spark SQL equivalent of `unpack_messages` for the given landing relation."""
    fields = VIEW_FIELDS[kind.name]
    columns = (
        f"get(texts, {i}) AS {_get_view_column_name(kind, field)}"
        for i, field in enumerate(fields)
    )
    return f"""
        SELECT {", ".join([*ENVELOPE_COLUMNS, *columns])}
        FROM {landing_relation} LATERAL VIEW explode(array({payload_fields_sql(kind.name, fields)})) AS texts
        WHERE {record_type_sql("attributes")} = '{kind.name}'"""


def register_message_view(
    landing: DataFrame,
    kind: RecordKind,
    name: str | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Register the view for `kind`, named `<kind>_messages` by default, and return its rows."""
    name = name or f"{kind.name}_messages"
    return register_view(unpack_messages(landing, kind), name, replace=replace)


def _get_view_column_name(kind: RecordKind, field: str) -> str:
    return f"{kind.name}_{field}" if field in ENVELOPE_COLUMNS else field
