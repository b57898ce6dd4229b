"""Parsing and validation of landing messages.

One topic carries three record *kinds*, identified by the `record_type` attribute. A message is
*invalid* if its payload cannot be parsed or if a field that is present fails type conversion.
Otherwise it is *valid*. A valid message is *keyed* if none of its key columns is null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import to_day
from gaugehouse.functions.literals import text_list, text_literal
from gaugehouse.functions.numbers import to_number
from gaugehouse.functions.strict_json import extract_fields, plain_fields
from gaugehouse.operators.columns import select_with_pushdown_barrier, all_not_null

MESSAGE_ORDER = ("publish_time", "message_id")
KIND_PARTITION = "landed_kind"

_CONVERSIONS = {"number": to_number, "date": to_day}

# The usual payload layouts of the two high-volume kinds, in the publisher's field order. These use
# a fast path. Other layouts fall back to the slower general parser, with the same result.
KNOWN_SHAPES = {
    "station": {
        "datacoverage": "number",
        "elevation": "number",
        "elevationUnit": "string",
        "id": "string",
        "latitude": "number",
        "longitude": "number",
        "maxdate": "string",
        "mindate": "string",
        "name": "string",
    },
    "measurement": {
        "attributes": "string",
        "datatype": "string",
        "date": "string",
        "station": "string",
        "value": "number",
    },
}


@dataclass(frozen=True)
class PayloadField:
    """A mapping from a payload field to a typed column."""

    name: str
    column: str
    type: Literal["text", "number", "date"] = "text"


@dataclass(frozen=True)
class RecordKind:
    """A record kind, defined by its key fields and value fields."""

    name: str
    key_members: tuple[PayloadField, ...]
    value_members: tuple[PayloadField, ...]

    @property
    def members(self) -> tuple[PayloadField, ...]:
        """All extracted fields, key fields first."""
        return self.key_members + self.value_members

    @property
    def key(self) -> list[str]:
        """The key columns."""
        return [field.column for field in self.key_members]

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [field.column for field in self.value_members]

    @property
    def columns(self) -> list[str]:
        """All typed columns, key columns first."""
        return self.key + self.values

    @property
    def attributes(self) -> str:
        """The message attributes exactly as the publisher serializes them."""
        return f'{{"record_type":"{self.name}"}}'


DATATYPE = RecordKind(
    "datatype", (PayloadField("id", "id"),), (PayloadField("name", "name"),)
)
STATION = RecordKind(
    "station",
    (PayloadField("id", "id"),),
    (
        PayloadField("name", "name"),
        PayloadField("elevation", "elevation", "number"),
        PayloadField("latitude", "latitude", "number"),
        PayloadField("longitude", "longitude", "number"),
    ),
)
MEASUREMENT = RecordKind(
    "measurement",
    (
        PayloadField("station", "station_id"),
        PayloadField("datatype", "measurement_type_id"),
        PayloadField("date", "measurement_date", "date"),
    ),
    (PayloadField("value", "measurement", "number"),),
)
KINDS = (DATATYPE, STATION, MEASUREMENT)

READING_KEY = tuple(MEASUREMENT.key)


def is_kind(*kinds: RecordKind) -> str:
    """Return a SQL predicate testing that `record_type` is exactly one of `kinds`; never null."""
    return f"coalesce(record_type IN {text_list(kind.name for kind in kinds)}, false)"


KIND_OR_OTHER = f"IF({is_kind(*KINDS)}, record_type, 'other')"


def get_combined_key_columns(kinds: Sequence[RecordKind]) -> list[str]:
    """Return the key columns that identify a record across the given kinds."""
    return ["record_type", *dict.fromkeys(name for kind in kinds for name in kind.key)]


def get_combined_value_columns(kinds: Sequence[RecordKind]) -> list[str]:
    """Return the distinct non-key columns of the given kinds."""
    return list(dict.fromkeys(name for kind in kinds for name in kind.values))


def record_type_sql(attributes: str) -> str:
    """Return SQL for the raw record type; null if it is missing or the attributes are malformed.

    Nearly all attributes match the publisher's exact serialization and skip JSON parsing.
    """
    known_cases = " ".join(
        f"WHEN {text_literal(k.attributes)} THEN '{k.name}'" for k in KINDS
    )
    return f"CASE {attributes} {known_cases} ELSE {extract_fields(attributes, ['record_type'])}[0] END"


def payload_fields_sql(kind: str, field_names: Sequence[str | None]) -> str:
    """Return SQL that extracts fields from a kind's `data` as an array; null if it is malformed."""
    if kind not in KNOWN_SHAPES:
        return extract_fields("data", field_names)
    return f"coalesce({plain_fields('data', field_names, KNOWN_SHAPES[kind])}, {extract_fields('data', field_names)})"


def with_record_type(landing: DataFrame) -> DataFrame:
    """Add or replace the `record_type` column, derived from the message attributes."""
    other_columns = [name for name in landing.columns if name != "record_type"]
    return select_with_pushdown_barrier(
        landing, other_columns, {"record_type": record_type_sql("attributes")}
    )


def filter_by_kinds(landing: DataFrame, *kinds: RecordKind) -> DataFrame:
    """Filter deliveries to the given kinds and add `record_type`.

    Uses partition pruning if the input has the landing table's kind partition column.
    """
    if KIND_PARTITION in landing.columns:
        landing = landing.where(
            f"{KIND_PARTITION} IN {text_list(kind.name for kind in kinds)}"
        )
    for other in KINDS:
        if all(other.name != kind.name for kind in kinds):
            # Redundant with the kind filter, but simple enough to push down to the Parquet scan.
            landing = landing.where(f"attributes <> {text_literal(other.attributes)}")
    return with_record_type(landing).where(is_kind(*kinds))


def with_fields(
    messages: DataFrame, fields_by_kind: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract each kind's requested payload fields as `<name>_field` and add a `readable` flag."""
    names = list(
        dict.fromkeys(name for fields in fields_by_kind.values() for name in fields)
    )
    kind_cases = " ".join(
        f"WHEN '{kind}' THEN {payload_fields_sql(kind, [n if n in fields else None for n in names])}"
        for kind, fields in fields_by_kind.items()
    )
    return messages.selectExpr(
        "*", f"CASE record_type {kind_cases} END AS texts"
    ).selectExpr(
        "* EXCEPT (texts)",
        "texts IS NOT NULL AS readable",
        *(
            f"get(texts, {position}) AS {name}_field"
            for position, name in enumerate(names)
        ),
    )


def validate_records(records: DataFrame, kind: RecordKind) -> DataFrame:
    """Parse and validate the record in each row's `data`, with the rules of `judged_messages`."""
    parsed = with_fields(records, {kind.name: [field.name for field in kind.members]})
    return _convert_and_validate(parsed, records.columns, [kind])


def judged_messages(landing: DataFrame, *kinds: RecordKind) -> DataFrame:
    """Parse and validate deliveries of the given kinds, or all deliveries if no kind is given.

    Columns that belong to another kind are null. `reason` is null for valid messages, else one of
    unknown_kind, unreadable_payload, bad_date or bad_number. `bad_field` names the first field
    that failed type conversion. `keyed` is true if the message is valid and has a complete key.
    """
    messages = filter_by_kinds(landing, *kinds) if kinds else with_record_type(landing)
    kinds = kinds or KINDS
    fields_by_kind = {
        kind.name: [field.name for field in kind.members] for kind in kinds
    }
    return _convert_and_validate(
        with_fields(messages, fields_by_kind), messages.columns, kinds
    )


def get_valid_messages(landing: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the typed columns, publish time and message ID of every valid delivery of a kind."""
    validated = judged_messages(landing, kind)
    return validated.where("reason IS NULL").selectExpr(*kind.columns, *MESSAGE_ORDER)


def get_keyed_messages(landing: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the rows of `get_valid_messages` that have no null key column."""
    return (
        judged_messages(landing, kind)
        .where("keyed")
        .selectExpr(*kind.columns, *MESSAGE_ORDER)
    )


def to_envelopes(records: DataFrame, subscription: str) -> DataFrame:
    """Wrap rows with `message_id`, `publish_time`, `record_type` and `json` as landing rows."""
    return records.selectExpr(
        f"{text_literal(subscription)} AS subscription_name",
        "message_id",
        "publish_time",
        "CAST(json AS BINARY) AS data",
        """concat('{"record_type":"', record_type, '"}') AS attributes""",
    )


def _convert_and_validate(
    parsed: DataFrame, passthrough_columns: list[str], kinds: Sequence[RecordKind]
) -> DataFrame:
    fields = list(dict.fromkeys(field for kind in kinds for field in kind.members))
    cast_fields = [field for field in fields if field.type in _CONVERSIONS]
    cast_exprs = (
        f"{_CONVERSIONS[f.type](f'{f.name}_field')} AS {f.column}" for f in cast_fields
    )
    failure_cases = " ".join(
        f"WHEN {f.column} IS NULL AND {f.name}_field IS NOT NULL THEN '{f.name}'"
        for f in cast_fields
    )
    columns = {
        f.column: f.column if f in cast_fields else f"{f.name}_field" for f in fields
    }
    columns["readable"] = "readable"
    columns["bad_field"] = (
        f"CASE {failure_cases} END" if cast_fields else "CAST(NULL AS STRING)"
    )

    has_complete_key = " OR ".join(
        f"{is_kind(kind)} AND {all_not_null(kind.key)}" for kind in kinds
    )
    reason_cases = " ".join(
        f"WHEN bad_field = '{f.name}' THEN 'bad_{f.type}'" for f in cast_fields
    )
    return select_with_pushdown_barrier(
        parsed.selectExpr("*", *cast_exprs), passthrough_columns, columns
    ).selectExpr(
        "* EXCEPT (readable)",
        f"""CASE
            WHEN NOT {is_kind(*kinds)} THEN 'unknown_kind'
            WHEN NOT readable THEN 'unreadable_payload'
            {reason_cases} END AS reason""",
        f"bad_field IS NULL AND ({has_complete_key}) AS keyed",
    )
