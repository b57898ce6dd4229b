"""Profile the landing table to monitor message volume, redeliveries and payload schemas."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import utc_date
from gaugehouse.functions.literals import text_list
from gaugehouse.functions.strict_json import (
    DOCUMENT_ROOT,
    parse_document,
    json_type,
    plain_fields,
)
from gaugehouse.operators.columns import aggregate, select_with_pushdown_barrier
from gaugehouse.plans.landing.views import VIEW_FIELDS
from gaugehouse.sources.messages import (
    KIND_OR_OTHER,
    KINDS,
    KNOWN_SHAPES,
    judged_messages,
    filter_by_kinds,
)


def profile_daily_deliveries(landing: DataFrame) -> DataFrame:
    """Count deliveries, redeliveries, invalid messages and bytes per UTC publish date and kind."""
    deliveries = judged_messages(landing).selectExpr(
        "message_id",
        "publish_time",
        f"{KIND_OR_OTHER} AS record_type",
        "coalesce(reason <> 'unknown_kind', false) AS bad",
        "CAST(coalesce(octet_length(data), 0) AS BIGINT) AS bytes",
    )
    messages = aggregate(deliveries, deliveries.columns, copies="count(*)")
    return aggregate(
        messages,
        [f"{utc_date('publish_time')} AS publish_date", "record_type"],
        deliveries="sum(copies)",
        messages="count(*)",
        redeliveries="sum(copies - 1)",
        bad_messages="count_if(bad)",
        payload_bytes="sum(bytes * copies)",
        max_payload_bytes="max(bytes)",
        first_published="min(publish_time)",
        last_published="max(publish_time)",
    )


def profile_payload_fields(landing: DataFrame) -> DataFrame:
    """List the top-level payload fields and JSON types per kind, and whether a view exposes them.

    Before any shuffle, each payload is reduced to its shape (field names and types), or to a flag
    if it matches the known shape. There are few distinct shapes, so they are aggregated first and
    then exploded into fields.
    """
    field_map = f"try_variant_get({parse_document('data')}, '{DOCUMENT_ROOT}', 'map<string, variant>')"
    shape_expr = f"map_entries(transform_values({field_map}, (name, value) -> {json_type('value')}))"
    has_known_shape = f"{_known_shape_case_sql(partial(plain_fields, 'data', []))} IS NOT NULL AS plain"
    messages = select_with_pushdown_barrier(
        filter_by_kinds(landing, *KINDS).selectExpr("*", has_known_shape),
        ["record_type", "message_id", "publish_time"],
        {"plain": "plain", "shape": f"IF(plain, NULL, {shape_expr})"},
    )
    shape_counts = aggregate(
        messages.distinct(),
        ["record_type", "plain", "shape"],
        messages="count(*)",
        first_seen="min(publish_time)",
        last_seen="max(publish_time)",
    )
    known_shape_expr = _known_shape_case_sql(_shape_literal)
    is_view_field = " OR ".join(
        f"record_type = '{kind}' AND member IN {text_list(names)}"
        for kind, names in VIEW_FIELDS.items()
    )
    return aggregate(
        shape_counts.selectExpr(
            "*", f"inline(IF(plain, {known_shape_expr}, shape)) AS (member, json_type)"
        ),
        ["record_type", "member", "json_type"],
        messages="sum(messages)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    ).selectExpr("*", f"{is_view_field} AS used")


def _known_shape_case_sql(shape_to_sql: Callable[[Mapping[str, str]], str]) -> str:
    cases = (
        f"WHEN '{kind}' THEN {shape_to_sql(shape)}"
        for kind, shape in KNOWN_SHAPES.items()
    )
    return f"CASE record_type {' '.join(cases)} END"


def _shape_literal(shape: Mapping[str, str]) -> str:
    names = text_list(shape)
    types = text_list(shape.values())
    return f"map_entries(map_from_arrays(array{names}, array{types}))"
