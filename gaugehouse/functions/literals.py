"""Format Python values as SQL literals that are independent of the session time zone."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime


def text_literal(value: str) -> str:
    """Return an escaped string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def text_list(values: Iterable[str]) -> str:
    """Return a parenthesised list of string literals for an `IN` or `VALUES` clause."""
    return f"({', '.join(map(text_literal, values))})"


def date_literal(value: date) -> str:
    """Return a DATE literal."""
    return f"DATE '{value.isoformat()}'"


def timestamp_ntz_literal(value: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal. Timezone-aware values are converted to UTC first."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat()}'"


def instant_literal(value: datetime) -> str:
    """Return a TIMESTAMP_LTZ literal. Naive values are interpreted as UTC."""
    return f"TIMESTAMP_LTZ '{to_naive_utc(value).isoformat()}Z'"


def number_array_literal(values: Iterable[float], element_type: str) -> str:
    """Return a numeric array expression that constant-folds to one literal regardless of size."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive values are assumed to be in UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
