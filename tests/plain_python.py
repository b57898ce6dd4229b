"""Pure-Python reference implementation of JSON and API page parsing, used to verify the Spark jobs."""

import json
from collections import defaultdict


def readable(text: str | bytes | None) -> dict | None:
    """Parse a strict JSON object, returning None if it is invalid or has duplicate keys."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a name occurs twice")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        value = json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def scalar(record: dict | None, name: str):
    """Return a field's value, or None if it is missing, an object or an array."""
    value = (record or {}).get(name)
    return None if isinstance(value, dict | list) else value


def get_accepted_records(responses: list[dict]) -> dict[int, list[dict]]:
    """Return the records from each request's first complete attempt."""
    attempts = defaultdict(dict)
    for row in responses:
        attempts[row["request_id"], row["attempt"]][row["page_offset"]] = (
            _parse_valid_page(row)
        )
    accepted = {}
    for (request_id, _), pages in sorted(attempts.items()):
        if all(pages.values()):
            records = [
                record for offset in sorted(pages) for record in pages[offset][0]
            ]
            if len(records) >= pages[max(pages)][1]:
                accepted.setdefault(request_id, records)
    return accepted


def _parse_valid_page(row: dict) -> tuple[list[dict], int] | None:
    body = readable(row["body"])
    try:
        records = body["results"]
        total = body["metadata"]["resultset"]["count"]
    except (KeyError, TypeError):
        return None
    is_object_list = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return (
        (records, total)
        if row["status"] == 200 and is_object_list and type(total) is int
        else None
    )
