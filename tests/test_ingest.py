"""Tests for message publishing, the history load and fact replay."""

import json
import math

import pytest

from gaugehouse.plans.ingest import queries
from gaugehouse.plans.ingest.history import HistoryLoader, build_replay_messages
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import MEASUREMENT, get_valid_messages
from tests.plain_python import scalar
from tests.support import (
    FACTS_SCHEMA,
    LOADED_AT,
    frame,
    march_date,
    page,
    read_rows,
    make_request_row,
    make_response_row,
    to_sorted_tuples,
)

RECORD_TYPE_BY_ENDPOINT = {
    "datatypes": "datatype",
    "stations": "station",
    "data": "measurement",
}
SAMPLE_RECORD = {
    "station": "A",
    "datatype": "TMAX",
    "date": "2024-03-01T00:00:00",
    "value": 1.5,
}


@pytest.fixture
def log(spark):
    return lambda requests, responses: (
        frame(spark, requests, schemas.API_REQUESTS),
        frame(spark, responses, schemas.API_RESPONSES),
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_history_load_quarantines_invalid_records_with_request_id(spark, log, tmp_path):
    records = [
        SAMPLE_RECORD,
        SAMPLE_RECORD | {"value": "abc"},
        SAMPLE_RECORD | {"value": 2},
        {"value": 3},
    ]
    loader = HistoryLoader(spark, str(tmp_path))
    loader.run(*log([make_request_row(7)], [make_response_row(7, page(records))]))

    assert to_sorted_tuples(loader.facts.read()) == [
        ("A", "TMAX", march_date(1), 2.0, 7)
    ]
    rejected = to_sorted_tuples(
        loader.quarantine.read(), "request_id", "record_no", "reason", "bad_field"
    )
    assert rejected == [(7, 2, "bad_number", "value"), (7, 4, "missing_key", None)]


def test_replay_messages_match_stored_facts(spark, data_dir):
    expected = [
        (
            fact["measurement_type_id"],
            fact["measurement_date"] and f"{fact['measurement_date']}T00:00:00",
            fact["station_id"],
            fact["measurement"] if math.isfinite(fact["measurement"] or 0) else None,
        )
        for fact in read_rows(data_dir, "stored_measurements")
    ]

    messages = queries.fact_replay_envelopes(spark, data_dir).collect()

    assert to_sorted_tuples(
        [(m.datatype, m.date, m.station, m.value) for m in messages]
    ) == to_sorted_tuples(expected)
    assert len({m.message_id for m in messages}) == len(expected)
    for m in messages:
        fields = [(name, m[name]) for name in ("datatype", "date", "station", "value")]
        assert (m.record_type, list(json.loads(m.payload).items())) == (
            "measurement",
            fields,
        )


def test_replay_messages_round_trip_with_deterministic_ids(spark):
    values = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, 12345678.9, None, None]
    facts = [('q"\\\n😀', "TMAX", march_date(1), value, LOADED_AT) for value in values]
    messages_df = build_replay_messages(frame(spark, facts, FACTS_SCHEMA))

    loaded = to_sorted_tuples(
        get_valid_messages(messages_df, MEASUREMENT), *MEASUREMENT.columns
    )
    assert loaded == to_sorted_tuples([fact[:4] for fact in facts])
    assert to_sorted_tuples(messages_df) == to_sorted_tuples(
        build_replay_messages(frame(spark, facts[::-1], FACTS_SCHEMA))
    )
