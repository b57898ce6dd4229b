"""Small input tables in which nearly every row is an edge case.

All data, including the malformed JSON, is synthetic. Low-cardinality keys and timestamps make
ties, duplicates and updates common, and one skewed station holds over a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import at, march_date, message, page, make_response_row

NAN, INFINITY = float("nan"), float("inf")
MINUTES_PER_DAY = 24 * 60

STATION_IDS = ["HOT"] * 8 + [
    "A",
    "a",
    "A ",
    "",
    "AT",
    "é",
    "é",
    "😀",
    "～",
    "LATE",
    None,
]
TYPE_IDS = ["TMAX"] * 4 + ["TMIN"] * 3 + ["PRCP", "tmax", "MAX", "", None]
VALUES = [1.5, 1.5, 1.5, 2, -3.25, 40.5, None, "1.50", " +2. ", "1e1", {"n": 1}, [1]]
BAD_NUMBERS = ["", "abc", "1f", "NaN", "12,5", True, "1e999", "0x10", "1\n"]
BAD_DATES = [
    "2024-02-30",
    "2024-3-5T00:00:00",
    "",
    "0000-01-01",
    20240301,
    " 2024-03-01",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b'{"id": "A", "station": "A\xc3"}',
    b'{"id": "A", "station": "A"',
    b'{"id": "A", "station": "A"} trailing',
    b'{"id": "A", "station": "A"}{}',
    b'{"id": "A", "station": "A",}',
    b'{"id": "A", "id": "B"}',
    b'{"id": "A", "inner": [{"k": 1, "k": 2}]}',
    b'{"id": "A", "value": NaN}',
    b"{'id': 'A'}",
    b'[{"id": "A"}]',
    b"null",
]
EDGE_CASE_ATTRIBUTES = [
    None,
    "",
    "{}",
    '{"record_type":"%s "}',
    '{"record_type":["%s"]}',
    '{"record_type":"%s","record_type":"x"}',
    '{"record_type":"%s"} x',
    '{"record_type":7}',
    ' { "origin": "replay", "record_type": "%s" } ',
    '{"record\\u005ftype":"%s"}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    requests, responses = _generate_fetch_log(rng)
    return {
        "landing": _generate_landing_rows(rng),
        "api_requests": requests,
        "api_responses": responses,
        "fetch_runs": [
            (1, at(0), at(1.51), "schedule"),
            (2, at(MINUTES_PER_DAY), None, "deploy"),
        ],
        "stored_measurements": _generate_fact_rows(rng),
        "stored_stations": _generate_station_rows(rng),
        "stored_types": [
            (type_id, name, datetime(2024, 2, 18))
            for type_id, name in [
                ("TMAX", "High"),
                ("TMAX", None),
                ("TMIN", "Low"),
                (None, "?"),
            ]
        ],
    }


def _generate_record(rng: random.Random, kind: str, days: list[int]) -> dict:
    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    if kind == "datatype":
        record = {
            "id": rng.choice(TYPE_IDS),
            "name": rng.choice(["Maximum Temperature", "Top"]),
        }
    elif kind == "station":
        record = {
            "id": rng.choice(STATION_IDS),
            "name": maybe_edge_case(
                "Alder", ["Birch", None, "{brace", {"short": "A"}, 'q"\\\t', 12]
            ),
            "elevation": maybe_edge_case(
                rng.choice([100, "100.0", 100, 100, -999.9]), BAD_NUMBERS
            ),
            "latitude": maybe_edge_case(40.5, [None, "39.7N"]),
            "longitude": maybe_edge_case(-170.25, ["", None]),
        }
    else:
        valid_date = f"{march_date(rng.choice(days))}T00:00:00"
        record = {
            "station": rng.choice(STATION_IDS),
            "datatype": rng.choice(TYPE_IDS),
            "date": maybe_edge_case(
                valid_date, [*BAD_DATES, None, "1582-10-10", "9999-12-31"]
            ),
            "value": maybe_edge_case(rng.choice(VALUES), BAD_NUMBERS),
            "attributes": rng.choice([",,7,0700", ",I,K,", "", "T", ", ,", None]),
        }
    if rng.random() < 0.05:
        del record[rng.choice(list(record))]
    if rng.random() < 0.05:
        record["extra.member é"] = rng.choice(
            [{"id": "inner", "station": "inner"}, False, []]
        )
    return record


def _generate_landing_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for message_id in rng.sample(range(1, 3000), 1200):
        kind = rng.choices(["datatype", "station", "measurement"], [1, 4, 15])[0]
        minutes = rng.choice([-3, 0, 11, 22, 23, 24, 30]) * MINUTES_PER_DAY
        minutes += rng.choice(
            [0, 0, 30, 59, 60.0000001, 89, 120, 150.001, 315, MINUTES_PER_DAY - 0.001]
        )
        payload = _generate_record(rng, kind, [-18, -12, 1, 24, 25, 31])
        row = message(message_id, minutes, kind, payload)
        if rng.random() < 0.07:
            row = message(message_id, minutes, kind, rng.choice(MALFORMED_PAYLOADS))
        if rng.random() < 0.07:
            attributes = rng.choice(EDGE_CASE_ATTRIBUTES)
            row = (*row[:4], attributes and attributes.replace("%s", kind))
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _generate_fetch_log(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    invalid_responses = [
        (None, None),
        (429, "{}"),
        (500, page([])),
        (200, None),
        (200, " {\n} "),
        (200, page([{}])[:-1]),
        (200, page([{}]) + "]"),
        (200, page([{}, 1], 1)),
        (200, page([None], 0)),
        (200, page([{}], "1")),
        (200, page([{}], 0.5)),
        (200, page({}, 0)),
        (200, json.dumps({"results": []})),
    ]
    kind_by_endpoint = {
        "data": "measurement",
        "stations": "station",
        "datatypes": "datatype",
    }
    requests, responses = [], []
    for request_id in range(-5, 120):
        endpoint = rng.choice(["data"] * 7 + ["stations", "datatypes", "Data"])
        minutes = rng.choice([11, 33, 35, 39, 40]) * MINUTES_PER_DAY + rng.choice(
            [0, 5, 315]
        )
        dates = rng.choice(
            [
                (march_date(30), march_date(37)),
                (march_date(37), march_date(30)),
                (None, None),
            ]
        )
        if request_id % 20:
            request_fields = (
                endpoint,
                None,
                rng.choice(STATION_IDS),
                *dates,
                at(minutes),
            )
            requests.append((request_id, rng.randint(1, 3), *request_fields))
        for attempt in rng.sample(range(1, 5), rng.randint(0, 3)):
            for offset in rng.sample([1, 1001, 2001], rng.choice([1, 1, 2, 3])):
                kind = kind_by_endpoint.get(endpoint, "measurement")
                records = [
                    _generate_record(rng, kind, [1, 35, 36, 42])
                    for _ in range(rng.randint(0, 5))
                ]
                status = 200
                body = page(records, rng.choice([-1, 0, 2, 3, 1001, 2002]))
                if rng.random() < 0.25:
                    status, body = rng.choice(invalid_responses)
                row = make_response_row(
                    request_id, body, attempt, offset, status, minutes + attempt * 2.5
                )
                responses += [row] * rng.choice([1, 1, 2])
    rng.shuffle(responses)
    return requests, responses


def _generate_fact_rows(rng: random.Random) -> list[tuple]:
    days = [date(2024, 1, 20) + timedelta(offset) for offset in range(33)] + [
        march_date(1),
        None,
    ]
    values = [
        1.5,
        1.5,
        2.0,
        -3.25,
        0.0,
        -0.0,
        7.75,
        40.5,
        None,
        NAN,
        INFINITY,
        -INFINITY,
    ]
    rows = []
    for _ in range(900):
        key = rng.choice(STATION_IDS), rng.choice(TYPE_IDS), rng.choice(days)
        # The first load timestamp falls in a daylight saving time gap.
        loaded_at = rng.choice([datetime(2024, 3, 10, 2, 30), datetime(2024, 2, 18, 7)])
        rows += [(*key, rng.choice(values), loaded_at)] * rng.choice([1, 1, 1, 2])
    return [*rows, ("A", "PRCP", date(1500, 1, 1), 1.0, datetime(2024, 2, 18))]


def _generate_station_rows(rng: random.Random) -> list[tuple]:
    rows = [
        ("HOT", "Alder", 100.0, 40.5, -170.25),
        ("A", "Date line west", -0.5, 10.0, 179.9995),
        ("a", "Date line east", 250.0, 10.0, -179.9995),
        ("A ", "Same spot", 249.99, 10.0, -179.9995),
        ("", "Pole", 3000.0, 90.0, 0.0),
        ("AT", "Near the pole", None, 89.9995, 120.0),
        ("é", "Twice", 500.0, 40.5, -170.251),
        ("é", "Twice, moved", 510.0, 10.001, 179.9995),
        ("😀", None, NAN, NAN, 0.0),
        ("～", "Off the globe", -999.9, 91.0, 0.0),
        ("COPY", "Copy", INFINITY, -0.5, 0.0),
        ("COPY", "Copy", INFINITY, -0.5, 0.0),
        (None, "No id", 1.0, 40.5, -170.25),
        (None, "No id", 1.0, None, None),
    ]
    return [(*row, datetime(2024, 2, rng.randint(1, 18))) for row in rows]
