"""Tests for the scalar functions. The corrupted JSON in these tests is synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.functions import dates, geo, literals, numbers
from gaugehouse.functions.strict_json import (
    parse_document,
    extract_fields,
    is_empty_object,
    plain_fields,
)
from tests.odd_tables import MALFORMED_PAYLOADS
from tests.plain_python import readable, scalar
from tests.support import frame


def evaluate_expression(spark, expression, values, column_type):
    df = frame(spark, list(enumerate(values)), f"position int, x {column_type}")
    results = (
        df.selectExpr("position", f"{expression} AS result")
        .toArrow()
        .sort_by("position")
    )
    return results["result"].to_pylist()


def assert_parsing_matches_python(spark, payloads):
    df = frame(spark, [(payload,) for payload in payloads], "data binary")
    parsed_df = df.selectExpr("data", f"{extract_fields('data', ['a'])} AS texts")
    result_df = parsed_df.selectExpr("data", "texts IS NOT NULL", "texts[0]")
    for payload, is_parseable, actual in result_df.collect():
        assert is_parseable == (readable(payload) is not None), payload
        expected = scalar(readable(payload), "a")
        if expected is None or isinstance(expected, str):
            assert actual == expected, payload
        elif isinstance(expected, bool):
            assert actual == json.dumps(expected), payload
        else:
            assert float(actual) == float(expected), payload


def test_malformed_json_parses_to_null(spark):
    edge_cases = [
        b'{"a":1}]',
        b'{"a":1},"0"]',
        b'{"a":1},{"a":2}',
        b'{"a":"',
        b"\xef\xbb\xbf{}",
    ]
    payloads = MALFORMED_PAYLOADS + edge_cases
    assert evaluate_expression(
        spark, f"{parse_document('x')} IS NULL", payloads, "binary"
    ) == [True] * len(payloads)


def test_extract_fields_returns_only_top_level_scalars(spark):
    values = [
        '"{x"',
        '"[1]"',
        "{}",
        "[1]",
        "null",
        "true",
        '" \\u00e9\\n"',
        "1.50",
        "-1e-7",
        '""',
    ]
    payloads = [f'{{"b": {{"a": 0}}, "a": {value}}}'.encode() for value in values]
    assert_parsing_matches_python(
        spark, [*payloads, b'{"A": 1}', b'\n{"\\u0061": 2}\t']
    )


def generate_corrupted_payloads(valid_payload: bytes, count: int) -> list[bytes]:
    rng, payloads = random.Random(3), []
    for _ in range(count):
        payload = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(payload))
            patch = bytes(rng.choices(b'{}[],:"\\ a0.-\n\xc3', k=rng.randint(0, 2)))
            payload[position : position + rng.randint(0, 2)] = patch
        payloads.append(bytes(payload))
    return payloads


def test_parsing_fuzzed_json_matches_python(spark):
    valid_payload = b'{"b": [1, {"a": null}], "a": -12.5, "c": "x\\ny \xc3\xa9"}'
    assert_parsing_matches_python(
        spark, generate_corrupted_payloads(valid_payload, 5000)
    )


def test_plain_payload_fast_path_matches_full_parser(spark):
    field_types = {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "string",
        "e": "number",
    }
    template = '{\n "a": ",$1,", "b": %s, "c": "", "d":"{ d ",\t"e": %s\n}'
    names = ["e", "absent", None, "a", "b", "c", "d"]
    fast_path_values = [
        "0",
        "0.0",
        "-12",
        "100.0",
        "0.001",
        "-0.05",
        "999999999999999.999999999999999",
    ]
    fast_path_values += ["-0", "-0.0", "1.50", "1e3", "1" * 40]
    fallback_values = ["01", "1.", ".5", "1.5.0", '"1"', "null", ""]
    payloads = [
        (template % (number, number)).encode()
        for number in fast_path_values + fallback_values
    ]
    expression = f"struct({plain_fields('x', names, field_types)} AS short, {extract_fields('x', names)} AS full)"

    payloads += [
        None,
        *generate_corrupted_payloads(payloads[3], 5000),
        *generate_corrupted_payloads(payloads[5], 5000),
    ]
    results = evaluate_expression(spark, expression, payloads, "binary")

    assert all(result["short"] for result in results[: len(fast_path_values)])
    for result in results:
        assert result["short"] in (None, result["full"])


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(), children, max_size=2),
    max_leaves=3,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(JSON_VALUES, min_size=20, max_size=20), st.booleans())
def test_parsing_arbitrary_json_matches_python(spark, values, ensure_ascii):
    payloads = [
        json.dumps({"a": value}, ensure_ascii=ensure_ascii, indent=2)
        for value in values
    ]
    assert_parsing_matches_python(spark, [payload.encode() for payload in payloads])


def test_is_empty_object(spark):
    cases = {
        "{}": True,
        " {\r\n}\t": True,
        "{} x": False,
        "[]": False,
        "": False,
        None: False,
    }
    assert evaluate_expression(spark, is_empty_object("x"), cases, "string") == list(
        cases.values()
    )


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, " +2.5 ": 2.5, "-.5": -0.5, "3.": 3.0, "1E-2": 0.01, "007": 7.0}
    invalid = [
        "",
        " ",
        ".",
        "1f",
        "1d",
        "NaN",
        "Infinity",
        "12,5",
        "true",
        "1e999",
        "0x1p3",
        "1\n",
    ]
    cases = valid | dict.fromkeys([*invalid, "\N{ARABIC-INDIC DIGIT ONE}", None])
    assert evaluate_expression(spark, numbers.to_number("x"), cases, "string") == list(
        cases.values()
    )


def test_to_day_requires_valid_iso_date_prefix(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-03-05T23:30:00-07:00": date(2024, 3, 5),
    }
    invalid = [
        "2023-02-29",
        "2024-3-5T00:00:00",
        "2024-03",
        "0000-01-01",
        " 2024-03-05",
        "",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, dates.to_day("x"), cases, "string") == list(
        cases.values()
    )


def test_floor_to_multiple_rounds_down_any_double(spark):
    cases = {
        0.0: 0.0,
        249.9: 0.0,
        250.0: 250.0,
        -1e-20: -250.0,
        -250.0: -250.0,
        1e300: 1e300,
    }
    assert evaluate_expression(
        spark, numbers.floor_to_multiple("x", 250), cases, "double"
    ) == list(cases.values())


def test_utc_conversions_ignore_session_time_zone(spark):
    naive_timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    utc_timestamps = [ts.replace(tzinfo=UTC) for ts in naive_timestamps]
    assert (
        evaluate_expression(
            spark, dates.utc_instant("x"), naive_timestamps, "timestamp_ntz"
        )
        == utc_timestamps
    )
    assert evaluate_expression(
        spark, dates.utc_date("x"), utc_timestamps, "timestamp"
    ) == [ts.date() for ts in naive_timestamps]


def test_sql_literals_round_trip(spark):
    text = "it's a \\ {test}"
    timestamp = datetime(2024, 3, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    df = spark.range(1).selectExpr(
        f"{literals.text_literal(text)} AS text",
        f"{literals.instant_literal(timestamp)} AS instant",
        f"{literals.timestamp_ntz_literal(timestamp)} AS clock",
        f"{literals.number_array_literal([0.1, -2e-300], 'double')} AS numbers",
    )
    expected = [text, timestamp, datetime(2024, 3, 1, 12), [0.1, -2e-300]]
    assert list(df.toArrow().to_pylist()[0].values()) == expected


def test_distance_across_antimeridian_and_pole(spark):
    point_type = "struct<latitude: double, longitude: double>"
    pairs = [[(0.0, 179.5), (0.0, -179.5)], [(89.5, 0.0), (89.5, 180.0)]]
    one_degree_m = round(math.radians(1) * geo.EARTH_RADIUS_M)
    actual = evaluate_expression(
        spark, geo.distance_m("x[0]", "x[1]"), pairs, f"array<{point_type}>"
    )
    assert actual == [one_degree_m, one_degree_m]


def test_extract_fields_preserves_number_formatting(spark):
    raw_numbers = ["1e999", "1e-999", "1.10", "100.0", "-0", "1234567890" * 4 + "123"]
    payloads = [
        f'{{"b": "\\" -1 \\\\", "c": [2.50], "a": {number}}}' for number in raw_numbers
    ]
    assert (
        evaluate_expression(
            spark, f"{extract_fields('x', ['a'])}[0]", payloads, "string"
        )
        == raw_numbers
    )
    assert set(
        evaluate_expression(
            spark, f"{extract_fields('x', ['b'])}[0]", payloads, "string"
        )
    ) == {'" -1 \\'}


def test_extract_fields_handles_long_escaped_strings(spark):
    payload = json.dumps({"remark": 'é"\n' * 100_000, "a": 1.5})
    assert evaluate_expression(
        spark, f"{extract_fields('x', ['a'])}[0]", [payload], "string"
    ) == ["1.5"]
