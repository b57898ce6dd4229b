"""Test helpers for building input rows and comparing results."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.sources import schemas

FACTS_SCHEMA = f"{schemas.READING}, {schemas.LOAD_TIMESTAMP}"
STATIONS_SCHEMA = f"{schemas.STATION}, {schemas.LOAD_TIMESTAMP}"
MEASUREMENT_TYPES_SCHEMA = f"{schemas.MEASUREMENT_TYPE}, {schemas.LOAD_TIMESTAMP}"
INPUT_SCHEMAS = {
    "landing": schemas.LANDING,
    "api_requests": schemas.API_REQUESTS,
    "api_responses": schemas.API_RESPONSES,
    "fetch_runs": schemas.FETCH_RUNS,
    "stored_measurements": FACTS_SCHEMA,
    "stored_stations": STATIONS_SCHEMA,
    "stored_types": MEASUREMENT_TYPES_SCHEMA,
}

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
LOADED_AT = datetime(2024, 2, 18, 7)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing partway through."""


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def march_date(day: int) -> date:
    return date(2024, 3, 1) + timedelta(days=day - 1)


def message(message_id, minutes, kind, payload) -> tuple:
    """Build a landing row, serializing the payload as JSON unless it is bytes or None."""
    data = (
        payload if isinstance(payload, bytes | None) else json.dumps(payload).encode()
    )
    return "sub", str(message_id), at(minutes), data, f'{{"record_type":"{kind}"}}'


def make_reading_message(
    message_id, minutes, station="A", datatype="TMAX", day=1, value=1.0
) -> tuple:
    reading_date = f"{march_date(day)}T00:00:00" if isinstance(day, int) else day
    payload = {
        "station": station,
        "datatype": datatype,
        "date": reading_date,
        "value": value,
    }
    return message(message_id, minutes, "measurement", payload)


def station(
    message_id, minutes, station_id="A", name="Alder", elevation=100.0
) -> tuple:
    position = {"elevation": elevation, "latitude": 40.0, "longitude": -170.0}
    return message(
        message_id, minutes, "station", {"id": station_id, "name": name, **position}
    )


def datatype(message_id, minutes, type_id, name) -> tuple:
    return message(message_id, minutes, "datatype", {"id": type_id, "name": name})


def make_request_row(
    request_id, endpoint="data", station_id="A", minutes=0, run_id=1
) -> tuple:
    return (
        request_id,
        run_id,
        endpoint,
        None,
        station_id,
        march_date(1),
        march_date(8),
        at(minutes),
    )


def make_response_row(
    request_id, body, attempt=1, offset=1, status=200, minutes=1
) -> tuple:
    return request_id, attempt, offset, at(minutes), status, body


def page(records: list, total=None) -> str:
    count = len(records) if total is None else total
    return json.dumps({"metadata": {"resultset": {"count": count}}, "results": records})


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def landing(spark: SparkSession, *rows) -> DataFrame:
    return frame(spark, rows, schemas.LANDING)


def write_inputs(data_dir: Path, **rows) -> str:
    """Write every input table to the directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of input tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | list, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples, optionally selecting columns. Timezone-aware timestamps are in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        selected = rows.select(columns) if columns else rows
        rows = zip(*(column.to_pylist() for column in selected.columns), strict=True)
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(map(_values_match, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert list(map(_get_column_signature, actual_table.schema)) == list(
        map(_get_column_signature, expected.schema)
    )
    assert_same_rows(actual_table, expected)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _get_column_signature(column: pa.Field) -> tuple:
    if pa.types.is_timestamp(column.type):
        return column.name, "instant" if column.type.tz else "wall clock"
    if pa.types.is_list(column.type):
        return column.name, [column.type.value_type]
    return column.name, column.type


def _sort_key(row: tuple) -> tuple:
    def key(value):
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (0,) if value is None else (1, value)

    return tuple(map(key, row))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
