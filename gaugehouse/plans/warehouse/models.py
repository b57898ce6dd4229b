"""DataFrame transformations that define the warehouse tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.dates import month_start
from gaugehouse.functions.literals import (
    date_literal,
    instant_literal,
    text_list,
    timestamp_ntz_literal,
)
from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import (
    DATATYPE,
    MEASUREMENT,
    MESSAGE_ORDER,
    STATION,
    RecordKind,
    is_kind,
    judged_messages,
    get_combined_key_columns,
    get_combined_value_columns,
)
from gaugehouse.sources.scratch import materialize

# The two temperature types and their names, which are missing from the service's type list.
TEMPERATURE_TYPES = {"TMAX": "Maximum Temperature", "TMIN": "Minimum Temperature"}
IS_TEMPERATURE = f"measurement_type_id IN {text_list(TEMPERATURE_TYPES)}"

# Corrections arrive weeks late, so a load touches nearly every recent day anyway. Partitioning by
# month keeps the partition count low, and sorting within files allows data skipping by date.
PARTITION_BY_MONTH = {"month": month_start("measurement_date")}
FACT_SORT_ORDER = ("measurement_date", "station_id")


def with_loaded_at(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add a constant `loaded_at` column."""
    return df.selectExpr("*", f"{timestamp_ntz_literal(loaded_at)} AS loaded_at")


def build_date_filter(readings: DataFrame) -> Column:
    """Build a pushdown filter that matches at least the dates in `readings`.

    The number of dates collected is bounded by the calendar. All pre-Gregorian dates match too,
    because Spark would push some of them down to Parquet as different dates.
    """
    pre_gregorian = "measurement_date < DATE '1583-01-01'"
    dates = (
        readings.where(f"NOT {pre_gregorian}")
        .select("measurement_date")
        .distinct()
        .collect()
    )
    date_list = ", ".join(date_literal(day) for (day,) in dates)
    return F.expr(
        f"{pre_gregorian} OR measurement_date IN ({date_list})"
        if date_list
        else pre_gregorian
    )


def add_temperature_types(types: DataFrame) -> DataFrame:
    """Add the two temperature types and return the distinct (id, name) pairs.

    If the source lists a temperature type under a different name, both rows are kept. The key tests
    report the duplicate, which must be resolved manually.
    """
    values_sql = ", ".join(map(text_list, TEMPERATURE_TYPES.items()))
    temperature_types = types.sparkSession.sql(f"VALUES {values_sql}")
    return types.selectExpr("id", "name").union(temperature_types).distinct()


def build_temperature_rows(
    facts: DataFrame,
    stations: DataFrame,
    types: DataFrame,
    *,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Enrich each temperature fact with its station and type attributes.

    Facts with unknown stations are dropped, and duplicate ids cause join fan-out. `carry` lists
    additional fact or station columns to pass through.
    """
    celsius_facts = facts.withColumnRenamed("measurement", "measurement_celcius")
    return join_dimensions(celsius_facts, stations, types, carry=carry).selectExpr(
        *schemas.column_names(schemas.TEMPERATURE), *carry
    )


def join_dimensions(
    df: DataFrame, stations: DataFrame, types: DataFrame, *, carry: Sequence[str] = ()
) -> DataFrame:
    """Join the temperature rows in `df` to the station and type dimensions.

    Stations grow with the data, so they get no broadcast hint: Spark decides by measured size. The
    two temperature types are broadcast, since a shuffle by type would send all rows to two tasks.
    """
    station_dim = stations.selectExpr(
        "id AS station_id",
        "name AS station_name",
        "elevation AS station_elevation_meters",
        "latitude AS station_latitude",
        "longitude AS station_longitude",
        *(name for name in carry if name in stations.columns),
    )
    type_dim = types.selectExpr(
        "id AS measurement_type_id", "name AS measurement_type_name"
    )
    with_stations = df.where(IS_TEMPERATURE).join(station_dim, "station_id")
    return with_stations.join(
        F.broadcast(type_dim.where(IS_TEMPERATURE)), "measurement_type_id"
    )


def get_latest_temperature_messages(
    landing: DataFrame, *kinds: RecordKind
) -> DataFrame:
    """Return the latest keyed message per kind and key, excluding non-temperature measurements."""
    key = get_combined_key_columns(kinds)
    values = get_combined_value_columns(kinds)
    messages = judged_messages(landing, *kinds).where(
        f"keyed AND ({IS_TEMPERATURE}) IS NOT FALSE"
    )
    return get_latest_per_key(
        messages.selectExpr(*key, *values, *MESSAGE_ORDER), key, MESSAGE_ORDER
    )


def get_temperature_batches(landing: DataFrame, *kinds: RecordKind) -> list[DataFrame]:
    """Split `get_latest_temperature_messages` into one DataFrame per kind, scanning landing once."""
    latest = materialize(
        get_latest_temperature_messages(landing, *kinds), ["record_type"]
    )
    return [latest.where(is_kind(kind)).selectExpr(*kind.columns) for kind in kinds]


def get_temperature_as_of(landing: DataFrame, instant: datetime) -> DataFrame:
    """Build the temperature rows from the messages published at or before `instant`."""
    messages = landing.where(f"publish_time <= {instant_literal(instant)}")
    facts, stations, types = get_temperature_batches(
        messages, MEASUREMENT, STATION, DATATYPE
    )
    return build_temperature_rows(facts, stations, add_temperature_types(types))
