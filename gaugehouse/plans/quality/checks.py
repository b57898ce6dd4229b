"""Warehouse key test definitions, and reports on the rows and keys that fail them."""

from pyspark.sql import DataFrame

from gaugehouse.operators.columns import aggregate, all_not_null, union_by_name
from gaugehouse.operators.key_tests import KeyTest, run_key_tests
from gaugehouse.operators.sizing import partition_for_grouping
from gaugehouse.sources.messages import DATATYPE, MEASUREMENT, READING_KEY, STATION

# The tests compare a fact's composite key as one string, which can cause false positives.
# `find_key_collisions` identifies them.
CONCATENATED_KEY = (
    "concat(station_id, measurement_type_id, CAST(measurement_date AS STRING))"
)

KEY_TESTS = (
    KeyTest("measurement_type_dim", "unique", "id"),
    KeyTest("measurement_type_dim", "not_null", "id"),
    KeyTest("station_dim", "unique", "id"),
    KeyTest("station_dim", "not_null", "id"),
    KeyTest("measurement", "unique", CONCATENATED_KEY),
    KeyTest("measurement", "not_null", CONCATENATED_KEY),
    KeyTest("temperature", "unique", CONCATENATED_KEY),
    KeyTest("temperature", "not_null", CONCATENATED_KEY),
)

DUPLICATE_KEYS_SCHEMA = (
    "model string, station_id string, measurement_type_id string, measurement_date date, "
    "n_records bigint, n_variants bigint"
)
NULL_KEYS_SCHEMA = (
    "model string, null_columns string, station_id string, measurement_type_id string, "
    "measurement_date date, measurement double, name string, loaded_at timestamp_ntz"
)


def run_warehouse_key_tests(
    types: DataFrame, stations: DataFrame, facts: DataFrame, temperature: DataFrame
) -> DataFrame:
    """Run `KEY_TESTS` and return the result of each test."""
    models = {
        "measurement_type_dim": types,
        "station_dim": stations,
        "measurement": facts,
        "temperature": temperature,
    }
    return run_key_tests(models, KEY_TESTS)


def report_duplicate_keys(
    types: DataFrame, stations: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report duplicate keys. `n_variants` is 1 if the rows differ only in load time."""

    def find_duplicates(
        model: str, df: DataFrame, key_columns: list[str], value_columns: list[str]
    ) -> DataFrame:
        partitioned = partition_for_grouping(
            df,
            key_columns,
            lambda rows: rows.where(all_not_null(key_columns)).select(
                key_columns + value_columns
            ),
        )
        variants = aggregate(
            partitioned, key_columns + value_columns, copies="count(*)"
        )
        key_counts = aggregate(
            variants, key_columns, n_records="sum(copies)", n_variants="count(*)"
        )
        return key_counts.where("n_records > 1").selectExpr(f"'{model}' AS model", "*")

    stations = stations.withColumnRenamed("id", "station_id")
    types = types.withColumnRenamed("id", "measurement_type_id")
    return union_by_name(
        [
            find_duplicates("measurement", facts, MEASUREMENT.key, MEASUREMENT.values),
            find_duplicates("station_dim", stations, ["station_id"], STATION.values),
            find_duplicates(
                "measurement_type_dim", types, ["measurement_type_id"], DATATYPE.values
            ),
        ]
    )


def report_null_keys(
    types: DataFrame, stations: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report rows with a null key column. `null_columns` lists the affected columns."""

    def find_null_keys(
        model: str, df: DataFrame, key_columns: list[str], output_columns: list[str]
    ) -> DataFrame:
        null_column_names = ", ".join(
            f"IF({name} IS NULL, '{name}', NULL)" for name in key_columns
        )
        return df.where(f"NOT {all_not_null(key_columns)}").selectExpr(
            f"'{model}' AS model",
            f"concat_ws(',', {null_column_names}) AS null_columns",
            *output_columns,
            "loaded_at",
        )

    return union_by_name(
        [
            find_null_keys("measurement", facts, MEASUREMENT.key, MEASUREMENT.columns),
            find_null_keys("station_dim", stations, STATION.key, ["name"]),
            find_null_keys("measurement_type_dim", types, DATATYPE.key, ["name"]),
        ]
    )


def find_key_collisions(facts: DataFrame) -> DataFrame:
    """Find distinct fact keys that produce the same `CONCATENATED_KEY`.

    Window partitions stay small: a string's length bounds the ways it can be split into two ids.
    """
    key_counts = aggregate(
        facts.where(all_not_null(READING_KEY)), READING_KEY, n_records="count(*)"
    )
    return (
        key_counts.selectExpr(
            *READING_KEY, f"{CONCATENATED_KEY} AS joined_key", "n_records"
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY joined_key) AS keys_sharing")
        .where("keys_sharing > 1")
    )


def find_orphaned_facts(
    facts: DataFrame, stations: DataFrame, types: DataFrame
) -> DataFrame:
    """Find (station, type) pairs in the facts that lack a match in one or both dimensions."""
    pairs = aggregate(
        facts,
        ["station_id", "measurement_type_id"],
        facts="count(*)",
        first_date="min(measurement_date)",
        last_date="max(measurement_date)",
    )
    known_stations = stations.selectExpr(
        "id AS station_id", "true AS has_station"
    ).distinct()
    known_types = types.selectExpr(
        "id AS measurement_type_id", "true AS has_type"
    ).distinct()
    return (
        pairs.join(known_stations, "station_id", "left")
        .join(known_types, "measurement_type_id", "left")
        .selectExpr(
            "station_id",
            "measurement_type_id",
            "has_station IS NULL AS unknown_station",
            "has_type IS NULL AS unknown_type",
            "facts",
            "first_date",
            "last_date",
        )
        .where("unknown_station OR unknown_type")
    )


def find_station_id_variants(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Find unknown station ids in the facts that match a known id after trimming and uppercasing.

    `listed_id` is the smallest matching known id. A repair is safe where `candidates` is 1.
    """
    known_ids = stations.selectExpr("id AS station_id").distinct()
    normalized_id = "upper(trim(station_id)) AS folded"
    id_lookup = aggregate(
        known_ids, [normalized_id], listed_id="min(station_id)", candidates="count(*)"
    )
    return (
        aggregate(facts, ["station_id"], facts="count(*)")
        .join(known_ids, "station_id", "left_anti")
        .selectExpr("*", normalized_id)
        .join(id_lookup, "folded")
        .selectExpr("station_id", "listed_id", "candidates", "facts")
    )
