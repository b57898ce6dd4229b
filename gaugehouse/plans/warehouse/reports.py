"""Read-only reports on the current warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugehouse.functions.literals import text_list, text_literal
from gaugehouse.functions.numbers import is_finite
from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.key_tests import failed_tests
from gaugehouse.plans.quality.checks import run_warehouse_key_tests
from gaugehouse.plans.warehouse.descriptions import KEY_COLUMNS
from gaugehouse.plans.warehouse.loads import Warehouse
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.table import Table


@dataclass(frozen=True)
class WarehouseReport:
    """Key test results and mean temperature by elevation, which is reported even if tests fail."""

    tests: DataFrame
    chart: DataFrame
    failed_tests: list[str]

    @property
    def passed(self) -> bool:
        """Whether all key tests passed."""
        return not self.failed_tests

    def rows(self) -> DataFrame:
        """Union the test results and chart data, labeled by the `report` column."""
        tests = self.tests.withColumnRenamed("test", "report")
        chart = self.chart.selectExpr(
            "*", "'chart' AS report", "'temperature' AS model"
        )
        return union_by_name([tests, chart]).select(
            "report",
            "model",
            "station_elevation_meters",
            "row_count",
            "failures",
            "avg_celsius",
        )


def build_warehouse_report(warehouse: Warehouse) -> WarehouseReport:
    """Test the keys of the four tables and average the finite temperatures by elevation."""
    types, stations, facts, temperature = (table.read() for table in warehouse.models)
    tests = materialize(run_warehouse_key_tests(types, stations, facts, temperature))
    chart = aggregate(
        temperature.where(is_finite("measurement_celcius")),
        ["station_elevation_meters"],
        row_count="count(*)",
        avg_celsius="avg(measurement_celcius)",
    )
    return WarehouseReport(tests, chart, failed_tests(tests))


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return the stored descriptions and profiling statistics for each column of the four tables."""
    return union_by_name(map(_profile_columns, warehouse.models))


def _profile_columns(table: Table) -> DataFrame:
    """Profile all columns in a single scan, with each task deduplicating its own values."""
    version = table.version()
    column_structs = ", ".join(
        f"""struct(
            '{column.name}' AS column_name,
            '{column.dataType.simpleString()}' AS data_type,
            '{column.name}' IN {text_list(KEY_COLUMNS)} AS in_key,
            {text_literal(version.description)} AS model_description,
            {text_literal(version.column_descriptions.get(column.name, ""))} AS column_description,
            count(*) AS row_count,
            count(*) - count({column.name}) AS null_count,
            count(DISTINCT {column.name}) AS distinct_count)"""
        for column in table.schema
    )
    profile = aggregate(table.read(), [], described=f"array({column_structs})")
    return profile.selectExpr(f"'{table.name}' AS model", "inline(described)")
