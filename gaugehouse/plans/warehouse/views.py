"""Publish the warehouse as documented catalog views for SQL users and reporting tools."""

from collections.abc import Mapping, Sequence

from pyspark.sql.types import StructType

from gaugehouse.functions.dates import month_start
from gaugehouse.functions.literals import text_literal
from gaugehouse.plans.gaps.backfill import GAP_VIEW, define_gap_view
from gaugehouse.plans.gaps.window import CURRENT_WINDOW
from gaugehouse.plans.landing.views import build_message_view_query
from gaugehouse.plans.warehouse.loads import Warehouse
from gaugehouse.plans.warehouse.models import PARTITION_BY_MONTH
from gaugehouse.sources import schemas
from gaugehouse.sources.catalog import define_view, build_parquet_query
from gaugehouse.sources.messages import KINDS
from gaugehouse.sources.table import Table


def publish_views(
    warehouse: Warehouse, landing_paths: Sequence[str], database: str
) -> None:
    """Point the views in `database` at the tables' current versions. Call this after each run.

    `landing_paths` lists the locations of the landing data. Publishes one view per table, the three
    message views, a fact view with the `month` partition column, and the gap view.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({text_literal(database)})")

    def publish(
        name: str, query: str, description: str, columns: Mapping | None = None
    ) -> None:
        define_view(
            spark,
            f"{database}.{name}",
            query,
            description,
            columns=columns,
            replace=True,
        )

    landing_query = build_parquet_query(
        landing_paths, StructType.fromDDL(schemas.LANDING)
    )
    publish("landing", landing_query, "Messages as they were delivered")
    for kind in KINDS:
        query = build_message_view_query(f"{database}.landing", kind)
        publish(
            f"{kind.name}_messages",
            query,
            f"The {kind.name} messages, unpacked as text",
        )

    for table in warehouse.models:
        query = build_parquet_query(table.locations(), table.schema)
        publish(table.name, query, table.description, table.column_descriptions)
    publish(
        "measurement_by_month",
        _build_facts_by_month_query(warehouse.facts),
        "Measurements with their month",
    )
    month_range = (
        f"BETWEEN {month_start(CURRENT_WINDOW.first)} AND {CURRENT_WINDOW.last}"
    )
    recent_facts = (
        f"(SELECT * FROM {database}.measurement_by_month WHERE month {month_range})"
    )
    station_view = f"{database}.{warehouse.stations.name}"
    define_gap_view(spark, station_view, recent_facts, name=f"{database}.{GAP_VIEW}")


def _build_facts_by_month_query(facts: Table) -> str:
    """Build a query for the facts with a `month` column that supports partition pruning."""
    version = facts.version()
    if version.adopted or not version.writes:
        base_query = build_parquet_query(facts.locations(), facts.schema)
        return f"SELECT *, {PARTITION_BY_MONTH['month']} AS month FROM ({base_query})"
    return " UNION ALL ".join(
        f"""SELECT *, try_cast('{partition.removeprefix("month=")}' AS DATE) AS month
        FROM ({build_parquet_query(facts.locations([partition]), facts.schema)})"""
        for partition in version.writes
    )
