"""Geographic aggregations of temperatures and stations."""

from pyspark.sql import DataFrame

from gaugehouse.functions.geo import is_valid_position
from gaugehouse.functions.numbers import is_finite
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.components import component_roots
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.operators.spatial import build_proximity_links
from gaugehouse.plans.climate.readings import SERIES_KEY
from gaugehouse.plans.gaps.backfill import station_ids
from gaugehouse.plans.warehouse.models import join_dimensions

SITE_LINK_DISTANCE_M = 150


def compute_mean_by_elevation(
    facts: DataFrame, stations: DataFrame, types: DataFrame
) -> DataFrame:
    """Average the temperature table's finite values by elevation, across both measurement types."""
    return aggregate(
        _aggregate_series_totals(facts, stations, types),
        ["station_elevation_meters"],
        avg_celsius="sum(total) / sum(readings)",
        readings="sum(readings)",
        stations="count(DISTINCT station_id)",
    )


def compute_mean_by_latitude(
    facts: DataFrame, stations: DataFrame, types: DataFrame
) -> DataFrame:
    """Compute mean temperature and elevation per one-degree latitude band and type."""
    band_expr = "IF(station_latitude BETWEEN -90 AND 90, CAST(floor(station_latitude) AS INT), NULL)"
    elevation_filter = f"FILTER (WHERE {is_finite('station_elevation_meters')})"
    return aggregate(
        _aggregate_series_totals(facts, stations, types).selectExpr(
            "*", f"{band_expr} AS latitude_band"
        ),
        ["latitude_band", "measurement_type_id"],
        readings="sum(readings)",
        stations="count(DISTINCT station_id)",
        avg_celsius="sum(total) / sum(readings)",
        avg_elevation=f"""sum(station_elevation_meters * readings) {elevation_filter}
            / sum(readings) {elevation_filter}""",
    )


def group_stations_by_site(
    stations: DataFrame, link_m: int = SITE_LINK_DISTANCE_M
) -> DataFrame:
    """Cluster station ids into sites: connected components with edges of at most `link_m` metres.

    A site is identified by its smallest station id. An id without a position forms its own site.
    """
    positions = stations.where(
        f"id IS NOT NULL AND {is_valid_position('latitude', 'longitude')}"
    )
    members = component_roots(build_proximity_links(positions, link_m))
    member_counts = aggregate(members, ["root AS site_id"], others="count(*)")
    return (
        station_ids(stations)
        .join(members.withColumnRenamed("node", "station_id"), "station_id", "left")
        .selectExpr("station_id", "coalesce(root, station_id) AS site_id")
        .join(prepare_for_skew_join(member_counts), "site_id", "left")
        .selectExpr("station_id", "site_id", "coalesce(others, 0) + 1 AS site_size")
    )


def _aggregate_series_totals(
    facts: DataFrame, stations: DataFrame, types: DataFrame
) -> DataFrame:
    """Pre-aggregate each temperature series before the dimension joins to avoid shuffling facts."""
    totals = aggregate(
        facts.where(is_finite("measurement")),
        SERIES_KEY,
        readings="count(*)",
        total="sum(measurement)",
    )
    return join_dimensions(totals, stations, types)
