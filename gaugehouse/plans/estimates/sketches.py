"""Sketches and samples with fixed memory per group, regardless of station or reading count."""

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import utc_date
from gaugehouse.operators.columns import aggregate
from gaugehouse.plans.climate.readings import (
    assign_elevation_bands,
    aggregate_daily_values,
    temperature_readings,
)
from gaugehouse.sources.messages import (
    MEASUREMENT,
    READING_KEY,
    RecordKind,
    get_keyed_messages,
)

# 2^14 registers give a standard error of 0.8%, so a 5% error is a six-sigma event.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# With this many counters, the error in a station's count is below 0.2% of the day's rows.
MAX_TRACKED_STATIONS = 2000
HEAVY_HITTER_SHARE = 0.015

ELEVATION_BAND_M = 500
SAMPLE_SIZE = 100

_STRATUM_KEY = ["elevation_band", "measurement_type_id"]
_ANY_STATION_MESSAGE = RecordKind(MEASUREMENT.name, MEASUREMENT.key_members[:1], ())


def estimate_reporting_stations(landing: DataFrame) -> DataFrame:
    """Estimate the distinct station count per measurement type, both daily and overall.

    Overall rows have a null date and are computed by merging the daily sketches, which avoids a
    second scan.
    """
    daily_sketches = aggregate(
        get_keyed_messages(landing, MEASUREMENT),
        ["measurement_type_id", "measurement_date"],
        deliveries="count(*)",
        # Hash the ID because the sketch ignores empty strings.
        stations=f"hll_sketch_agg(xxhash64(station_id), {HLL_PRECISION})",
    )
    return aggregate(
        daily_sketches.selectExpr(
            "*", "explode(array(measurement_date, NULL)) AS period"
        ),
        ["measurement_type_id", "period AS measurement_date"],
        deliveries="sum(deliveries)",
        stations_estimate="hll_sketch_estimate(hll_union_agg(stations))",
    )


def estimate_temperature_quantiles(
    facts: DataFrame, stations: DataFrame, band_width_m: int = ELEVATION_BAND_M
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per elevation band and temperature type."""
    readings = temperature_readings(facts).join(
        assign_elevation_bands(stations, band_width_m), "station_id"
    )
    return aggregate(
        readings,
        _STRATUM_KEY,
        readings="count(*)",
        q=f"percentile_approx(measurement, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})",
    ).selectExpr(*_STRATUM_KEY, "readings", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")


def find_heavy_hitter_stations(
    landing: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find stations with an estimated `min_share` or more of a day's measurement deliveries.

    Days are UTC publish dates. Every delivery with a station ID adds load, so invalid messages and
    redeliveries are included.
    """
    daily_top_k = aggregate(
        get_keyed_messages(landing, _ANY_STATION_MESSAGE),
        [f"{utc_date('publish_time')} AS publish_date"],
        day_deliveries="count(*)",
        frequent=f"approx_top_k(station_id, {MAX_TRACKED_STATIONS}, {MAX_TRACKED_STATIONS})",
    )
    heavy_hitters_sql = (
        f"filter(frequent, station -> station.count >= {min_share} * day_deliveries)"
    )
    return daily_top_k.selectExpr(
        "publish_date",
        f"inline({heavy_hitters_sql}) AS (station_id, deliveries_estimate)",
        "day_deliveries",
    )


def draw_stratified_sample(
    facts: DataFrame,
    stations: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    band_width_m: int = ELEVATION_BAND_M,
) -> DataFrame:
    """Sample up to `size` daily values per elevation band and type, with sampling weights.

    Rows are ranked by a seeded hash of their key, so the sample is independent of row order.
    Spark applies the rank limit in each task, so a large stratum is never shuffled in full to one.
    """
    daily_values = aggregate_daily_values(temperature_readings(facts)).join(
        assign_elevation_bands(stations, band_width_m), "station_id"
    )
    key_sql = ", ".join(READING_KEY)
    sample_window = f"PARTITION BY {', '.join(_STRATUM_KEY)} ORDER BY xxhash64({seed}L, {key_sql}), {key_sql}"
    ranked = daily_values.selectExpr(
        "*", f"row_number() OVER ({sample_window}) AS draw"
    )
    return (
        ranked.where(f"draw <= {size}")
        .join(
            aggregate(daily_values, _STRATUM_KEY, population="count(measurement)"),
            _STRATUM_KEY,
        )
        .selectExpr(
            *READING_KEY,
            "elevation",
            "elevation_band",
            "measurement AS celsius",
            f"population / least(population, {size}) AS weight",
        )
    )
