"""Impute missing temperatures that cannot be backfilled.

Each prediction is the sum of the station's baseline level, the network-wide anomaly for that day,
the region's deviation from that anomaly, and a fraction of the station's residuals on adjacent
days.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from statistics import median_low

from pyspark.sql import DataFrame

from gaugehouse.functions.geo import is_valid_position
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.plans.climate.readings import (
    SERIES_KEY,
    aggregate_daily_values,
    temperature_readings,
    unambiguous_stations,
)
from gaugehouse.sources.messages import READING_KEY
from gaugehouse.sources.scratch import materialize

# Split days into five folds, offset per station by the last character of its ID.
_FOLD = "(day(measurement_date) + ascii(right(station_id, 1))) % 5"
HOLDOUT_DAYS = f"{_FOLD} = 0"
VALIDATION_DAYS = f"{_FOLD} = 2"

REGION_DEGREES = 2
SMOOTHING_PARAM_GRID = {
    "max_anomaly": (4, 8, 16),
    "max_residual": (4, 8, 16),
    "network_prior": (0.5, 2, 8),
    "region_prior": (0.5, 2, 8),
    "adjacent_prior": (0.5, 2, 8),
}

_DAY_KEY = ["measurement_type_id", "measurement_date"]


@dataclass(frozen=True)
class SmoothingParams:
    """Clipping and shrinkage hyperparameters, with defaults chosen by `tune_smoothing`.

    Deviations are clipped to `max_*` degrees so that sensor spikes are not mistaken for weather.
    Each mean is shrunk by `*_prior` zero-valued pseudo-observations, which only matters for small
    samples.
    """

    max_anomaly: float = 4
    max_residual: float = 8
    network_prior: float = 2
    region_prior: float = 8
    adjacent_prior: float = 0.5


def fill_temperature_gaps(
    facts: DataFrame,
    stations: DataFrame,
    held_out: str = "false",
    smoothing: SmoothingParams = SmoothingParams(),
) -> DataFrame:
    """Return a `predicted` value for each missing date within a temperature series' date range.

    Daily values matching the SQL predicate `held_out` are hidden from the model and returned as
    `actual` alongside their predictions.
    """
    return _predict_temperatures(
        materialize(_build_date_spine(facts, stations, held_out)), smoothing
    )


def tune_smoothing(
    facts: DataFrame,
    stations: DataFrame,
    held_out: str = "false",
    param_grid: Mapping[str, Sequence[float]] = SMOOTHING_PARAM_GRID,
) -> SmoothingParams:
    """Tune one parameter at a time to minimize the mean absolute error on `VALIDATION_DAYS`.

    The search starts from the median values in `param_grid` and excludes the `held_out` rows.
    """
    date_spine = materialize(
        _build_date_spine(facts.where(f"NOT ({held_out})"), stations, VALIDATION_DAYS)
    )

    @cache
    def compute_mae(smoothing: SmoothingParams) -> float:
        mae_df = _predict_temperatures(date_spine, smoothing).selectExpr(
            "coalesce(avg(abs(actual - predicted)), 0)"
        )
        return mae_df.first()[0]

    best = SmoothingParams(
        **{name: median_low(values) for name, values in param_grid.items()}
    )
    for name, values in param_grid.items():
        best = min(
            [replace(best, **{name: value}) for value in values], key=compute_mae
        )
    return best


def _predict_temperatures(
    date_spine: DataFrame, smoothing: SmoothingParams
) -> DataFrame:
    residual_sql = _clip_sql("known - level - weather", smoothing.max_residual)
    series_window = f"PARTITION BY {', '.join(SERIES_KEY)}"
    adjacent_window = f"({series_window} ORDER BY measurement_date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    adjacent_residual_sql = f"""coalesce(sum(residual - bias) OVER {adjacent_window}, 0)
        / (count(residual) OVER {adjacent_window} + {smoothing.adjacent_prior})"""
    return (
        date_spine.join(
            prepare_for_skew_join(_compute_regional_anomalies(date_spine, smoothing)),
            [*_DAY_KEY, "region"],
        )
        .selectExpr("*", f"{residual_sql} AS residual")
        .selectExpr("*", f"avg(residual) OVER ({series_window}) AS bias")
        .selectExpr(
            "*", f"level + weather + bias + {adjacent_residual_sql} AS predicted"
        )
        .where("known IS NULL")
        .selectExpr(*READING_KEY, "actual", "predicted")
    )


def _build_date_spine(
    facts: DataFrame, stations: DataFrame, held_out: str
) -> DataFrame:
    """Expand each series with a `known` value to one row per date in its range, with its `level`."""
    series_window = f"PARTITION BY {', '.join(SERIES_KEY)}"
    span_end_sql = f"date_sub(lead(measurement_date) OVER ({series_window} ORDER BY measurement_date), 1)"
    grid_cell_sql = (
        f"floor(latitude / {REGION_DEGREES}), floor(longitude / {REGION_DEGREES})"
    )
    regions = (
        unambiguous_stations(stations)
        .where(is_valid_position("latitude", "longitude"))
        .selectExpr("station_id", f"concat_ws(',', {grid_cell_sql}) AS region")
    )
    return (
        aggregate_daily_values(temperature_readings(facts))
        .selectExpr("*", f"{held_out} AS hidden")
        .selectExpr(
            "*",
            f"avg(IF(hidden, NULL, measurement)) OVER ({series_window}) AS level",
            f"coalesce({span_end_sql}, measurement_date) AS until",
        )
        .where("level IS NOT NULL")
        .join(regions, "station_id", "left")
        .selectExpr("*", "explode(sequence(measurement_date, until)) AS day")
        .selectExpr(
            *SERIES_KEY,
            "day AS measurement_date",
            "coalesce(region, 'unplaced') AS region",
            "level",
            "IF(day = measurement_date AND NOT hidden, measurement, NULL) AS known",
            "IF(day = measurement_date AND hidden, measurement, NULL) AS actual",
        )
    )


def _compute_regional_anomalies(
    date_spine: DataFrame, smoothing: SmoothingParams
) -> DataFrame:
    """Compute the smoothed anomaly from station baselines per measurement type, date and region."""
    anomaly_sql = _clip_sql("known - level", smoothing.max_anomaly)
    regional_totals = aggregate(
        date_spine,
        [*_DAY_KEY, "region"],
        total=f"coalesce(sum({anomaly_sql}), 0)",
        n="count(known)",
    )
    network_anomaly_sql = f"sum(total) / (sum(n) + {smoothing.network_prior})"
    regional_offset_sql = f"(total - n * network) / (n + {smoothing.region_prior})"
    return regional_totals.join(
        aggregate(regional_totals, _DAY_KEY, network=network_anomaly_sql), _DAY_KEY
    ).selectExpr(*_DAY_KEY, "region", f"network + {regional_offset_sql} AS weather")


def _clip_sql(value: str, limit: float) -> str:
    return f"IF(abs({value}) > {limit}, signum({value}) * {limit}, {value})"
