"""Linear regressions of temperature on elevation and latitude."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row

from gaugehouse.functions.numbers import is_finite
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.concurrency import run_concurrently
from gaugehouse.plans.climate.readings import (
    SERIES_KEY,
    filter_stations_with_elevation,
    temperature_readings,
)
from gaugehouse.sources.scratch import materialize

HUBER_THRESHOLD = 3.0

# Predictors are treated as collinear if 1 - R^2 between them is below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12
_STEP_TOLERANCE = 1e-6
_MIN_DAMPING = 1e-6
_MAX_ITERATIONS = 500
_TYPE_KEY = ["measurement_type_id"]


def fit_elevation_latitude(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Fit a least-squares regression on elevation and latitude for each temperature type.

    Both predictors are station attributes, so facts are pre-aggregated to one row per series.
    The fit columns are null if there is no unique solution.
    """
    series_stats = aggregate(
        temperature_readings(facts),
        SERIES_KEY,
        n="count(*)",
        y="avg(measurement)",
        scatter="var_pop(measurement) * count(*)",
        lowest="min(measurement)",
        highest="max(measurement)",
    )
    predictors = filter_stations_with_elevation(stations).where(is_finite("latitude"))
    predictors = predictors.selectExpr(
        "station_id", "elevation / 1000 AS e", "latitude AS l"
    )
    points = materialize(series_stats.join(predictors, "station_id"))

    weighted_means = aggregate(
        points,
        _TYPE_KEY,
        centre="named_struct('e', sum(n * e) / sum(n), 'l', sum(n * l) / sum(n), "
        "'y', sum(n * y) / sum(n))",
    )
    centred_columns = ("e - centre.e AS de", "l - centre.l AS dl", "y - centre.y AS dy")
    moments = aggregate(
        points.join(weighted_means, _TYPE_KEY).selectExpr("*", *centred_columns),
        _TYPE_KEY,
        centre="first(centre)",
        both_vary="min(e) < max(e) AND min(l) < max(l)",
        **{a + b: f"sum(n * d{a} * d{b})" for a, b in ("ee", "el", "ll", "ey", "ly")},
    )
    determinant_sql = "(ee * ll - el * el)"
    is_full_rank = (
        f"both_vary AND {determinant_sql} > {_COLLINEARITY_TOLERANCE} * ee * ll"
    )
    slopes = moments.selectExpr(
        *_TYPE_KEY,
        "centre",
        f"IF({is_full_rank}, (ey * ll - ly * el) / {determinant_sql}, NULL) AS per_km",
        f"IF({is_full_rank}, (ly * ee - ey * el) / {determinant_sql}, NULL) AS per_degree",
    )
    residual_ss_sql = "sum(scatter + n * pow(dy - per_km * de - per_degree * dl, 2))"
    total_ss_sql = "sum(scatter + n * dy * dy)"
    return aggregate(
        points.join(slopes, _TYPE_KEY).selectExpr("*", *centred_columns),
        _TYPE_KEY,
        readings="sum(n)",
        intercept="first(centre.y - per_km * centre.e - per_degree * centre.l)",
        celsius_per_km="first(per_km)",
        celsius_per_degree="first(per_degree)",
        rmse=f"sqrt({residual_ss_sql} / sum(n))",
        r2=f"IF(min(lowest) < max(highest), 1 - try_divide({residual_ss_sql}, {total_ss_sql}), NULL)",
    )


def fit_huber_lapse_rates(
    facts: DataFrame, stations: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit a Huber regression on elevation for each temperature type.

    The loss is linear for residuals beyond `threshold` degrees, which limits the effect of spikes.
    MLlib's Huber regression is not used because it rescales the threshold. The coefficients are
    null for a type with only one distinct elevation.
    """
    elevations = filter_stations_with_elevation(stations).selectExpr(
        "station_id", "elevation / 1000 AS km"
    )
    value_counts = aggregate(
        temperature_readings(facts), [*SERIES_KEY, "measurement"], n="count(*)"
    )
    points = materialize(value_counts.join(elevations, "station_id").drop("station_id"))
    type_stats = aggregate(
        points,
        _TYPE_KEY,
        readings="sum(n)",
        sloped="min(km) < max(km)",
        mean_km="sum(n * km) / sum(n)",
        typical="percentile_approx(measurement, 0.5, 100)",
    )
    types_to_fit = type_stats.where("sloped").collect()
    fitted_lines = run_concurrently(
        facts.sparkSession,
        *(partial(_fit_huber_line, points, row, threshold) for row in types_to_fit),
    )

    def build_coefficient_sql(index: int) -> str:
        when_clauses = (
            f"WHEN measurement_type_id = '{row.measurement_type_id}' THEN {line[index]}D"
            for row, line in zip(types_to_fit, fitted_lines, strict=True)
        )
        return f"CASE {' '.join(when_clauses)} WHEN NOT sloped THEN double(NULL) END"

    return type_stats.selectExpr(
        *_TYPE_KEY,
        "readings",
        f"{build_coefficient_sql(0)} AS intercept",
        f"{build_coefficient_sql(1)} AS celsius_per_km",
    )


@dataclass(frozen=True)
class _StepResult:
    """The coefficients, loss change, negative gradient and curvature terms after a solver step."""

    line: np.ndarray
    loss_change: float
    descent: np.ndarray
    inner_curvature: np.ndarray
    outer_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Compute the next step: Newton's method near `damping` 0, reweighted least squares at 1."""
        curvature = self.inner_curvature + damping * self.outer_curvature
        return np.linalg.lstsq(curvature, self.descent, rcond=0)[0]


def _fit_huber_line(
    points: DataFrame, summary: Row, threshold: float
) -> tuple[float, float]:
    """Fit a line with the damped Newton method. Each iteration is one aggregation of nine sums."""
    type_points = points.where(f"measurement_type_id = '{summary.measurement_type_id}'")
    centred_points = type_points.selectExpr(
        "n", f"km - {summary.mean_km}D AS x", "measurement AS y"
    )
    best = _evaluate_step(
        centred_points, np.array([summary.typical, 0.0]), np.zeros(2), threshold
    )
    damping = _MIN_DAMPING
    for _ in range(_MAX_ITERATIONS):
        if np.abs(best.step(_MIN_DAMPING)).max() < _STEP_TOLERANCE:
            break
        trial = _evaluate_step(centred_points, best.line, best.step(damping), threshold)
        if trial.loss_change < 0:
            best = trial
            damping = max(damping / 10, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * 10, 1)
        else:
            # A fully damped step always reduces the loss unless only rounding error remains.
            break
    else:
        raise ArithmeticError(
            f"the line of {summary.measurement_type_id} did not converge"
        )
    centred_intercept, slope = best.line
    return float(centred_intercept - slope * summary.mean_km), float(slope)


def _evaluate_step(
    points: DataFrame, line: np.ndarray, step: np.ndarray, threshold: float
) -> _StepResult:
    """Evaluate a candidate step.

    The loss change is computed per row so that a large outlier cannot mask it with rounding error.
    """
    threshold_sql = f"{threshold}D"
    residuals = points.selectExpr(
        "n",
        "x",
        f"y - ({line[0]}D + {line[1]}D * x) AS before",
        f"{step[0]}D + {step[1]}D * x AS moved",
        "abs(before - moved) AS size",
        f"greatest(least(before, {threshold_sql}), -{threshold_sql}) AS pulled",
        f"greatest(least(before - moved, {threshold_sql}), -{threshold_sql}) AS pull",
    )
    loss_change_sql = "(pull - pulled) * (before - (pull + pulled) / 2) - pull * moved"
    weights = (
        f"int(size <= {threshold_sql})",
        f"IF(size <= {threshold_sql}, 0D, {threshold_sql} / size)",
    )
    terms = [loss_change_sql, "pull", "pull * x"]
    terms += [
        f"{weight}{power}" for weight in weights for power in ("", " * x", " * x * x")
    ]
    sums = np.array(
        residuals.selectExpr(*(f"sum(n * ({term}))" for term in terms)).first()
    )
    return _StepResult(
        line + step, sums[0], sums[1:3], sums[[[3, 4], [4, 5]]], sums[[[6, 7], [7, 8]]]
    )
