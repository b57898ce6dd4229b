"""Adjust station means for the weather on the dates each station reported.

Daily values are modelled as a station level plus a date effect and fitted by least squares. Given
the date effects, each level is a simple mean, so only the effects need to be solved for. There is
one per measurement type and date, regardless of the number of stations. The solver uses the
conjugate gradient method: each iteration sends this small vector to the executors and collects one
sum per date.
"""

import numpy as np
from pyspark.sql import DataFrame

from gaugehouse.functions.literals import number_array_literal
from gaugehouse.operators.columns import aggregate
from gaugehouse.plans.climate.readings import (
    SERIES_KEY,
    aggregate_daily_values,
    temperature_readings,
)
from gaugehouse.sources.scratch import cached, materialize

TOLERANCE_DEGREES = 0.005

_DATE_CODE = (
    "unix_date(measurement_date) * 2L + int(measurement_type_id = 'TMAX') AS code"
)


def compute_adjusted_means(
    facts: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Compute each temperature series' raw mean, and its adjusted mean within `tolerance` degrees.

    Date effects average zero within each connected component of dates linked by shared stations.
    """
    readings = temperature_readings(facts)
    date_codes = sorted(
        code for (code,) in readings.selectExpr(_DATE_CODE).distinct().collect()
    )
    date_index = facts.sparkSession.sql(
        f"SELECT posexplode({number_array_literal(date_codes, 'bigint')}) AS (slot, code)"
    )
    series = materialize(
        aggregate(
            aggregate_daily_values(readings)
            .selectExpr("*", _DATE_CODE)
            .join(date_index, "code"),
            SERIES_KEY,
            daily="collect_list(struct(slot, measurement))",
            raw_mean="avg(measurement)",
        )
    )
    effects = _solve_date_effects(series, tolerance) if date_codes else np.zeros(0)
    return series.selectExpr("*", "daily.slot AS slots").selectExpr(
        *SERIES_KEY,
        "size(slots) AS days",
        "raw_mean",
        f"raw_mean - {_series_mean_sql(effects)} AS adjusted_mean",
    )


def _solve_date_effects(series: DataFrame, tolerance: float) -> np.ndarray:
    date_stats = aggregate(
        series.selectExpr("raw_mean", "inline(daily)"),
        ["slot"],
        stations="count(*)",
        anomaly="sum(measurement - raw_mean)",
    )
    _, station_counts, anomalies = np.array(sorted(date_stats.collect())).T
    # Series covering the same dates contribute identically, so process each date pattern once.
    with cached(
        aggregate(series, ["sort_array(daily.slot) AS slots"], n="count(*)")
    ) as patterns:
        components = _label_date_components(patterns, len(station_counts))

        def demean(vector: np.ndarray) -> np.ndarray:
            return (
                vector
                - (np.bincount(components, vector) / np.bincount(components))[
                    components
                ]
            )

        effects, residual = np.zeros(len(station_counts)), demean(anomalies)
        direction = residual / station_counts
        for _ in range(10 * len(station_counts)):
            # No path between two dates is longer than the number of dates in their component, so
            # this product bounds the error of every pairwise difference between effects.
            if np.abs(residual).sum() * np.bincount(components).max() <= tolerance:
                return demean(effects)
            series_mean_sums = _aggregate_by_date(
                patterns, f"n * {_series_mean_sql(direction)}", "sum"
            )
            matvec = station_counts * direction - series_mean_sums
            residual_norm_sq = residual @ (residual / station_counts)
            step_size = residual_norm_sq / (direction @ matvec)
            effects = effects + step_size * direction
            residual = demean(residual - step_size * matvec)
            preconditioned = residual / station_counts
            direction = (
                preconditioned
                + (residual @ preconditioned) / residual_norm_sq * direction
            )
    raise ArithmeticError("the date effects did not converge")


def _label_date_components(patterns: DataFrame, num_dates: int) -> np.ndarray:
    """Label the connected components of dates linked by stations, merging neighbours each pass."""
    labels = np.arange(num_dates)
    while True:
        labels_sql = f"transform(slots, slot -> {number_array_literal(labels.tolist(), 'int')}[slot])"
        min_labels = _aggregate_by_date(
            patterns, f"array_min({labels_sql})", "min"
        ).astype(int)
        if (min_labels == labels).all():
            return np.unique(labels, return_inverse=True)[1]
        np.minimum.at(labels, labels.copy(), min_labels)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _aggregate_by_date(
    patterns: DataFrame, value_sql: str, agg_function: str
) -> np.ndarray:
    """Aggregate `value_sql` for each date over the patterns that include it."""
    exploded = patterns.selectExpr("slots", f"{value_sql} AS value").selectExpr(
        "value", "explode(slots) AS slot"
    )
    totals = aggregate(exploded, ["slot"], total=f"{agg_function}(value)")
    return np.array([total for _, total in sorted(totals.collect())])


def _series_mean_sql(values_by_slot: np.ndarray) -> str:
    values_sql = number_array_literal(values_by_slot.tolist(), "double")
    return f"aggregate(slots, 0D, (total, slot) -> total + {values_sql}[slot]) / size(slots)"
