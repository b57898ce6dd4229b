"""Test sketches, samples and models against exact results and held-out data."""

import random

import numpy as np
import pandas as pd
import pytest

from gaugehouse import period
from gaugehouse.cross_check import expand_placeholders
from gaugehouse.plans.estimates import queries
from gaugehouse.plans.estimates.forecast import (
    SELECTED_FEATURES,
    select_features,
    forecast_failures,
)
from gaugehouse.plans.estimates.imputation import (
    HOLDOUT_DAYS,
    SmoothingParams,
    tune_smoothing,
    fill_temperature_gaps,
)
from gaugehouse.plans.estimates.levels import compute_adjusted_means
from gaugehouse.plans.estimates.regression import (
    fit_elevation_latitude,
    fit_huber_lapse_rates,
)
from gaugehouse.plans.estimates.sketches import (
    find_heavy_hitter_stations,
    estimate_reporting_stations,
    draw_stratified_sample,
)
from gaugehouse.plans.estimates.zones import assign_climate_zones
from gaugehouse.sources import schemas
from gaugehouse.sources.inputs import Inputs
from tests.plain_python import get_accepted_records
from tests.support import (
    assert_same_rows,
    frame,
    landing,
    march_date,
    read_rows,
    make_reading_message,
    run_sql,
    to_sorted_tuples,
)

SERIES_KEYS = ["station_id", "measurement_type_id"]
STRATUM_KEYS = ["elevation_band", "measurement_type_id"]


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, sql) -> pd.DataFrame:
    return run_sql(data_dir, expand_placeholders(sql)).to_pandas()


def query_readings_with_stations(data_dir, readings) -> pd.DataFrame:
    return run_reference_query(
        data_dir,
        f"""SELECT *, floor(elevation / 500) * 500 AS elevation_band
        FROM {readings} JOIN $unambiguous_stations USING (station_id) WHERE isfinite(elevation)""",
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def make_tmax_df(spark, *rows):
    facts = [
        (station_id, "TMAX", march_date(day), float(value))
        for station_id, day, value in rows
    ]
    return frame(spark, facts, schemas.READING)


def make_stations_df(spark, **stations):
    rows = [
        (name, name, float(elevation), float(latitude), 0.0)
        for name, (elevation, latitude) in stations.items()
    ]
    return frame(spark, rows, schemas.STATION)


def test_reporting_station_estimates_are_within_tolerance(spark, data_dir):
    expected = run_sql(
        data_dir,
        expand_placeholders("""
        SELECT measurement_type_id, measurement_date, count(*), count(DISTINCT station_id)
        FROM $good_measurements
        WHERE station_id || measurement_type_id || measurement_date IS NOT NULL
        GROUP BY measurement_type_id, ROLLUP (measurement_date)"""),
    )
    actual = to_sorted_tuples(queries.approx_reporting_stations(spark, data_dir))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        actual, to_sorted_tuples(expected), strict=True
    ):
        assert group == expected_group
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_sketch_error_bounds_hold_when_cardinality_exceeds_capacity(spark):
    station_ids = (
        ["HOT"] * 10_000
        + [""] * 620
        + ["light"] * 290
        + [f"s{n}" for n in range(19_090)]
    )
    random.Random(2).shuffle(station_ids)
    landing_df = landing(
        spark,
        *(
            make_reading_message(n, 0, station=station_id)
            for n, station_id in enumerate(station_ids)
        ),
    )

    heavy_hitters = dict(
        to_sorted_tuples(
            find_heavy_hitter_stations(landing_df), "station_id", "deliveries_estimate"
        )
    )
    assert heavy_hitters == pytest.approx(
        {"HOT": 10_000, "": 620}, abs=0.005 * len(station_ids)
    )
    for (estimate,) in to_sorted_tuples(
        estimate_reporting_stations(landing_df), "stations_estimate"
    ):
        assert estimate == pytest.approx(len(set(station_ids)), rel=0.05)


def test_heavy_hitter_counts_include_invalid_messages_and_redeliveries(spark, data_dir):
    exact_counts = run_reference_query(
        data_dir,
        """SELECT publish_date, fields['station'] AS station_id, count(*) AS n,
            CAST(sum(count(*)) OVER (PARTITION BY publish_date) AS BIGINT) AS total
        FROM $judged_deliveries WHERE kind = 'measurement' AND station_id IS NOT NULL
        GROUP BY publish_date, station_id""",
    )
    joined = exact_counts.merge(
        to_pandas(queries.approx_heavy_stations(spark, data_dir)), how="outer"
    )
    heavy_hitters = joined.dropna()
    assert (
        joined.n.notna().all()
        and (heavy_hitters.day_deliveries == heavy_hitters.total).all()
    )
    assert joined[joined.n >= 0.02 * joined.total].deliveries_estimate.notna().all()
    assert (heavy_hitters.n >= 0.01 * heavy_hitters.total).all()
    assert (
        (heavy_hitters.deliveries_estimate - heavy_hitters.n).abs()
        <= 0.005 * heavy_hitters.total
    ).all()


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = (
        query_readings_with_stations(data_dir, "$temperature_readings")
        .groupby(STRATUM_KEYS)
        .measurement
    )
    actual = to_sorted_tuples(queries.approx_temperature_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == groups.size().to_dict()
    for band, type_id, _, *estimates in actual:
        values = groups.get_group((band, type_id))
        for quantile, estimate in zip([0.05, 0.5, 0.95], estimates, strict=True):
            assert estimate in values.values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_stratified_sample_is_representative_and_order_independent(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    population = query_readings_with_stations(data_dir, "$daily_temperatures")
    sample_table = queries.elevation_chart_sample(spark, data_dir).toArrow()
    sample = sample_table.to_pandas()

    matched = sample.merge(
        population, on=[*SERIES_KEYS, "measurement_date"], validate="1:1"
    )
    assert len(matched) == len(sample) and np.allclose(
        matched.celsius_x, matched.celsius_y
    )
    for stratum_key, stratum in population.groupby(STRATUM_KEYS):
        stratum_sample = sample.groupby(STRATUM_KEYS).get_group(stratum_key)
        assert len(stratum_sample) == min(len(stratum), 100)
        assert np.allclose(stratum_sample.weight, len(stratum) / len(stratum_sample))
        assert (
            abs(stratum_sample.celsius.mean() - stratum.celsius.mean())
            <= stratum.celsius.std(ddof=0) / 2
        )
    assert_same_rows(
        draw_stratified_sample(inputs.facts.repartition(5), inputs.stations),
        sample_table,
    )


def test_elevation_latitude_fit_matches_least_squares(spark, data_dir):
    readings = query_readings_with_stations(data_dir, "$temperature_readings").dropna(
        subset="latitude"
    )
    expected = []
    for type_id, group in readings.groupby("measurement_type_id"):
        design = np.column_stack(
            [np.ones(len(group)), group.elevation / 1000, group.latitude]
        )
        coefficients, (sse,), _, _ = np.linalg.lstsq(design, group.measurement)
        fit_metrics = np.sqrt(sse / len(group)), 1 - sse / len(
            group
        ) / group.measurement.var(ddof=0)
        expected.append((type_id, len(group), *coefficients, *fit_metrics))
    assert_same_rows(
        queries.temperature_elevation_latitude_fit(spark, data_dir), expected
    )


def test_elevation_latitude_fit_is_null_for_collinear_stations(spark):
    facts_df = make_tmax_df(
        spark, ("A", 1, 0.1), ("B", 1, 0.1), ("C", 1, 0.1), ("C", 2, 0.1)
    )
    collinear_df = make_stations_df(spark, A=(100, 40.1), B=(200, 40.2), C=(400, 40.4))
    non_collinear_df = make_stations_df(
        spark, A=(100, 40.1), B=(200, 41), C=(400, 40.4)
    )
    assert to_sorted_tuples(fit_elevation_latitude(facts_df, collinear_df)) == [
        ("TMAX", 4, *[None] * 5)
    ]
    assert_same_rows(
        fit_elevation_latitude(facts_df, non_collinear_df),
        [("TMAX", 4, 0.1, 0.0, 0.0, 0.0, None)],
    )


def fit_reweighted_line(elevation_km, values):
    design = np.column_stack([np.ones(len(elevation_km)), elevation_km])
    coefficients = np.zeros(2)
    for _ in range(200_000):
        weighted = design.T * 3 / np.maximum(np.abs(values - design @ coefficients), 3)
        previous = coefficients
        coefficients = np.linalg.solve(weighted @ design, weighted @ values)
        if np.abs(coefficients - previous).max() < 1e-11:
            break
    return coefficients


def test_lapse_rate_minimizes_huber_loss(spark, data_dir):
    groups = query_readings_with_stations(data_dir, "$temperature_readings").groupby(
        "measurement_type_id"
    )
    actual = to_sorted_tuples(queries.robust_lapse_rate(spark, data_dir))
    assert [row[:2] for row in actual] == list(groups.size().items())
    for type_id, _, *coefficients in actual:
        group = groups.get_group(type_id)
        expected = fit_reweighted_line(
            group.elevation.values / 1000, group.measurement.values
        )
        assert coefficients == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(("scatter", "spike"), [(1, 1e18), (400, 0)])
def test_lapse_rate_is_robust_to_outliers(spark, scatter, spike):
    rng = random.Random(4)
    elevations = {"A": 0, "B": 900, "C": 1000, "D": 3000}
    repeated_stations = [entry for entry in elevations.items() for _ in range(5)]
    rows = [
        (station_id, 1, rng.gauss(-elevation / 150, scatter))
        for station_id, elevation in repeated_stations
    ]
    rows.append(("B", 1, spike))
    stations_df = make_stations_df(
        spark,
        **{station_id: (elevation, 0) for station_id, elevation in elevations.items()},
    )

    [(_, _, *coefficients)] = to_sorted_tuples(
        fit_huber_lapse_rates(make_tmax_df(spark, *rows), stations_df)
    )

    elevation_km, values = np.array(
        [(elevations[station_id] / 1000, value) for station_id, _, value in rows]
    ).T
    assert coefficients == pytest.approx(
        fit_reweighted_line(elevation_km, values), abs=1e-4
    )


def test_lapse_rate_is_null_for_single_elevation(spark):
    facts_df = make_tmax_df(spark, ("A", 1, 1), ("B", 1, 2))
    stations_df = make_stations_df(spark, A=(5, 0), B=(5, 1))
    assert to_sorted_tuples(fit_huber_lapse_rates(facts_df, stations_df)) == [
        ("TMAX", 2, None, None)
    ]


def test_adjusted_means_match_closed_form_solution(spark, data_dir):
    actual = to_pandas(queries.coverage_adjusted_station_means(spark, data_dir))
    for type_id, group in run_reference_query(
        data_dir, "FROM $daily_temperatures"
    ).groupby("measurement_type_id"):
        values = group.pivot(
            index="station_id", columns="measurement_date", values="celsius"
        )
        observed = values.notna().to_numpy(float)
        means = values.mean(axis=1)
        weights = observed / observed.sum(axis=1, keepdims=True)
        # The pseudo-inverse picks the solution whose effects average zero in each connected component.
        inverse = np.linalg.pinv(
            np.diag(observed.sum(axis=0)) - observed.T @ weights, rcond=1e-10
        )
        day_effects = inverse @ values.sub(means, axis=0).sum().to_numpy()

        actual_group = (
            actual[actual.measurement_type_id == type_id]
            .set_index("station_id")
            .sort_index()
        )
        assert list(actual_group.days) == list(observed.sum(axis=1))
        assert np.allclose(actual_group.raw_mean, means, rtol=0, atol=1e-9)
        assert np.allclose(
            actual_group.adjusted_mean,
            means - weights @ day_effects,
            rtol=0,
            atol=0.005,
        )


def test_adjusted_means_handle_chained_overlaps_and_disconnected_components(spark):
    chained_rows = [
        (f"s{n}", day, 100 * n + day) for n in range(8) for day in (n, n + 1)
    ]
    disconnected_rows = [("x", 20, 7), ("y", 30, 1), ("y", 31, 3), ("z", 31, 9)]
    means_df = compute_adjusted_means(
        make_tmax_df(spark, *chained_rows, *disconnected_rows)
    )
    expected = {f"s{n}": 100 * n + 4 for n in range(8)} | {"x": 7, "y": 2, "z": 8}
    assert dict(
        to_sorted_tuples(means_df, "station_id", "adjusted_mean")
    ) == pytest.approx(expected, abs=0.005)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_imputation_fills_all_gaps_and_beats_station_mean_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected, baseline_errors = [], []
    for (station_id, type_id), rows in run_reference_query(
        data_dir, "FROM $daily_temperatures"
    ).groupby(SERIES_KEYS):
        values = dict(zip(rows.measurement_date, rows.celsius, strict=True))
        training_values = {
            day: v
            for day, v in values.items()
            if (day.day + ord(station_id[-1:] or "\0")) % 5
        }
        if training_values:
            gaps = set(pd.date_range(min(values), max(values)).date) - set(
                training_values
            )
            expected += [(station_id, type_id, day, values.get(day)) for day in gaps]
            mean = np.mean(list(training_values.values()))
            baseline_errors += [abs(values[day] - mean) for day in gaps & set(values)]

    result = queries.temperature_gap_imputation(spark, data_dir).toArrow()

    assert_same_rows(result.drop_columns("predicted"), expected)
    rows = result.to_pandas()
    assert np.isfinite(rows.predicted).all()
    if (
        folder != "odd_dir"
    ):  # The edge-case values are random, so there is no signal to learn.
        assert (rows.actual - rows.predicted).abs().mean() <= 0.85 * np.mean(
            baseline_errors
        )


def test_held_out_values_do_not_influence_predictions(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    perturbed_df = inputs.facts.selectExpr(
        "* EXCEPT (measurement)",
        f"measurement + IF({HOLDOUT_DAYS}, 50, 0) AS measurement",
    )
    original_predictions_df, perturbed_predictions_df = (
        fill_temperature_gaps(facts_df, inputs.stations, HOLDOUT_DAYS).drop("actual")
        for facts_df in (inputs.facts, perturbed_df)
    )
    assert_same_rows(original_predictions_df, perturbed_predictions_df)


def test_smoothing_tuning_ignores_held_out_values(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    perturbed_df = inputs.facts.selectExpr(
        "* EXCEPT (measurement)", f"IF({HOLDOUT_DAYS}, 1e6, measurement) AS measurement"
    )
    param_grid = {"max_anomaly": (0, 4), "adjacent_prior": (1000, 0.5)}
    assert (
        tune_smoothing(perturbed_df, inputs.stations, HOLDOUT_DAYS, param_grid)
        == SmoothingParams()
    )


def assert_valid_zones(zones: pd.DataFrame) -> float:
    """Validate the clustering and return the ratio of within-cluster to total sum of squares."""
    points = zones[["avg_tmax", "avg_tmin"]]
    assigned_centroids = zones[["centre_tmax", "centre_tmin"]].values
    centroids = points.groupby(zones.zone).mean()
    assert list(centroids.index) == list(
        range(1, min(5, len(points.drop_duplicates())) + 1)
    )
    assert centroids.values.tolist() == sorted(centroids.values.tolist())
    assert np.allclose(assigned_centroids, centroids.loc[zones.zone], rtol=0, atol=1e-9)
    assigned_distances = np.linalg.norm(points.values - assigned_centroids, axis=1)
    all_distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assert (assigned_distances <= all_distances.min(axis=1) + 0.05).all()
    return (assigned_distances**2).sum() / max(
        points.var(ddof=0).sum() * len(points), 1e-12
    )


def test_climate_zones_are_compact_and_converged(spark, data_dir):
    zones = queries.station_climate_zones(spark, data_dir).toArrow()
    means_sql = """SELECT station_id, avg(measurement) FILTER (measurement_type_id = 'TMIN') AS low,
            avg(measurement) FILTER (measurement_type_id = 'TMAX') AS high
        FROM $temperature_readings GROUP BY station_id HAVING low + high IS NOT NULL"""
    assert_same_rows(
        zones.select([0, 1, 2]), run_sql(data_dir, expand_placeholders(means_sql))
    )
    assert assert_valid_zones(zones.to_pandas()) <= 0.2


@pytest.mark.parametrize(
    "levels",
    [
        [3],
        [1, 1, 1, 2],
        [0] * 200 + [0.001, 0.002, 0.003, 9, 1e6],
        [0.1] * 300 + [np.nextafter(0.1, 1), np.nextafter(0.1, 0), 5],
    ],
)
def test_no_zone_is_empty_when_points_coincide(spark, levels):
    rows = [
        (f"s{n}", type_id, march_date(1), float(temperature))
        for n, temperature in enumerate(levels)
        for type_id in ("TMIN", "TMAX")
    ]
    assert (
        assert_valid_zones(
            to_pandas(assign_climate_zones(frame(spark, rows, schemas.READING)))
        )
        <= 0.2
    )


def test_forecast_ranks_failures_above_successes(spark, medium_dir):
    accepted = get_accepted_records(read_rows(medium_dir, "api_responses"))
    expected = [
        (
            api_request["request_id"],
            api_request["station_id"],
            api_request["request_id"] not in accepted,
        )
        for api_request in read_rows(medium_dir, "api_requests")
        if api_request["endpoint"] == "data"
        and api_request["requested_at"] >= period.FORECAST_START
    ]
    result = queries.failing_request_forecast(spark, medium_dir).toArrow()

    assert_same_rows(result.drop_columns("failure_probability"), expected)
    predictions = result.to_pandas()
    failed_scores, succeeded_scores = (
        predictions.failure_probability[predictions.failed == label].values
        for label in (True, False)
    )
    assert predictions.failure_probability.between(0, 1).all()
    assert (np.sign(failed_scores[:, None] - succeeded_scores).mean() + 1) / 2 >= 0.7


def test_forecast_does_not_leak_future_responses(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    start = period.FORECAST_START
    requests_df = inputs.requests
    past_responses_df = inputs.responses.join(
        requests_df[requests_df.requested_at < start], "request_id", "semi"
    )
    full_forecast_df, past_only_forecast_df, no_response_forecast_df = (
        forecast_failures(requests_df, responses_df, inputs.runs, start).drop(
            "station_id", "failed"
        )
        for responses_df in (
            inputs.responses,
            past_responses_df,
            inputs.responses.limit(0),
        )
    )
    assert dict(to_sorted_tuples(full_forecast_df)) == pytest.approx(
        dict(to_sorted_tuples(past_only_forecast_df)), abs=1e-6
    )
    [(probability,)] = set(
        to_sorted_tuples(no_response_forecast_df, "failure_probability")
    )
    assert 0.9 < probability < 1


def test_feature_selection_does_not_leak_future_responses(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    start = period.FORECAST_START
    requests_df = inputs.requests
    past_responses_df = inputs.responses.join(
        requests_df[requests_df.requested_at < start], "request_id", "semi"
    )
    candidates = ("only today is missing", SELECTED_FEATURES[0])
    full_data_features, past_only_features = (
        select_features(requests_df, responses_df, inputs.runs, start, candidates)
        for responses_df in (inputs.responses, past_responses_df)
    )
    assert (
        full_data_features == past_only_features
        and SELECTED_FEATURES[0] in past_only_features
    )
