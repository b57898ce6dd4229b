"""Tests for the audit, quality and climate reports, using hand-computed expected results."""

import numpy as np
import pytest

from gaugehouse.operators.key_tests import KeyTestError
from gaugehouse.plans.audit import history, merges, stations
from gaugehouse.plans.climate import geography, grid, series
from gaugehouse.plans.ingest.reports import count_messages_per_run, plan_pages
from gaugehouse.plans.quality import checks
from gaugehouse.plans.quality.queries import warehouse_key_tests
from gaugehouse.sources import schemas
from tests.support import (
    at,
    frame,
    landing,
    march_date,
    page,
    make_reading_message,
    make_response_row,
    station,
    to_sorted_tuples,
)

MINUTES_PER_DAY = 24 * 60


def make_tmax_df(spark, *day_values):
    rows = [("A", "TMAX", march_date(day), float(value)) for day, value in day_values]
    return frame(spark, rows, schemas.READING)


def test_revisions_include_reverted_values_and_ignore_format_changes(spark):
    values = [1, "1.0", None, None, 1]
    rows = [
        make_reading_message(n, n, value=value) for n, value in enumerate(values)
    ] * 2
    revisions_df = history.find_revisions(landing(spark, *rows))
    columns = "revision_no", "message_id", "previous_measurement", "measurement"
    assert to_sorted_tuples(revisions_df, *columns) == [
        (1, "2", 1.0, None),
        (2, "4", None, 1.0),
    ]


def test_station_versions_have_contiguous_validity_intervals(spark):
    names = ["Alder", "Alder", "Birch", "Alder"]
    landing_df = landing(
        spark, *(station(n, n, name=name) for n, name in enumerate(names))
    )
    assert to_sorted_tuples(
        stations.build_station_versions(landing_df),
        "version_no",
        "valid_from",
        "valid_to",
        "messages",
    ) == [
        (1, at(0), at(2), 2),
        (2, at(2), at(3), 1),
        (3, at(3), None, 1),
    ]


def test_as_of_join_uses_elevation_on_measurement_date(spark):
    station_messages = [
        station(1, 1 * MINUTES_PER_DAY, elevation=100),
        station(2, 3 * MINUTES_PER_DAY, elevation=900),
    ]
    reading_messages = [
        make_reading_message(10 + day, 9 * MINUTES_PER_DAY, day=day)
        for day in (1, 3, 4)
    ]
    joined_df = stations.join_temperatures_to_stations_as_of(
        landing(spark, *station_messages, *reading_messages)
    )
    expected = [(march_date(1), 100.0), (march_date(3), 100.0), (march_date(4), 900.0)]
    assert to_sorted_tuples(joined_df, "measurement_date", "elevation") == expected


def test_latest_only_merge_audit_reports_lost_and_stale_readings(spark):
    first_day = [
        make_reading_message(1, 0, day=1),
        make_reading_message(2, 1, day=2, value=5),
    ]
    second_day = [
        make_reading_message(3, MINUTES_PER_DAY, day=2, value=6),
        make_reading_message(4, MINUTES_PER_DAY + 1, day=3),
    ]
    audit_df = merges.audit_latest_only_merge(landing(spark, *first_day, *second_day))
    assert to_sorted_tuples(
        audit_df, "measurement_date", "replayed_measurement", "outcome"
    ) == [
        (march_date(1), None, "lost"),
        (march_date(2), 5.0, "stale"),
        (march_date(3), 1.0, "current"),
    ]


def test_messages_are_attributed_to_active_run(spark):
    runs = [
        (1, at(0), at(90), "schedule"),
        (2, at(MINUTES_PER_DAY), None, "deploy"),
        (3, at(-9), at(-8), "x"),
    ]
    messages = [
        station(1, 90),
        station(1, 90),
        make_reading_message(2, 91),
        make_reading_message(3, MINUTES_PER_DAY + 100),
    ]
    counts_df = count_messages_per_run(
        frame(spark, runs, schemas.FETCH_RUNS), landing(spark, *messages)
    )
    assert to_sorted_tuples(
        counts_df, "run_id", "died", "station_messages", "measurement_messages"
    ) == [
        (None, None, 0, 1),
        (1, False, 1, 0),
        (2, True, 0, 1),
        (3, False, 0, 0),
    ]


def test_messages_are_attributed_to_crashed_run_until_next_run_starts(spark):
    runs_df = frame(
        spark, [(n, at(600 * n), None, "schedule") for n in (0, 1)], schemas.FETCH_RUNS
    )
    messages_df = landing(
        spark,
        *(
            make_reading_message(minutes, minutes)
            for minutes in (-1, 170, 599, 600, 9000)
        ),
    )
    counts = to_sorted_tuples(
        count_messages_per_run(runs_df, messages_df), "run_id", "measurement_messages"
    )
    assert counts == [(None, 1), (0, 2), (1, 2)]


def test_delisting_uses_latest_complete_station_snapshot(spark):
    initial_snapshot = [station(f"1{name}", 10, name) for name in "ABCDE"]
    snapshot_across_midnight = [
        station("2A", 2 * MINUTES_PER_DAY - 5, "A"),
        station("2B", 2 * MINUTES_PER_DAY + 5, "B", elevation="not a number"),
        station("2C", 2 * MINUTES_PER_DAY + 6, "C"),
    ]
    partial_snapshot = [
        station("3A", 3 * MINUTES_PER_DAY, "A"),
        station("3E", 3 * MINUTES_PER_DAY, "E"),
    ]
    run_intervals = [
        (0, 20),
        (2 * MINUTES_PER_DAY - 9, 2 * MINUTES_PER_DAY + 9),
        (3 * MINUTES_PER_DAY, None),
        (4 * MINUTES_PER_DAY, 4 * MINUTES_PER_DAY + 9),
    ]
    runs = [
        (n, at(start), end and at(end), "schedule")
        for n, (start, end) in enumerate(run_intervals)
    ]
    delisted_df = stations.find_delisted_stations(
        landing(spark, *initial_snapshot, *snapshot_across_midnight, *partial_snapshot),
        frame(spark, [("A",), ("Z",), (None,)], "id string"),
        frame(spark, runs, schemas.FETCH_RUNS),
    )
    assert to_sorted_tuples(delisted_df) == [("D", march_date(1), 1), ("Z", None, None)]


@pytest.mark.parametrize(("spacing", "reach_m"), [(0.5, 50_000), (7, 2_000_000)])
def test_finds_grid_points_at_poles_and_across_antimeridian(spark, spacing, reach_m):
    locations = [
        (90, 3),
        (-89.8, 100),
        (0.1, 180),
        (60.2, -179.9),
        (75, 179.7),
        (10, 20),
    ]
    lats, lons = (np.arange(-400, 400) * spacing for _ in range(2))
    grid_lat, grid_lon = np.meshgrid(
        lats[abs(lats) <= 90], lons[(lons >= -180) & (lons < 180)]
    )

    def to_unit_vector(latitude, longitude):
        lat_rad = np.radians(latitude)
        lon_rad = np.radians(longitude)
        return np.stack(
            [
                np.cos(lat_rad) * np.cos(lon_rad),
                np.cos(lat_rad) * np.sin(lon_rad),
                np.sin(lat_rad),
            ],
            -1,
        )

    expected = []
    for station_id, location in enumerate(locations):
        chords = np.linalg.norm(
            to_unit_vector(grid_lat, grid_lon) - to_unit_vector(*location), axis=-1
        )
        within_radius = (
            np.rint(2 * 6_371_000 * np.arcsin(np.minimum(chords / 2, 1))) <= reach_m
        )
        expected += [
            (station_id, *point)
            for point in zip(
                grid_lat[within_radius], grid_lon[within_radius], strict=True
            )
        ]
    schema = "station_id int, latitude double, longitude double"
    stations_df = frame(
        spark,
        [(station_id, *location) for station_id, location in enumerate(locations)],
        schema,
    )
    grid_points_df = grid.find_nearby_grid_points(stations_df, spacing, reach_m).drop(
        "distance"
    )
    assert to_sorted_tuples(grid_points_df) == sorted(expected)


def test_incomplete_page_is_not_marked_as_fetched(spark):
    responses = [
        make_response_row(1, page([{}], 5)),
        make_response_row(1, page([{}, {}], 5), attempt=2, offset=3),
    ]
    pages_df = plan_pages(frame(spark, responses, schemas.API_RESPONSES), page_size=2)
    assert to_sorted_tuples(pages_df) == [
        (1, 1, 5, 2, False),
        (1, 3, 5, 2, True),
        (1, 5, 5, 1, False),
    ]


def test_key_collisions_require_distinct_natural_keys(spark):
    keys = [("A", "BC"), ("A", "BC"), ("AB", "C"), ("X", "Y"), ("X", "Y")]
    facts_df = frame(
        spark, [(*key, march_date(1), 1.0) for key in keys], schemas.READING
    )
    collisions = to_sorted_tuples(
        checks.find_key_collisions(facts_df), "station_id", "n_records", "keys_sharing"
    )
    assert collisions == [("A", 2, 2), ("AB", 1, 2)]


def test_failing_key_tests_raise_when_must_pass_is_true(spark, odd_dir):
    with pytest.raises(KeyTestError, match="station_dim.not_null: 2 failures"):
        warehouse_key_tests(spark, odd_dir, must_pass=True)


def test_rolling_window_uses_date_range_instead_of_row_count(spark):
    facts_df = make_tmax_df(spark, (1, 0), (1, 4), (8, 4), (9, 10))
    actual = to_sorted_tuples(
        series.compute_rolling_means(facts_df),
        "celsius",
        "window_avg",
        "change_from_yesterday",
    )
    assert actual == [(2.0, 2.0, None), (4.0, 3.0, None), (10.0, 7.0, 6.0)]


def test_outlier_requires_three_neighbours_and_must_exceed_threshold(spark):
    facts_df = make_tmax_df(
        spark, (1, 1), (2, 2), (3, 8), (4, 3), (5, 4), (20, 99), (21, 0), (22, 0)
    )
    outliers_df = series.find_outliers(facts_df, threshold=5)
    assert to_sorted_tuples(
        outliers_df, "measurement_date", "neighbours", "local_median"
    ) == [(march_date(3), 4, 2.5)]
    assert series.find_outliers(facts_df, threshold=5.5).isEmpty()


def test_nearby_stations_are_grouped_transitively_into_sites(spark):
    latitudes = {"D": 0.0, "B": 0.001, "C": 0.002, "A": 0.004, "nowhere": None}
    rows = [(name, name, 0.0, latitude, 0.0) for name, latitude in latitudes.items()]
    assert to_sorted_tuples(
        geography.group_stations_by_site(frame(spark, rows, schemas.STATION))
    ) == [
        ("A", "A", 1),
        ("B", "B", 3),
        ("C", "B", 3),
        ("D", "B", 3),
        ("nowhere", "nowhere", 1),
    ]
