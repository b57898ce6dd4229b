"""Tests for the geospatial searches, checked against brute-force pairwise comparison."""

import math
import random

import pytest

from gaugehouse.operators.spatial import build_proximity_links, find_nearest_within
from tests.support import frame, to_sorted_tuples

POINTS_SCHEMA = "id string, latitude double, longitude double"
DEGREES_PER_METRE = 1 / 111_195


def distance(point_a, point_b) -> int:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point[1:3]) for point in (point_a, point_b)
    )
    longitude_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + longitude_term)
    return math.floor(2 * 6_371_000 * math.asin(min(half_chord, 1)) + 0.5)


def generate_point_cluster(rng, count, latitude, longitude, spread_m):
    def add_jitter(degrees):
        return degrees + rng.uniform(-spread_m, spread_m) * DEGREES_PER_METRE

    def generate_point():
        point_id = f"{rng.getrandbits(40):x}"
        return (
            point_id,
            min(add_jitter(latitude), 90.0),
            (add_jitter(longitude) + 180) % 360 - 180,
        )

    return [generate_point() for _ in range(count)]


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


@pytest.mark.parametrize("limit_m", [100_000, 500])
def test_nearest_neighbour_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, limit_m
):
    rng = random.Random(limit_m)
    points = [
        *generate_point_cluster(rng, 150, 40, 10, 400_000),
        *generate_point_cluster(rng, 400, 40.3, 10.2, 2_000),
        *generate_point_cluster(rng, 300, 40.1, 10.1, 0.4),
        *generate_point_cluster(rng, 150, 41, 11, 0),
        *generate_point_cluster(rng, 80, -5, 180, 3_000),
        *(
            generate_point_cluster(rng, 1, 89.999, rng.uniform(-180, 180), 900)[0]
            for _ in range(40)
        ),
    ]
    rows = [(*point, rng.randint(1, 2)) for point in points]
    query_points = rows[::3]
    candidates = rows[1::3] + rows[2::3]

    expected = []
    for query_point in query_points:
        distance_m, nearest_id = min(
            (distance(query_point, c), c[0])
            for c in candidates
            if c[3] == query_point[3]
        )
        if distance_m <= limit_m:
            expected.append((query_point[3], query_point[0], nearest_id, distance_m))

    input_dfs = (
        frame(spark, side, f"{POINTS_SCHEMA}, day int")
        for side in (query_points, candidates)
    )
    assert to_sorted_tuples(
        find_nearest_within(*input_dfs, ["day"], limit_m)
    ) == sorted(expected)


def test_limit_applies_to_rounded_distance(spark):
    query_points = [
        ("in", 1000.4 * DEGREES_PER_METRE, 0.0),
        ("out", -1000.6 * DEGREES_PER_METRE, 0.0),
    ]
    input_dfs = frame(spark, query_points, POINTS_SCHEMA), frame(
        spark, [("origin", 0.0, 0.0)], POINTS_SCHEMA
    )
    assert to_sorted_tuples(find_nearest_within(*input_dfs, [], 1000)) == [
        ("in", "origin", 1000)
    ]


def test_proximity_links_give_same_components_as_brute_force(spark):
    rng = random.Random(8)
    points = [
        *generate_point_cluster(rng, 250, 0, 180, 1_300),
        *generate_point_cluster(rng, 100, 50, 7, 0),
    ]
    points += [(f"pole{n}", 89.9993, n * 36.0 - 180) for n in range(10)]
    # Cluster pairs spaced so that only their closest points, if any, are within the distance limit.
    for longitude, separation_m in enumerate([175, 186, 189, 190, 191, 195]):
        points += generate_point_cluster(
            rng, 60, 20, longitude, 20
        ) + generate_point_cluster(
            rng, 60, 20 + separation_m * DEGREES_PER_METRE, longitude, 20
        )
    points.append((points[0][0], 50.0, 7.0))

    ids = [point[0] for point in points]
    close_pairs = [
        (a[0], b[0]) for a in points for b in points if a < b and distance(a, b) <= 150
    ]
    links = to_sorted_tuples(
        build_proximity_links(frame(spark, points, POINTS_SCHEMA), 150)
    )
    assert find_connected_components(ids, links) == find_connected_components(
        ids, close_pairs
    )
    assert len(links) < 2 * len(points) < len(close_pairs)
