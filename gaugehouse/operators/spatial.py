"""Exact geospatial proximity searches that avoid all-pairs comparisons in dense areas.

Points are assigned to cubic grid cells in earth-centred Cartesian space. Each cell is summarized by
a bounding box and a representative point (`lead`), the one with the smallest id. The box gives a
lower bound on the nearest distance, and the representative gives an upper bound. These bounds
resolve most boxes. The rest are subdivided and searched again, with one join per level. Each box
has a bounded number of children, so the cost scales with the number of points, not its square.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugehouse.functions.geo import arc_length, to_cartesian, distance_m
from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.sources.scratch import materialize

AXES = ("x", "y", "z")
PARTS_PER_AXIS = 4
MAX_LEAF_POINTS = 32

# Added to the distance limit when selecting cells, because distances are rounded to whole metres.
_ROUNDING_M = 1
# Subtracted from lower bounds to allow for floating-point error.
_TOLERANCE_M = 1e-5


def find_nearest_within(
    query_points: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    limit_m: int,
) -> DataFrame:
    """Find each query point's nearest candidate with matching `group_cols` within `limit_m` metres.

    Both inputs have `id`, `latitude`, `longitude` and the group columns. Distances are rounded to
    whole metres first, and ties are broken by smallest id. The result has the group columns, `id`,
    `nearest_id` and `distance_m`. Query points with no candidate in range are omitted.
    """
    radius_m = limit_m + _ROUNDING_M
    cell_m = 2 * radius_m / PARTS_PER_AXIS
    query_key = [*group_cols, "id"]
    points = materialize(
        _assign_grid_cells(_with_cartesian_coordinates(candidates, group_cols), cell_m)
    )
    searches = _explode_nearby_blocks(
        _with_cartesian_coordinates(query_points, group_cols),
        "xyz",
        "xyz",
        radius_m,
        cell_m,
    ).selectExpr(
        *query_key,
        "place",
        "xyz",
        "parent",
        "CAST(NULL AS STRUCT<distance INT, id STRING>) AS best",
    )

    levels = []
    while True:
        boxes = _compute_bounding_boxes(points)
        level = materialize(
            _narrow_searches(searches.join(boxes, "parent"), query_key, limit_m)
        )
        levels.append(level.where("best IS NOT NULL").selectExpr(*query_key, "best"))
        searches = level.selectExpr(
            *query_key, "place", "xyz", "explode(open) AS parent", "best"
        )
        if searches.isEmpty():
            break
        points = materialize(
            _split_boxes(points, boxes, searches.selectExpr("parent AS box"))
        )

    return aggregate(union_by_name(levels), query_key, best="min(best)").selectExpr(
        *query_key, "best.id AS nearest_id", "best.distance AS distance_m"
    )


def _narrow_searches(
    query_boxes: DataFrame, query_key: list[str], limit_m: int
) -> DataFrame:
    """Return each query point's `best` match so far and the `open` boxes that could improve it."""
    match_expr = f"IF(distance <= {limit_m}, struct(distance, lead.id), NULL)"
    candidates = query_boxes.selectExpr(
        "*",
        f"{_distance_lower_bound('xyz', 'xyz', 'low', 'high')} AS bound",
        f"{distance_m('place', 'lead')} AS distance",
    ).where(f"bound <= coalesce(best.distance, {limit_m})")
    best_case_expr = "struct(struct(bound AS distance, lead.id) AS at_best, box)"
    return aggregate(
        candidates,
        query_key,
        place="first(place)",
        xyz="first(xyz)",
        best=f"min(least(best, {match_expr}))",
        divisible=f"collect_list({best_case_expr}) FILTER (WHERE low <> high)",
    ).selectExpr(
        "* EXCEPT (divisible)",
        "filter(divisible, part -> best IS NULL OR part.at_best < best).box AS open",
    )


def build_proximity_links(positions: DataFrame, limit_m: int) -> DataFrame:
    """Build edges `a`-`b` with the same connected components as all pairs within `limit_m` metres.

    `positions` has `id`, `latitude` and `longitude`; an id may have several positions. Distances
    are rounded to whole metres. Cells are small enough that all their points are within the limit
    of each other, so each point only needs an edge to its cell's representative. Two cells are
    linked as soon as one pair of their points is found to be within the limit.
    """
    diagonal_m = 0.99 * (limit_m + 0.5)
    cell_m = diagonal_m / math.sqrt(3)
    points = materialize(
        _assign_grid_cells(_with_cartesian_coordinates(positions, []), cell_m)
    )
    boxes = materialize(_compute_bounding_boxes(points))
    links = [points.join(boxes, "box").selectExpr("place.id AS a", "lead.id AS b")]
    pairs = (
        _explode_nearby_blocks(
            boxes.drop("parent"), "low", "high", limit_m + _ROUNDING_M, cell_m
        )
        .selectExpr("parent", "struct(box, low, high, lead) AS one")
        .join(
            boxes.selectExpr("parent", "struct(box, low, high, lead) AS other"),
            "parent",
        )
        .where("one.lead.id < other.lead.id")
        .selectExpr("one.lead.id AS a", "other.lead.id AS b", "one", "other")
    )

    while True:
        level = materialize(_filter_box_pairs(pairs, limit_m))
        linked = level.where("close").selectExpr("a", "b")
        links.append(linked)
        unresolved = level.join(linked, ["a", "b"], "left_anti")
        if unresolved.isEmpty():
            return union_by_name(links)
        boxes_to_split = unresolved.selectExpr(
            "explode(array(one_box, other_box)) AS box"
        )
        points = materialize(_split_boxes(points, boxes, boxes_to_split))
        boxes = materialize(_compute_bounding_boxes(points))
        pairs = unresolved.drop("close")
        for side in ("one", "other"):
            child_exprs = (
                f"parent AS {side}_box",
                f"struct(box, low, high, lead) AS {side}",
            )
            pairs = pairs.join(boxes.selectExpr(*child_exprs), f"{side}_box")


def _filter_box_pairs(pairs: DataFrame, limit_m: int) -> DataFrame:
    """Keep box pairs whose representatives are in range (`close`) or whose other points may be."""
    lower_bound = _distance_lower_bound(
        "one.low", "one.high", "other.low", "other.high"
    )
    return (
        pairs.where(f"{lower_bound} <= {limit_m}")
        .selectExpr(
            "*", f"{distance_m('one.lead', 'other.lead')} <= {limit_m} AS close"
        )
        .where("close OR one.low <> one.high OR other.low <> other.high")
        .selectExpr("a", "b", "one.box AS one_box", "other.box AS other_box", "close")
    )


def _with_cartesian_coordinates(
    positions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    xyz = ", ".join(
        f"{sql} AS {axis}"
        for axis, sql in to_cartesian("latitude", "longitude").items()
    )
    grid = f"to_json(struct({', '.join(group_cols)}))" if group_cols else "''"
    return positions.selectExpr(
        *group_cols,
        "id",
        f"{grid} AS grid",
        "struct(id, latitude, longitude) AS place",
        f"struct({xyz}) AS xyz",
    )


def _assign_grid_cells(points: DataFrame, cell_m: float) -> DataFrame:
    """Assign each point an initial grid cell (`box`) and an enclosing block of cells (`parent`)."""

    def grid_key_expr(side_m: float) -> str:
        indexes = ", ".join(f"floor(xyz.{axis} / {side_m}D)" for axis in AXES)
        return f"concat_ws(',', grid, {indexes})"

    return points.selectExpr(
        "grid",
        "place",
        "xyz",
        f"{grid_key_expr(cell_m * PARTS_PER_AXIS)} AS parent",
        f"{grid_key_expr(cell_m)} AS box",
    )


def _explode_nearby_blocks(
    df: DataFrame, low: str, high: str, radius_m: float, cell_m: float
) -> DataFrame:
    """Explode each row into one row per block (`parent`) within `radius_m` of its bounds."""
    block_m = cell_m * PARTS_PER_AXIS
    exploded = df
    for axis in AXES:
        first = f"floor(({low}.{axis} - {radius_m}) / {block_m}D)"
        last = f"floor(({high}.{axis} + {radius_m}) / {block_m}D)"
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS block_{axis}"
        )
    indexes = ", ".join(f"block_{axis}" for axis in AXES)
    return exploded.selectExpr(
        *df.columns, f"concat_ws(',', grid, {indexes}) AS parent"
    )


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    def corner_expr(agg_func: str) -> str:
        return (
            f"struct({', '.join(f'{agg_func}(xyz.{axis}) AS {axis}' for axis in AXES)})"
        )

    return aggregate(
        points,
        ["grid", "parent", "box"],
        points="count(*)",
        low=corner_expr("min"),
        high=corner_expr("max"),
        lead="min(place)",
    )


def _split_boxes(
    points: DataFrame, boxes: DataFrame, boxes_to_split: DataFrame
) -> DataFrame:
    """Reassign the given boxes' points to child boxes: one per position if few, else sub-cubes."""
    max_extent = f"greatest({', '.join(f'high.{axis} - low.{axis}' for axis in AXES)})"
    position = ", ".join(f"xyz.{axis}" for axis in AXES)
    cube_indexes = ", ".join(
        f"least(floor(try_divide(xyz.{axis} - low.{axis}, {max_extent}) * {PARTS_PER_AXIS}), "
        f"{PARTS_PER_AXIS - 1})"
        for axis in AXES
    )
    bounds = boxes.join(boxes_to_split.distinct(), "box").selectExpr(
        "box", "points", "low", "high"
    )
    return points.join(prepare_for_skew_join(bounds), "box").selectExpr(
        "grid",
        "place",
        "xyz",
        "box AS parent",
        f"""IF(points <= {MAX_LEAF_POINTS} OR low = high,
            concat_ws('/', box, {position}), concat_ws('/', box, {cube_indexes})) AS box""",
    )


def _distance_lower_bound(low: str, high: str, other_low: str, other_high: str) -> str:
    """Return SQL for a lower bound on the distance between two bounding boxes, in whole metres."""
    sum_squares = " + ".join(
        f"pow(greatest({other_low}.{axis} - {high}.{axis}, {low}.{axis} - {other_high}.{axis}, "
        "0D), 2)"
        for axis in AXES
    )
    return f"CAST(floor({arc_length(f'sqrt({sum_squares})')} - {_TOLERANCE_M} + 0.5) AS INT)"
