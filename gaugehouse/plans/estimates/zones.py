"""Temperature zones: k-means over each station's mean minimum and mean maximum."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.columns import aggregate
from gaugehouse.plans.climate.readings import temperature_readings
from gaugehouse.sources.scratch import materialize

ZONES = 5
# Once no centre moves further than this, no station is nearer to another by more than twice it.
SETTLED_DEGREES = 0.02
# A split that leaves more of the scatter than this may be a poor local optimum; others are tried.
GOOD_ENOUGH_SCATTER = 0.2
MAX_STARTS = 6
MAX_PASSES = 200

_SCATTER = "(var_pop(avg_tmin) + var_pop(avg_tmax)) * count(*)"

Point = tuple[float, float]


@dataclass(frozen=True)
class _Split:
    """Stations belong to the nearest of `anchors`; `centres` are the means of those groups."""

    anchors: list[Point]
    centres: list[Point]
    scatter: float


def climate_zones(facts: DataFrame, zones: int = ZONES, seed: int = 0) -> DataFrame:
    """The zone of each station with both temperatures, numbered from the coldest maximum.

    No zone is empty; there are fewer than `zones` only if there are fewer distinct points.
    """
    points = materialize(
        aggregate(
            temperature_readings(facts),
            ["station_id"],
            avg_tmin="avg(measurement) FILTER (WHERE measurement_type_id = 'TMIN')",
            avg_tmax="avg(measurement) FILTER (WHERE measurement_type_id = 'TMAX')",
        ).where("avg_tmin IS NOT NULL AND avg_tmax IS NOT NULL")
    )
    total = points.selectExpr(_SCATTER).first()[0]
    if total is None:
        own_centre = "avg_tmin AS centre_tmin", "avg_tmax AS centre_tmax"
        return points.selectExpr("*", "1 AS zone", *own_centre)

    splits = []
    for start in range(MAX_STARTS):
        # MLlib cannot fit a single distinct point; any anchor will move onto it.
        anchors = (
            _kmeans_centres(points, zones, seed + start) if total else [(0.0, 0.0)]
        )
        splits.append(_settle(points, anchors, zones))
        if splits[-1].scatter <= GOOD_ENOUGH_SCATTER * total:
            break
    best = min(splits, key=lambda split: split.scatter)

    ranked = sorted(best.centres, key=lambda centre: centre[::-1])
    described = ", ".join(
        f"struct({ranked.index((tmin, tmax)) + 1} AS zone, {tmin}D AS centre_tmin, "
        f"{tmax}D AS centre_tmax)"
        for tmin, tmax in best.centres
    )
    own = f"array({described})[{_nearest(best.anchors)}] AS own"
    return points.selectExpr("*", own).selectExpr(*points.columns, "own.*")


def _kmeans_centres(points: DataFrame, zones: int, seed: int) -> list[Point]:
    features = points.select(
        array_to_vector(F.array("avg_tmin", "avg_tmax")).alias("features")
    )
    model = KMeans(k=zones, seed=seed, maxIter=MAX_PASSES, tol=SETTLED_DEGREES / 2).fit(
        features
    )
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _settle(points: DataFrame, anchors: list[Point], zones: int) -> _Split:
    """Go on from MLlib's centres until no zone is missing and the centres stand still."""
    for _ in range(MAX_PASSES):
        groups = aggregate(
            points,
            [f"{_nearest(anchors)} AS anchor"],
            centre=f"struct({_mean('avg_tmin')}, {_mean('avg_tmax')})",
            scatter=_SCATTER,
            least="min(struct(avg_tmin, avg_tmax))",
            greatest="max(struct(avg_tmin, avg_tmax))",
        ).collect()
        groups.sort(key=lambda group: group.anchor)
        centres = [tuple(group.centre) for group in groups]
        divisible = [group for group in groups if group.least != group.greatest]
        if len(centres) < zones and divisible:
            widest = max(divisible, key=lambda group: group.scatter)
            others = [tuple(group.centre) for group in groups if group is not widest]
            anchors = [tuple(widest.least), tuple(widest.greatest), *others]
        elif (
            len(centres) < len(anchors)
            or max(map(math.dist, anchors, centres)) > SETTLED_DEGREES
        ):
            anchors = centres
        else:
            return _Split(anchors, centres, sum(group.scatter for group in groups))
    raise ArithmeticError("the zones did not settle")


def _mean(column: str) -> str:
    """A mean that floating-point error cannot push out of its values' range."""
    return f"least(greatest(avg({column}), min({column})), max({column}))"


def _nearest(anchors: list[Point]) -> str:
    """The position of the anchor that is nearest to a station."""
    options = ", ".join(
        f"struct(hypot(avg_tmin - {tmin}D, avg_tmax - {tmax}D) AS distance, {index} AS anchor)"
        for index, (tmin, tmax) in enumerate(anchors)
    )
    return f"array_min(array({options})).anchor"
