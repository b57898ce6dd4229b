"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with the longest path. Each step is a per-node minimum and a
salted join, so a node's neighbours are never collected into a single task.
"""

from pyspark.sql import DataFrame

from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.skew import salted_join
from gaugehouse.sources.scratch import materialize


def component_roots(pairs_df: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to `root`, its component's smallest node.

    Root nodes and isolated nodes are omitted.
    """
    edges_df = materialize(
        pairs_df.where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.selectExpr("high AS node", "low AS root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = salted_join(
        edges_df, min_neighbours_df, "low", "left", spread_by="high"
    )
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = salted_join(
        edges_df, _min_neighbours(edges_df), "high", spread_by="low"
    )
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate(edges_df, ["high"], least="min(low)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = aggregate(
        endpoints_df, ["node"], unsettled="bool_or(is_high) AND count(*) > 1"
    )
    return nodes_df.where("unsettled").isEmpty()
