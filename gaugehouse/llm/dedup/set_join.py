"""A Jaccard self-join over documents represented as sets, without ever emitting pairs.

1. Documents with identical sets collapse into one node, so exact duplicates add no comparisons.
2. A caller-supplied method assigns the nodes to buckets, so that similar nodes share a bucket.
3. A bucket's smallest node is its leader, and buckets with the same leader form a candidate group.
   Near-duplicates share most of their buckets but only a few groups, so their texts are shuffled a
   few times rather than once per bucket.
4. A large group is split into blocks of bounded size. Each pair of blocks is a tile, processed
   independently by comparing its full sets with a matrix product. A link between two nodes counts
   only in the first group they share. A tile returns one row per linked node: its link count and
   the smallest node it can reach (`relative`).
5. The connected components over these rows are the similarity classes.

A passage shared by many dissimilar documents can produce an oversized group. Set members in such
groups are therefore counted first, and a node is pruned if too many of its members are unique.

Counting links in a large group of distinct near-duplicates takes quadratic work, spread evenly over
tiles. Computing only the classes avoids this: a first pass within each block merges most of the
group, and nodes already in the same class (`settled`) need not be compared with each other.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.frames import join_summary
from gaugehouse.llm.workers import (
    Columns,
    summarize_partitions,
    to_utf8,
    with_computed_columns,
)
from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.components import component_roots
from gaugehouse.sources.scratch import materialize

BLOCK_MEMBERS = 300_000
# Adding a fixed overhead to each node's set size also bounds the number of nodes per block.
_WEIGHT_EXPR = "size + 300"
_MATRIX_CELLS = 2**21
# Up to this many blocks, comparing a group directly is cheaper than counting its set members.
_FEW_BLOCKS = 4


class SetSimilarity(ABC):
    """Strategy for converting texts to sets and finding candidates that may reach `threshold`."""

    threshold: float

    @abstractmethod
    def sets(self, texts: Ragged) -> Ragged:
        """Return each text's set members in ascending order. Sets must be non-empty."""

    @abstractmethod
    def sketches(self, sets: Ragged) -> Ragged:
        """Return each set's sketch as signed integers, for use by `buckets`."""

    @abstractmethod
    def buckets(self, nodes: DataFrame) -> DataFrame:
        """Map rows of `node`, `size` and `sketch` to rows of `node` and `bucket`."""


def similarity_classes(
    docs: DataFrame,
    method: SetSimilarity,
    *,
    count_links: bool = True,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return one row per document with `doc_id`, `class_id`, `n_links` and `n_copies`.

    Two documents are linked if the Jaccard similarity of their sets is at least the threshold.
    `n_links` is the number of linked documents, and `n_copies` is how many of those have an
    identical set. `class_id` is the smallest id in the document's connected component. If
    `count_links` is false, `n_links` is omitted and the classes are unchanged.

    Rows with a null id are excluded. Rows that share an id are treated as one document; if their
    texts differ, the text with the largest hash is used.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        "doc_id", to_utf8("text").alias("text")
    )
    texts = texts.selectExpr(
        "CAST(doc_id AS BIGINT)", "text", "xxhash64(text) AS version"
    )
    sketches = materialize(_compute_sketches(texts, method))
    nodes = materialize(
        aggregate(
            sketches,
            ["digest"],
            node="min(doc_id)",
            copies="count(*)",
            size="any_value(size)",
            sketch="any_value(sketch)",
        )
    )
    candidates = _assign_candidate_groups(nodes, method.buckets(nodes))
    matches = _verify_candidates(candidates, texts, method, count_links, block_members)
    linked_nodes = aggregate(matches, ["node"], links="sum(links)").join(
        _find_roots(matches), "node", "left"
    )
    classes = materialize(
        nodes.join(linked_nodes, "node", "left").selectExpr(
            "digest",
            "copies",
            "coalesce(root, node) AS class_id",
            "coalesce(links, 0) AS links",
        )
    )
    doc_digests = sketches.select("doc_id", "digest")
    link_exprs = ["links + copies - 1 AS n_links"] if count_links else []
    doc_classes = join_summary(
        doc_digests, classes, "digest", row_count="copies", spread_by=["doc_id"]
    )
    return doc_classes.selectExpr(
        "doc_id", "class_id", *link_exprs, "copies - 1 AS n_copies"
    )


def count_overlaps(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    order = np.argsort(sets.values)
    _, counts = np.unique(sets.values[order], return_counts=True)
    postings = Ragged.of_lengths(sets.owners[order], counts)
    shared_indices = np.flatnonzero(counts > 1)

    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    batch_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, len(shared_indices), batch_size):
        batch = postings.take(shared_indices[start : start + batch_size])
        incidence = np.zeros((len(batch), len(sets)), np.float32)
        incidence[batch.owners, batch.values] = 1
        overlaps += (incidence.T @ incidence).astype(np.int32)
    return overlaps


def _compute_sketches(texts: DataFrame, method: SetSimilarity) -> DataFrame:
    """Return one row per `doc_id` with the `digest`, `size` and `sketch` of its set."""

    def sketch_slice(slice_texts: Ragged) -> Columns:
        sets = method.sets(slice_texts)
        return {
            "digest": [xxhash.xxh3_128_digest(members) for members in sets],
            "size": sets.lengths,
            "sketch": method.sketches(sets).to_list(),
        }

    schema = "digest binary, size long, sketch array<long>"
    sketches = with_computed_columns(texts, sketch_slice, schema, texts["text"])
    deduplicated = aggregate(
        sketches, ["doc_id"], chosen="max_by(struct(digest, size, sketch), version)"
    )
    return deduplicated.select("doc_id", "chosen.*")


def _assign_candidate_groups(nodes: DataFrame, node_buckets: DataFrame) -> DataFrame:
    """Return one row per node and candidate group, with the leaders of its `earlier` groups."""
    buckets = aggregate(
        node_buckets, ["bucket"], leader="min(node)", members="count(*)"
    )
    shared_buckets = materialize(buckets.where("members > 1"))
    with_leaders = join_summary(
        node_buckets, shared_buckets, "bucket", row_count="members", spread_by=["node"]
    )
    node_groups = aggregate(
        with_leaders, ["node"], leaders="sort_array(collect_set(leader))"
    )
    candidates = materialize(
        node_groups.join(nodes.select("node", "copies", "size"), "node")
    )
    return candidates.selectExpr(
        "*", "posexplode(leaders) AS (place, leader)"
    ).selectExpr(
        "node", "copies", "size", "leader", "slice(leaders, 1, place) AS earlier"
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    method: SetSimilarity,
    count_links: bool,
    block_members: int,
) -> DataFrame:
    """Compare the candidates' full sets and return `node`, `relative` and `links` per tile."""
    candidate_texts = texts.withColumnRenamed("doc_id", "node").join(
        candidates, "node", "left_semi"
    )
    node_texts = materialize(
        aggregate(candidate_texts, ["node"], text="max_by(text, version)")
    )

    def compare_tiles(assignments: DataFrame, tiles_expr: str) -> DataFrame:
        tiles = assignments.join(node_texts, "node").selectExpr(
            *("leader", "block", "node", "copies", "earlier", "text"),
            f"inline({tiles_expr}) AS (low, high)",
        )
        return materialize(
            tiles.groupBy("leader", "low", "high").applyInArrow(
                lambda tile: _compare(tile, method),
                "node long, relative long, links long",
            )
        )

    assignments, first_pass = (
        _assign_blocks(candidates.selectExpr("*", "false AS settled"), block_members),
        [],
    )
    if not assignments.where(f"partners > {_FEW_BLOCKS}").isEmpty():
        candidates = materialize(
            _prune_isolated_nodes(assignments, node_texts, method).select(
                candidates.columns
            )
        )
        assignments = _assign_blocks(
            candidates.selectExpr("*", "false AS settled"), block_members
        )
    large_groups = assignments.where("partners > 1").withColumn(
        "earlier", F.expr("slice(earlier, 1, 0)")
    )
    if not (count_links or large_groups.isEmpty()):
        # Replicate the group's smallest node to every block to connect the blocks.
        blocks_expr = "IF(node = least_node, sequence(0, partners - 1), array(block))"
        first_pass = [
            compare_tiles(
                large_groups,
                f"transform({blocks_expr}, own -> (own AS low, own AS high))",
            )
        ]
        assignments = _assign_blocks(
            _mark_largest_classes(candidates, _find_roots(*first_pass), block_members),
            block_members,
        )
    pairs_expr = "transform(sequence(0, partners - 1), x -> (least(block, x), greatest(block, x)))"
    return union_by_name(
        [*first_pass, compare_tiles(assignments.where("partners > 0"), pairs_expr)]
    )


def _prune_isolated_nodes(
    assignments: DataFrame, node_texts: DataFrame, method: SetSimilarity
) -> DataFrame:
    """Drop candidates in oversized groups that share too few set members to reach the threshold."""

    def emit_postings(batches: Iterator[tuple]) -> Iterator[Columns]:
        for texts, nodes in batches:
            sets = method.sets(texts)
            yield {
                "member": sets.values.astype(np.int64),
                "node": sets.spread(nodes.to_numpy()),
            }

    is_oversized = f"partners > {_FEW_BLOCKS}"
    candidate_texts = node_texts.join(
        assignments.where(is_oversized), "node", "left_semi"
    )
    postings = summarize_partitions(
        candidate_texts.select("text", "node"), emit_postings, "member long, node long"
    )
    member_counts = aggregate(
        postings, ["member"], holders="count(*)", node="min(node)"
    )
    unshared_counts = aggregate(
        member_counts.where("holders = 1"), ["node"], unshared="count(*)"
    )
    return assignments.join(unshared_counts, "node", "left").where(
        f"NOT {is_oversized} OR (size - coalesce(unshared, 0)) / size >= {method.threshold!r}D"
    )


def _assign_blocks(candidates: DataFrame, block_members: int) -> DataFrame:
    """Add each candidate's `block` and `partners`, the number of leading blocks to compare it with.

    Unsettled blocks come first and are compared with all blocks. Settled blocks are compared only
    with unsettled ones.
    """

    def block_count_expr(condition: str) -> str:
        return f"least(count_if({condition}), ceil(sum(IF({condition}, {_WEIGHT_EXPR}, 0)) / {block_members}))"

    group_summary = aggregate(
        candidates,
        ["leader"],
        members="count(*)",
        least_node="min(node)",
        open_blocks=block_count_expr("NOT settled"),
        settled_blocks=block_count_expr("settled"),
    )
    hash_expr = "xxhash64(node, leader)"
    return _join_group_summary(candidates, group_summary).selectExpr(
        *candidates.columns,
        "least_node",
        f"""IF(settled, open_blocks + pmod({hash_expr}, settled_blocks), pmod({hash_expr}, open_blocks))
            AS block""",
        "open_blocks + IF(settled, 0, settled_blocks) AS partners",
    )


def _mark_largest_classes(
    candidates: DataFrame, roots: DataFrame, block_members: int
) -> DataFrame:
    """Mark each group's current largest class by weight as `settled` if it exceeds one block."""
    with_roots = candidates.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    classes = aggregate(
        with_roots,
        ["leader", "root"],
        members="count(*)",
        weight=f"sum({_WEIGHT_EXPR})",
    )
    group_summary = aggregate(
        classes, ["leader"], members="sum(members)", top="max(struct(weight, root))"
    )
    return _join_group_summary(with_roots, group_summary).selectExpr(
        *candidates.columns,
        f"root = top.root AND top.weight > {block_members} AS settled",
    )


def _join_group_summary(candidates: DataFrame, group_summary: DataFrame) -> DataFrame:
    materialized = materialize(group_summary)
    return join_summary(
        candidates, materialized, "leader", row_count="members", spread_by=["node"]
    )


def _find_roots(found: DataFrame) -> DataFrame:
    return component_roots(found.selectExpr("node AS a", "relative AS b"))


def _compare(tile: pa.Table, method: SetSimilarity) -> pa.Table:
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    linked = count_overlaps(Ragged.from_list(tile["earlier"].combine_chunks())) == 0
    sides = nodes if tile["low"][0] == tile["high"][0] else blocks
    linked &= sides[:, None] != sides
    if linked.any():
        sets = method.sets(Ragged.from_binary(tile["text"].combine_chunks()))
        overlaps = count_overlaps(sets)
        linked &= (
            overlaps / (sets.lengths[:, None] + sets.lengths - overlaps)
            >= method.threshold
        )
    link_counts = linked @ tile["copies"].to_numpy()
    result = pa.table(
        {
            "node": nodes,
            "relative": _min_reachable_nodes(nodes, linked),
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _min_reachable_nodes(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in the tile, using breadth-first search."""
    min_reachable = nodes.copy()
    unvisited = linked.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_reachable[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unvisited)
    return min_reachable
