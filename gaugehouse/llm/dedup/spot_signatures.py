"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stopwords are frequent in prose but rare in menus and ads, so each one anchors a signature: the
stopword plus a chain of the content words after it. A text's fingerprint is the set of its
signatures, with repeats numbered to preserve their counts. Fingerprints are compared by Jaccard
similarity.

Sets of very different lengths cannot be similar. Lengths are partitioned so that a set can reach
the threshold only with sets in the same or an adjacent partition; other partitions are skipped.
"""

from base64 import b64encode
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import unicode
from gaugehouse.llm.arrays.hashing import combine_hashes, hash_strings
from gaugehouse.llm.arrays.ragged import Ragged, find_sorted_indices
from gaugehouse.llm.arrays.words import hash_words
from gaugehouse.llm.dedup.set_join import SetSimilarity, similarity_classes
from gaugehouse.llm.frames import join_summary
from gaugehouse.llm.workers import Columns, make_slice_udf, to_utf8
from gaugehouse.operators.columns import aggregate
from gaugehouse.sources.scratch import materialize

# Articles, auxiliaries, prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be by for from had has have in is it not of on that the this to was were with
    als auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von war zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sont sur un une
    al como con del el es las lo los no para por se son su una y
    """.split())
# Keeps rounding errors from pruning a pair that lies exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs(SetSimilarity):
    """Set similarity over spot signatures, each an anchor word plus a chain of content words.

    A chain takes every `spot_distance`-th content word after an anchor, up to `chain_length` words,
    and may be truncated at the end of the text. Words are lowercased runs of letters and digits,
    and content words are those not in `anchors`. To cover lists as well, every word acts as an
    anchor after `max_gap` words without one, and in texts that yield no chain. A text that still
    has no chain, such as the empty text, uses its own hash as its only signature.
    `threshold` is the minimum similarity at which `match_fingerprints` links two documents.
    """

    anchors: frozenset[str] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1
    max_gap: int = 12
    threshold: float = 0.8

    @cached_property
    def _anchor_hashes(self) -> np.ndarray:
        return np.sort(hash_strings(Ragged.of_strings(list(self.anchors))))

    def sets(self, texts: Ragged) -> Ragged:
        code_points = unicode.decode_utf8(texts)
        folded = code_points.holding(
            unicode.folding(keep_numbers=True).take(code_points.values)
        )
        words = hash_words(unicode.encode_utf8(folded))
        is_anchor = find_sorted_indices(self._anchor_hashes, words.values) >= 0
        exceeds_gap = (
            np.minimum(_distance_since_mark(is_anchor), words.positions + 1)
            > self.max_gap
        )
        signatures = self._chains(words, is_anchor | exceeds_gap, ~is_anchor)
        if (is_empty := signatures.lengths == 0).any():
            fallback_words = words.take(is_empty)
            all_true = np.ones(len(fallback_words.values), bool)
            signatures = signatures.replacing(
                is_empty, self._chains(fallback_words, all_true, all_true)
            )
        if (is_empty := signatures.lengths == 0).any():
            text_hashes = hash_strings(texts.take(is_empty))
            signatures = signatures.replacing(
                is_empty, Ragged(text_hashes, np.arange(len(text_hashes) + 1))
            )
        signatures = signatures.sorted()
        numbered = combine_hashes(
            [
                signatures.values,
                _distance_since_mark(signatures.changes()).view(np.uint64),
            ]
        )
        return signatures.holding(numbered.astype("<i4")).sets()

    def sketches(self, sets: Ragged) -> Ragged:
        return sets

    def buckets(self, nodes: DataFrame) -> DataFrame:
        """Build an inverted index per length partition, using prefix filtering.

        Only each set's rarest signatures are indexed, since two sets that reach the threshold must
        share one of them. Each set is also indexed in the next partition to match longer sets.
        """
        postings = nodes.selectExpr("node", "size", "explode(sketch) AS signature")
        counts = materialize(aggregate(postings, ["signature"], holders="count(*)"))
        rank_expr = "row_number() OVER (PARTITION BY node ORDER BY holders, signature)"
        ranked = join_summary(
            postings, counts, "signature", row_count="holders", spread_by=["node"]
        ).selectExpr("*", f"{rank_expr} AS place")
        prefix_filter = (
            f"place <= size - ceil(size * {self.threshold}D - {_EPSILON}D) + 1"
        )
        partition = _length_partition("size", self.threshold)
        buckets_expr = f"array(xxhash64(signature, {partition}), xxhash64(signature, {partition} + 1))"
        return ranked.where(f"holders > 1 AND {prefix_filter}").selectExpr(
            "node", f"explode({buckets_expr}) AS bucket"
        )

    def _chains(
        self, words: Ragged, is_anchor: np.ndarray, is_content: np.ndarray
    ) -> Ragged:
        anchors = words.where(is_anchor)
        content = words.where(is_content)
        base_index = np.cumsum(is_content)[is_anchor] - 1
        text_end = anchors.spread(content.offsets[1:])
        indices = [
            base_index + (step + 1) * self.spot_distance
            for step in range(self.chain_length)
        ]
        padded_content = np.append(content.values, np.uint64(0))
        chain_words = (
            padded_content[np.where(index < text_end, index, -1)] for index in indices
        )
        return anchors.holding(combine_hashes([anchors.values, *chain_words])).where(
            indices[0] < text_end
        )


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str], method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Add a fingerprint column for each entry in `columns` (output name to text column).

    A fingerprint is a struct of `signatures` (32-bit hashes in ascending order) and `encoded`
    (the same hashes as Base64). Identical texts have identical fingerprints in any corpus.
    """

    def compute_fingerprints(texts: Ragged) -> Columns:
        sets = method.sets(texts)
        return {
            "signatures": sets.to_list(),
            "encoded": [b64encode(members) for members in sets],
        }

    fingerprint_udf = make_slice_udf(
        df.sparkSession, compute_fingerprints, "signatures array<int>, encoded string"
    )
    return df.withColumns(
        {name: fingerprint_udf(to_utf8(text_col)) for name, text_col in columns.items()}
    )


def jaccard_similarity(
    left_col: str, right_col: str, min_similarity: float = 0.1
) -> Column:
    """Return the Jaccard similarity of two fingerprint columns, or 0 if below `min_similarity`.

    `min_similarity` must be positive. The intersection is skipped when the set lengths alone rule
    out reaching it.
    """
    left = f"{left_col}.signatures"
    right = f"{right_col}.signatures"
    partitions = [
        _length_partition(f"size({signatures})", min_similarity)
        for signatures in (left, right)
    ]
    similarity = f"shared / (size({left}) + size({right}) - shared)"
    return F.expr(
        f"""CASE WHEN abs({partitions[0]} - {partitions[1]}) > 1 THEN 0D ELSE transform(
            array(size(array_intersect({left}, {right}))),
            shared -> IF({similarity} >= {min_similarity}D, {similarity}, 0D)
        )[0] END"""
    )


def match_fingerprints(docs: DataFrame, method: SpotSigs = SpotSigs()) -> DataFrame:
    """Cluster documents with an exact similarity join on fingerprints; see `similarity_classes`."""
    return similarity_classes(docs, method)


def _distance_since_mark(mask: np.ndarray) -> np.ndarray:
    """Return each index's distance from the most recent True, or from index -1 if there is none."""
    indices = np.arange(len(mask))
    return indices - np.maximum.accumulate(np.where(mask, indices, -1))


def _length_partition(length_expr: str, threshold: float) -> str:
    """Return SQL for a length's partition. Boundaries grow by a factor of 1 / `threshold`."""
    return f"floor(ln({length_expr}) / {_EPSILON - log(threshold)!r}D)"
