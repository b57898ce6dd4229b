"""Jaccard join on word n-grams: MinHash LSH generates candidates, verified on the full sets."""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, log1p

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.arrays.hashing import combine_hashes, hash_windows, mix64
from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.arrays.words import hash_words
from gaugehouse.llm.dedup.set_join import SetSimilarity, similarity_classes
from gaugehouse.llm.workers import unused_column_name, to_utf8


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the (bands, rows) that detect a pair at the threshold with probability `recall`.

    More rows per band give fewer false positives but require more bands, so this picks the largest
    row count that fits within `max_hashes`.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        collision_prob = threshold**rows
        if 1 - (1 - collision_prob) ** (max_hashes // rows) >= recall:
            return (
                ceil(log1p(-recall) / log1p(-collision_prob))
                if collision_prob < 1
                else 1
            ), rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


@dataclass(frozen=True)
class MinHashBanding(SetSimilarity):
    """MinHash LSH over shingles of `ngram` consecutive words, without text normalization.

    A text with fewer words forms a single n-gram, so all texts with no words are duplicates.
    `recall` applies at the threshold and is higher above it. The defaults give 24 bands of 5 rows.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128

    def __post_init__(self):
        choose_banding(self.threshold, self.recall, self.max_hashes)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers of shape (rows, bands). Each one permutes the 32-bit hash space."""
        bands, rows = choose_banding(self.threshold, self.recall, self.max_hashes)
        random_values = mix64(np.arange(rows * bands, dtype=np.uint64)).astype(
            np.uint32
        )
        return (random_values | 1).reshape(rows, bands)

    def sets(self, texts: Ragged) -> Ragged:
        return hash_windows(hash_words(texts), self.ngram).sets()

    def sketches(self, sets: Ragged) -> Ragged:
        rows, bands = self._multipliers.shape
        ngram_hashes = sets.values.astype(np.uint32)
        permuted = np.empty_like(ngram_hashes)
        minhashes = np.empty((rows, len(sets), bands), np.uint64)
        for (row, band), multiplier in np.ndenumerate(self._multipliers):
            np.multiply(ngram_hashes, multiplier, out=permuted)
            minhashes[row, :, band] = np.minimum.reduceat(permuted, sets.starts)
        band_hashes = combine_hashes([np.arange(bands, dtype=np.uint64), *minhashes])
        return Ragged.of_lengths(
            band_hashes.view(np.int64).ravel(), np.full(len(sets), bands)
        )

    def buckets(self, nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr("node", "explode(sketch) AS bucket")


def jaccard_join(
    docs: DataFrame,
    method: MinHashBanding = MinHashBanding(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Return each document's near-duplicate class and link count; see `similarity_classes`."""
    return similarity_classes(docs, method, count_links=count_links)


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each class, with all its columns.

    Rows that share an id are reduced to one row with the text that the join compared. Rows with a
    null id were not compared and are all kept.
    """
    representatives = docs.join(
        classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi"
    )
    rank_col = unused_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(F.xxhash64(to_utf8("text")).desc())
    deduplicated = representatives.withColumn(
        rank_col, F.row_number().over(window)
    ).where(f"{rank_col} = 1")
    return docs.where("doc_id IS NULL").unionByName(deduplicated.drop(rank_col))
