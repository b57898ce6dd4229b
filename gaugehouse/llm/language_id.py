"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugehouse.llm.arrays import unicode
from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.frames import count_docs_by_language
from gaugehouse.llm.workers import (
    Columns,
    summarize_partitions,
    to_utf8,
    with_computed_columns,
)
from gaugehouse.operators.columns import aggregate

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
BUCKETS = 2**BUCKET_BITS
# A prime near 2**32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """A log prior per language, and a matrix of log probabilities by language and bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Ragged) -> Columns:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        code_points = unicode.decode_utf8(texts)
        buckets, counts = ngram_counts(code_points)
        log_likelihoods = [
            buckets.holding(log_probs.take(buckets.values) * counts).sums(np.float64)
            for log_probs in self.log_probabilities
        ]
        log_joint = np.column_stack(log_likelihoods) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        has_letter = code_points.count(unicode.letters().take(code_points.values)) > 0
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, posterior, 0.0),
        }


def fit_language_model(docs: DataFrame, *, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model on the n-gram counts of all documents with a non-null `lang`.

    Each task emits one partial count per observed language and bucket, so neither the number of
    shuffle keys nor the model size (256 KiB per language) grows with the corpus.
    """
    docs_per_language = count_docs_by_language(docs)
    languages = tuple(docs_per_language)

    def count_ngrams(batches: Iterator[tuple]) -> Iterator[Columns]:
        totals = np.zeros(len(languages) * BUCKETS, np.int64)
        for texts, labels in batches:
            language_indices = pc.index_in(
                labels, pa.array(languages, labels.type)
            ).to_numpy()
            buckets, counts = ngram_counts(unicode.decode_utf8(texts))
            np.add.at(
                totals,
                buckets.spread(language_indices * BUCKETS) + buckets.values,
                counts,
            )
        cells = np.flatnonzero(totals)
        yield {"cell": cells, "ngrams": totals[cells]}

    labelled_df = docs.where("lang IS NOT NULL").select(
        to_utf8("text").alias("text"), "lang"
    )
    partial_counts_df = summarize_partitions(
        labelled_df, count_ngrams, "cell int, ngrams long"
    )
    total_counts = aggregate(
        partial_counts_df, ["cell"], ngrams="sum(ngrams)"
    ).toArrow()
    matrix = np.zeros((len(languages), BUCKETS), np.float32)
    matrix.flat[total_counts["cell"].to_numpy()] = total_counts["ngrams"].to_numpy()
    matrix += smoothing
    matrix /= matrix.sum(axis=1, keepdims=True)
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), np.log(matrix)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using only `text`.

    The result is `und` with a score of 0 if the text has no letters or the model has no languages.
    Ties are broken alphabetically.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        schema,
        to_utf8("text"),
    )


def ngram_counts(code_points: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return sparse n-gram counts for a batch: each text's hash buckets and the count in each.

    Texts are normalized to lowercase words, separated and surrounded by single spaces.
    """
    folded = code_points.holding(
        unicode.folding(keep_numbers=False).take(code_points.values)
    )
    padded = folded.padded(unicode.SPACE, before=1, after=1)
    normalized = padded.where((padded.values != unicode.SPACE) | padded.changes())

    # A cell index stores its row in the high bits. N-grams that overrun a text go to a sentinel row.
    row_bounds = np.arange(len(code_points) + 1, dtype=np.uint32) << BUCKET_BITS
    row_bits = normalized.spread(row_bounds[:-1])
    hashes = np.zeros(len(row_bits), np.uint32)
    cells = np.empty((MAX_NGRAM_LENGTH, len(row_bits)), np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes += np.roll(normalized.values, -shift)
        hashes *= _MULTIPLIER
        cells[shift] = row_bits | hashes >> (32 - BUCKET_BITS)
        row_bits[np.maximum(normalized.lasts - shift, normalized.firsts)] = row_bounds[
            -1
        ]

    unique_cells, counts = np.unique(cells, return_counts=True)
    offsets = np.searchsorted(unique_cells, row_bounds)
    buckets = (unique_cells[: offsets[-1]] & BUCKETS - 1).astype(np.intp)
    return Ragged(buckets, offsets), counts[: offsets[-1]]
