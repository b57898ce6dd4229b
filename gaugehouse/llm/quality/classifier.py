"""Quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over transformed text statistics. Prose
forms a tight cluster while low-quality text deviates from it in many directions, so a linear
decision boundary cannot separate the classes but per-class covariances can.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.frames import bounded_sample
from gaugehouse.llm.quality.statistics import CharacterClass, TextStatistics
from gaugehouse.llm.workers import Columns, to_utf8, with_computed_columns
from gaugehouse.operators.columns import aggregate

THRESHOLD = 0.7
SHORT_WORD_BYTES = 3
# Pseudocounts added to each text's length to smooth the noisy ratios of very short texts.
_EXTRA_WORDS = 5
_EXTRA_CHARACTERS = 30


def features(texts: Ragged) -> np.ndarray:
    """Return a feature row per text: log sizes and square-root ratios, which are roughly normal."""
    stats = TextStatistics(texts)
    smoothed_words = stats.n_words + _EXTRA_WORDS
    smoothed_chars = stats.characters.sum(axis=1, keepdims=True) + _EXTRA_CHARACTERS
    sizes = [
        smoothed_words,
        (stats.word_chars + _EXTRA_CHARACTERS) / smoothed_words,
        (stats.n_distinct_words + _EXTRA_WORDS) / smoothed_words,
    ]
    ratios = [
        stats.hashes.count(stats.words.lengths <= SHORT_WORD_BYTES) / smoothed_words,
        stats.hashes.count(~stats.hashes.changes()) / smoothed_words,
        stats.n_repeat_words / smoothed_words,
        np.delete(stats.characters, CharacterClass.SMALL_LETTER, axis=1)
        / smoothed_chars,
    ]
    return np.hstack([np.log(np.column_stack(sizes)), np.sqrt(np.column_stack(ratios))])


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by class size, with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @staticmethod
    def of(mean: np.ndarray, covariance: np.ndarray, n_examples: int) -> "ClassDensity":
        """Build the density by factorising the covariance, which must be positive definite."""
        factor = np.linalg.cholesky(covariance)
        log_weight = np.log(n_examples) - np.log(np.diag(factor)).sum()
        return ClassDensity(mean, np.linalg.inv(factor), float(log_weight))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log weight minus half the squared Mahalanobis distance of each point."""
        whitened = np.einsum("ij,kj->ki", self.inverse_factor, points - self.mean)
        return self.log_weight - (whitened**2).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """The good and bad class densities; None for a class with no training examples."""

    good: ClassDensity | None
    bad: ClassDensity | None

    @staticmethod
    def fit(
        points: np.ndarray, is_good: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Fit each class, shrinking its covariance towards the pooled one, then a diagonal one."""
        classes = {label: points[is_good == label] for label in set(is_good.tolist())}
        class_covs = {
            label: np.cov(rows.T, bias=True) for label, rows in classes.items()
        }
        pooled = sum(
            class_covs[label] * len(rows) / len(points)
            for label, rows in classes.items()
        )
        densities = {}
        for label, rows in classes.items():
            blended = (1 - pooling) * class_covs[label] + pooling * pooled
            # A constant feature gets the same variance in both classes, so it cancels out.
            diagonal = np.diag(
                np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), 1.0)
            )
            covariance = (1 - shrinkage) * blended + shrinkage * diagonal
            densities[label] = ClassDensity.of(rows.mean(axis=0), covariance, len(rows))
        return QualityModel(densities.get(True), densities.get(False))

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return the probability that each point belongs to the good class."""
        if self.good is None or self.bad is None:
            return np.full(len(points), float(self.bad is None))
        log_odds = self.good.log_density(points) - self.bad.log_density(points)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    pooling: float = 0.2,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    At most `max_examples` labels are sampled by hash. This bounds the data that is broadcast and
    collected, and no text is shuffled. Examples are deduplicated by id and label, and rows with
    null text are ignored. `pooling` and `shrinkage` are the weights of the pooled and diagonal
    covariances.
    """

    def extract_features(texts: Ragged) -> Columns:
        return {"point": list(features(texts))}

    valid_labels = labels.where("quality IN (0, 1)").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    valid_docs = docs.where("text IS NOT NULL").select("doc_id", "text")
    labelled = valid_docs.join(
        F.broadcast(bounded_sample(valid_labels, max_examples)), "doc_id"
    )
    features_df = with_computed_columns(
        labelled, extract_features, "point array<double>", to_utf8("text")
    )
    examples = aggregate(
        features_df, ["doc_id", "is_good"], point="min(point)"
    ).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("is_good", "ascending")])
    points = np.array(examples["point"].to_numpy().tolist())
    return QualityModel.fit(points, examples["is_good"].to_numpy(), pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, based only on the text, and `predicted`: 1 if `score >= threshold`, else 0.

    Empty texts are scored like any other. A model trained without bad examples scores every text
    as 1, and one trained only on bad examples scores every text as 0.
    """

    def predict(texts: Ragged) -> Columns:
        scores = model.score(features(texts))
        return {"score": scores, "predicted": scores >= threshold}

    return with_computed_columns(
        docs, predict, "score double, predicted int", to_utf8("text")
    )
