"""Neural classifier for main text versus boilerplate, based on Leonhardt et al. (2020).

A dense layer embeds each block's hashed tag path, hashed words and shape. A bidirectional LSTM
encodes the embeddings of the whole page, and a logistic output labels each block from both states.
"""

from dataclasses import dataclass

import numpy as np

from gaugehouse.llm.arrays.ragged import Ragged, lengths_to_offsets, span_indices
from gaugehouse.llm.html import lstm
from gaugehouse.llm.html.features import (
    PATH_BUCKETS,
    SHAPE_SIZE,
    WORD_BUCKETS,
    BlockVectors,
)

EMBEDDING_SIZE = 32
STATE_SIZE = 16
PAGES_PER_STEP = 24
LEARNING_RATE = 0.015
# Text is similar inside and outside an article, so word weights would overfit without decay.
WORD_DECAY = 1.0
UNLABELLED = -1


@dataclass(frozen=True)
class BlockLabeller:
    """Block classifier whose weights take about 4 MB, regardless of the training set."""

    weights: lstm.Weights

    @staticmethod
    def untrained(rng: np.random.Generator) -> "BlockLabeller":
        """Initialize randomly. Path and word weights are 0, so unseen features have no effect."""
        weights = lstm.initial_weights(EMBEDDING_SIZE, STATE_SIZE, rng) | {
            "paths": np.zeros((PATH_BUCKETS, EMBEDDING_SIZE)),
            "words": np.zeros((WORD_BUCKETS, EMBEDDING_SIZE)),
            "shapes": rng.normal(0, SHAPE_SIZE**-0.5, (SHAPE_SIZE, EMBEDDING_SIZE)),
            "embedding_bias": np.full(EMBEDDING_SIZE, 0.5),
            "output": rng.normal(0, STATE_SIZE**-0.5, 2 * STATE_SIZE),
            "output_bias": np.zeros(1),
        }
        return BlockLabeller(
            {name: array.astype(np.float32) for name, array in weights.items()}
        )

    @staticmethod
    def load(path: str) -> "BlockLabeller":
        """Load a labeller from a file written by `save`."""
        with np.load(path) as arrays:
            return BlockLabeller(dict(arrays))

    def save(self, path: str) -> None:
        """Write the weights to a new local file."""
        with open(path, "xb") as file:
            np.savez_compressed(file, **self.weights)

    def probabilities(self, blocks: BlockVectors) -> np.ndarray:
        """Return the probability that each block is main text."""
        return self._forward(blocks)[-1]

    def gradients(
        self, blocks: BlockVectors, labels: np.ndarray
    ) -> tuple[lstm.Weights, np.ndarray]:
        """Compute the gradients of the mean cross-entropy over the labelled blocks.

        The `paths` gradient only has rows for the buckets in the batch, which are also returned.
        """
        words, embeddings, lstm_pass, probabilities = self._forward(blocks)
        is_labelled = labels != UNLABELLED
        grad_logits = (
            (probabilities - (labels == 1))
            * is_labelled
            / max(int(is_labelled.sum()), 1)
        )
        lstm_grads, grad_embeddings = lstm_pass.gradients(
            np.outer(grad_logits, self.weights["output"])
        )
        grad_embeddings *= embeddings > 0

        buckets, rows = np.unique(blocks.paths.values, return_inverse=True)
        incidence = np.zeros((len(buckets), len(embeddings)), embeddings.dtype)
        incidence[rows, blocks.paths.owners] = 1
        return (
            lstm_grads
            | {
                "paths": incidence @ grad_embeddings,
                "words": words.T @ grad_embeddings,
                "shapes": blocks.shapes.T @ grad_embeddings,
                "embedding_bias": grad_embeddings.sum(axis=0),
                "output": grad_logits @ lstm_pass.outputs,
                "output_bias": grad_logits.sum(keepdims=True),
            },
            buckets,
        )

    def _forward(self, blocks: BlockVectors) -> tuple:
        weights = self.weights
        words = _word_vectors(blocks.words)
        paths = blocks.paths.holding(weights["paths"].take(blocks.paths.values, axis=0))
        embeddings = paths.sums(paths.values.dtype) + weights["embedding_bias"]
        embeddings += words @ weights["words"] + blocks.shapes @ weights["shapes"]
        embeddings = np.maximum(embeddings, 0)
        lstm_pass = lstm.LstmPass(weights, embeddings, blocks.counts)
        logits = lstm_pass.outputs @ weights["output"] + weights["output_bias"]
        return words, embeddings, lstm_pass, lstm.sigmoid(logits)


def train_labeller(
    blocks: BlockVectors, labels: np.ndarray, steps: int, seed: int
) -> BlockLabeller:
    """Train with Adam on random mini-batches of whole pages. Labels are 1, 0 or `UNLABELLED`."""
    rng = np.random.default_rng(seed)
    labeller = BlockLabeller.untrained(rng)
    first_moments = {
        name: np.zeros_like(array) for name, array in labeller.weights.items()
    }
    second_moments = {
        name: np.zeros_like(array) for name, array in labeller.weights.items()
    }
    page_offsets = lengths_to_offsets(blocks.counts)
    for step in range(1, steps + 1):
        page_indices = rng.integers(len(blocks.counts), size=PAGES_PER_STEP)
        counts = blocks.counts[page_indices]
        rows = span_indices(page_offsets[page_indices], counts)
        batch = BlockVectors(
            blocks.paths.take(rows),
            blocks.words.take(rows),
            blocks.shapes[rows],
            counts,
        )
        gradients, buckets = labeller.gradients(batch, labels[rows])
        lr = LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / steps))
        for name, gradient in gradients.items():
            idx = buckets if name == "paths" else slice(None)
            first_moments[name][idx] = m = (
                0.9 * first_moments[name][idx] + 0.1 * gradient
            )
            second_moments[name][idx] = v = (
                0.99 * second_moments[name][idx] + 0.01 * gradient**2
            )
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-5
            labeller.weights[name][idx] -= lr * m / (1 - 0.9**step) / denominator
        labeller.weights["words"] *= 1 - lr * WORD_DECAY
    return labeller


def _word_vectors(words: Ragged) -> np.ndarray:
    """Return each block's normalized term frequencies by hash bucket."""
    frequencies = np.zeros((len(words), WORD_BUCKETS), np.float32)
    increments = words.spread(1 / np.maximum(words.lengths, 1).astype(np.float32))
    np.add.at(
        frequencies.ravel(), words.owners * WORD_BUCKETS + words.values, increments
    )
    return frequencies
