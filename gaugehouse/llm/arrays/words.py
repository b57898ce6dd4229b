"""Word tokenisation on ASCII whitespace."""

import numpy as np

from gaugehouse.llm.arrays.hashing import hash_strings
from gaugehouse.llm.arrays.ragged import Ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(
    texts: Ragged, extra_boundaries: np.ndarray | bool = False
) -> tuple[Ragged, np.ndarray]:
    """Split texts into words, returning one word per row and the word count of each text.

    `extra_boundaries` is an optional mask of additional bytes that start a word.
    """
    data = texts.values
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_run_start = texts.holding(is_word_byte).changes() | extra_boundaries
    word_byte_indices = np.flatnonzero(is_word_byte)
    offsets = np.append(
        np.flatnonzero(is_run_start.take(word_byte_indices)), len(word_byte_indices)
    )
    word_counts = np.diff(
        np.searchsorted(offsets, np.searchsorted(word_byte_indices, texts.offsets))
    )
    return Ragged(data.take(word_byte_indices), offsets), word_counts


def hash_words(texts: Ragged) -> Ragged:
    """Return one row of word hashes per text."""
    words, word_counts = split_words(texts)
    return Ragged.of_lengths(hash_strings(words), word_counts)
