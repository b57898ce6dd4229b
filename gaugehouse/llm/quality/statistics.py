"""Character, word and repetition statistics for texts."""

from enum import IntEnum
from functools import cache, cached_property

import numpy as np

from gaugehouse.llm.arrays import unicode
from gaugehouse.llm.arrays.hashing import combine_hashes, hash_strings, hash_windows
from gaugehouse.llm.arrays.ragged import Ragged, span_indices
from gaugehouse.llm.arrays.words import split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


class CharacterClass(IntEnum):
    """Character classes. Caseless letters and combining marks count as lowercase letters."""

    SMALL_LETTER = 0
    CAPITAL = 1
    NUMBER = 2
    WHITE_SPACE = 3
    PUNCTUATION = 4
    SYMBOL = 5
    OTHER = 6


@cache
def _character_classes() -> np.ndarray:
    table = np.full(unicode.CODE_POINTS, CharacterClass.OTHER, np.uint8)
    table[unicode.letters() | unicode.combining_marks()] = CharacterClass.SMALL_LETTER
    table[unicode.capitals()] = CharacterClass.CAPITAL
    table[unicode.numbers()] = CharacterClass.NUMBER
    table[unicode.white_space()] = CharacterClass.WHITE_SPACE
    table[unicode.punctuation()] = CharacterClass.PUNCTUATION
    table[list(SYMBOLS)] = CharacterClass.SYMBOL
    return table


def histograms(bins: Ragged, n_bins: int) -> np.ndarray:
    """Count the occurrences of each value in `range(n_bins)` per row."""
    flat_indices = bins.spread(np.arange(len(bins)) * n_bins)
    flat_indices += bins.values
    return np.bincount(flat_indices, minlength=len(bins) * n_bins).reshape(-1, n_bins)


class TextStatistics:
    """Per-text counts for a batch of texts, computed lazily on first access."""

    def __init__(self, texts: Ragged):
        self.texts = texts
        self.words, self.n_words = split_words(texts)
        self.hashes = Ragged.of_lengths(hash_strings(self.words), self.n_words)

    @cached_property
    def characters(self) -> np.ndarray:
        """Code point counts, with one row per text and one column per `CharacterClass`."""
        code_points = unicode.decode_utf8(self.texts)
        return histograms(
            code_points.holding(_character_classes().take(code_points.values)),
            len(CharacterClass),
        )

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        word_bytes = self.words.joined(self.n_words)
        return word_bytes.count(word_bytes.values & 0xC0 != 0x80)

    @property
    def n_symbols(self) -> np.ndarray:
        """Number of characters that belong to `SYMBOLS`."""
        return self.characters[:, CharacterClass.SYMBOL]

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        """Number of distinct words."""
        return self.hashes.sets().lengths

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        lines_by_text = (text.tobytes().split(b"\n") for text in self.texts)
        non_blank = (
            [line for line in lines if line.strip()] for lines in lines_by_text
        )
        return np.array([len(lines) - len(set(lines)) for lines in non_blank], np.int64)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by `REPEAT_WINDOW`-word n-grams that repeat within the text."""
        ngrams = hash_windows(self.hashes, REPEAT_WINDOW)
        keys = combine_hashes([ngrams.owners.view(np.uint64), ngrams.values])
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeat_starts = span_indices(self.hashes.starts, ngrams.lengths)[
            counts[inverse] > 1
        ]
        covered = np.zeros(len(self.words), bool)
        for offset in range(REPEAT_WINDOW):
            covered[repeat_starts + offset] = True
        return self.hashes.count(covered)
