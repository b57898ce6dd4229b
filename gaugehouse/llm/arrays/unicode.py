"""UTF-8 encoding and decoding, and Unicode lookup tables indexed by code point."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugehouse.llm.arrays.ragged import Ragged

CODE_POINTS = sys.maxunicode + 1
SPACE = ord(" ")
_SURROGATES = slice(0xD800, 0xE000)
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)
# Higher planes contain ideographs, tags and private-use characters, but no punctuation.
_FIRST_TWO_PLANES = 0x20000


def decode_utf8(texts: Ragged) -> Ragged:
    """Decode rows of UTF-8 bytes into code points."""
    code_points = np.frombuffer(str(texts.values, "utf-8").encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(texts.to_binary().view(pa.large_string()))
    return Ragged.of_lengths(code_points, lengths.to_numpy())


def encode_utf8(code_points: Ragged) -> Ragged:
    """Encode rows of code points as UTF-8 bytes."""
    byte_widths = np.ones(len(code_points.values), np.uint8)
    for max_code_point in (0x7F, 0x7FF, 0xFFFF):
        byte_widths += code_points.values > max_code_point
    data = np.frombuffer(str(code_points.values, "utf-32-le").encode(), np.uint8)
    return Ragged.of_lengths(data, code_points.holding(byte_widths).sums(np.int32))


@cache
def letters() -> np.ndarray:
    """Return a mask of letters (general category L)."""
    return _predicate_mask("utf8_is_alpha")


@cache
def capitals() -> np.ndarray:
    """Return a mask of uppercase letters."""
    return _predicate_mask("utf8_is_upper") & letters()


@cache
def numbers() -> np.ndarray:
    """Return a mask of numeric characters (general category N)."""
    return _predicate_mask("utf8_is_numeric")


@cache
def white_space() -> np.ndarray:
    """Return a mask of code points with the White_Space property."""
    mask = _predicate_mask("utf8_is_space")
    mask[_INFORMATION_SEPARATORS] = False
    return mask


@cache
def combining_marks() -> np.ndarray:
    """Return a mask of combining marks, such as accents and vowel signs (general category M)."""
    return _category_mask("M")


@cache
def punctuation() -> np.ndarray:
    """Return a mask of punctuation (general category P)."""
    return _category_mask("P")


@cache
def folding(*, keep_numbers: bool) -> np.ndarray:
    """Return a lookup table that lowercases word characters and maps all others to a space."""
    lowercase = decode_utf8(Ragged.from_binary(pc.utf8_lower(_all_characters())))
    is_word_char = letters() | combining_marks() | (numbers() & keep_numbers)
    return np.where(is_word_char, lowercase.values[lowercase.starts], SPACE)


@cache
def _all_characters() -> pa.Array:
    code_points = np.arange(CODE_POINTS, dtype="<u4")
    code_points[_SURROGATES] = ord("\N{REPLACEMENT CHARACTER}")
    return (
        encode_utf8(Ragged(code_points, np.arange(CODE_POINTS + 1)))
        .to_binary()
        .cast(pa.string())
    )


def _predicate_mask(predicate: str) -> np.ndarray:
    # Like common tokenizers, Arrow supports a newer Unicode version than Python does.
    return pc.call_function(predicate, [_all_characters()]).to_numpy(
        zero_copy_only=False
    )


def _category_mask(major_category: str) -> np.ndarray:
    mask = np.zeros(CODE_POINTS, bool)
    mask[:_FIRST_TWO_PLANES] = [
        unicodedata.category(chr(code_point))[0] == major_category
        for code_point in range(_FIRST_TWO_PLANES)
    ]
    return mask
