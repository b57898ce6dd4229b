r"""Regex-free pre-tokenizer that splits text into the pieces byte-level BPE encodes independently.

The pieces are the matches of GPT-2's pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that accounts for the pattern's lookahead. A small
finite automaton over these classes then finds the piece boundaries. Each class maps to a state
transition function, and function composition is associative, so a vectorized prefix scan computes
the state after every character in a few passes, with no per-character loop.
"""

from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np

from gaugehouse.llm.arrays import unicode
from gaugehouse.llm.arrays.ragged import Ragged

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    SHORT_CONTRACTION = 3
    LONG_CONTRACTION = 4
    LETTER_OF_CONTRACTION = 5
    WHITE_SPACE = 6
    SPACE_BEFORE_PIECE = 7
    BREAK_BEFORE_PIECE = 8


class _State(IntEnum):
    BETWEEN_PIECES = 0
    IN_LETTERS = 1
    IN_NUMBERS = 2
    IN_OTHERS = 3
    IN_WHITE_SPACE = 4
    AFTER_SPACE = 5
    ONE_LETTER_LEFT = 6
    TWO_LETTERS_LEFT = 7


_START_STATE_BY_CLASS = {
    _CharClass.LETTER: _State.IN_LETTERS,
    _CharClass.NUMBER: _State.IN_NUMBERS,
    _CharClass.OTHER: _State.IN_OTHERS,
    _CharClass.SHORT_CONTRACTION: _State.ONE_LETTER_LEFT,
    _CharClass.LONG_CONTRACTION: _State.TWO_LETTERS_LEFT,
    _CharClass.WHITE_SPACE: _State.IN_WHITE_SPACE,
    _CharClass.SPACE_BEFORE_PIECE: _State.AFTER_SPACE,
    _CharClass.BREAK_BEFORE_PIECE: _State.BETWEEN_PIECES,
}


def split_pieces(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the pieces of all texts, sharing the input buffer, and the piece count per text."""
    code_points = unicode.decode_utf8(texts)
    piece_starts = _get_automaton().piece_starts(
        code_points.holding(_classify_code_points(code_points))
    )
    character_starts = np.flatnonzero(texts.values & 0xC0 != 0x80)
    offsets = np.append(character_starts[piece_starts], len(texts.values))
    return Ragged(texts.values, offsets), np.diff(
        np.searchsorted(offsets, texts.offsets)
    )


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if char_class is _CharClass.LETTER_OF_CONTRACTION:
        if state is _State.TWO_LETTERS_LEFT:
            return _State.ONE_LETTER_LEFT, False
        if state is _State.ONE_LETTER_LEFT:
            return _State.BETWEEN_PIECES, False
        char_class = _CharClass.LETTER
    next_state = _START_STATE_BY_CLASS[char_class]
    if char_class in (_CharClass.LETTER, _CharClass.NUMBER, _CharClass.OTHER):
        return next_state, state not in (next_state, _State.AFTER_SPACE)
    if char_class is _CharClass.WHITE_SPACE:
        return next_state, state is not next_state
    # An apostrophe inside a piece is ordinary punctuation, regardless of what follows it.
    is_apostrophe = char_class in (
        _CharClass.SHORT_CONTRACTION,
        _CharClass.LONG_CONTRACTION,
    )
    if is_apostrophe and state in (_State.IN_OTHERS, _State.AFTER_SPACE):
        return _State.IN_OTHERS, False
    return next_state, True


class _Automaton:
    """Transition functions for all character class sequences, with their composition table.

    The function for a single class is indexed by that class's enum value. Each text starts with
    an implicit break, which resets any state to `BETWEEN_PIECES`.
    """

    def __init__(self):
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _State)
            for char_class in _CharClass
        ]
        while new_transitions := {
            _compose_transitions(*pair) for pair in product(transitions, repeat=2)
        } - set(transitions):
            transitions += sorted(new_transitions)
        compositions = [
            transitions.index(_compose_transitions(*pair))
            for pair in product(transitions, repeat=2)
        ]
        self._composed = np.array(compositions, np.uint8).reshape(len(transitions), -1)
        self._varies = np.array(
            [len(set(transition)) > 1 for transition in transitions]
        )
        self._result = np.array([transition[0] for transition in transitions], np.uint8)
        self._begins = np.array(
            [_transition(*pair)[1] for pair in product(_State, _CharClass)]
        )

    def piece_starts(self, classes: Ragged) -> np.ndarray:
        """Return the indices of the characters that start a piece."""
        prefixes = classes.values.copy()
        text_starts = classes.firsts
        prefixes[text_starts] = self._composed[
            _CharClass.BREAK_BEFORE_PIECE, prefixes[text_starts]
        ]
        # Each pass doubles a position's lookback, until its transition function is constant.
        pending = np.flatnonzero(self._varies.take(prefixes))
        stride = 1
        while len(pending):
            prefixes[pending] = self._composed[
                prefixes[pending - stride], prefixes[pending]
            ]
            pending = pending[self._varies.take(prefixes[pending])]
            stride = 2 * stride
        prev_states = np.roll(self._result.take(prefixes), 1)
        prev_states[text_starts] = _State.BETWEEN_PIECES
        return np.flatnonzero(
            self._begins.take(prev_states * len(_CharClass) + classes.values)
        )


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


@cache
def _get_automaton() -> _Automaton:
    return _Automaton()


@cache
def _class_table() -> np.ndarray:
    table = np.full(unicode.CODE_POINTS, _CharClass.OTHER, np.uint8)
    table[unicode.letters()] = _CharClass.LETTER
    table[unicode.numbers()] = _CharClass.NUMBER
    table[unicode.white_space()] = _CharClass.WHITE_SPACE
    return table


def _classify_code_points(code_points: Ragged) -> np.ndarray:
    characters = code_points.values
    classes = _class_table().take(characters)

    is_whitespace = classes == _CharClass.WHITE_SPACE.value
    precedes_piece = is_whitespace & ~np.roll(is_whitespace, -1)
    precedes_piece[code_points.lasts] = False
    separators = np.flatnonzero(precedes_piece)
    classes[separators] = np.where(
        characters[separators] == unicode.SPACE,
        _CharClass.SPACE_BEFORE_PIECE,
        _CharClass.BREAK_BEFORE_PIECE,
    )

    apostrophes = np.flatnonzero(characters == ord("'"))
    text_ends = code_points.offsets[
        np.searchsorted(code_points.offsets, apostrophes, "right")
    ]
    for suffix in CONTRACTIONS:
        candidates = apostrophes[apostrophes + len(suffix) < text_ends]
        suffix_indices = candidates[:, None] + np.arange(1, len(suffix) + 1)
        matches = (characters[suffix_indices] == [*map(ord, suffix)]).all(axis=1)
        apostrophe_class = (
            _CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else _CharClass.LONG_CONTRACTION
        )
        classes[candidates[matches]] = apostrophe_class
        classes[suffix_indices[matches]] = _CharClass.LETTER_OF_CONTRACTION
    return classes
