r"""Pre-tokenizes text into pieces for byte-level BPE, using vectorized array operations instead of a regex.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point is assigned a class, and each class defines a transition function of a small finite automaton.
Function composition is associative, so the state after every code point can be computed with a prefix scan over
the whole array (Hillis and Steele, 1986).
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import tiktoken

# Suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    """Code point classes. The last four also depend on the following characters, so the automaton needs no lookahead."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LEADING_SPACE = 4
    LAST_BLANK = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class State(IntEnum):
    """Automaton state: the kind of piece currently being scanned."""

    CLOSED = 0
    LETTERS = 1
    NUMBERS = 2
    OTHERS = 3
    BLANKS = 4
    SPACE = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


_START_STATE_BY_CLASS = {
    CharClass.OTHER: State.OTHERS,
    CharClass.LETTER: State.LETTERS,
    CharClass.NUMBER: State.NUMBERS,
    CharClass.BLANK: State.BLANKS,
    CharClass.LEADING_SPACE: State.SPACE,
    CharClass.LAST_BLANK: State.CLOSED,
    CharClass.SHORT_CONTRACTION: State.ONE_LETTER_DUE,
    CharClass.LONG_CONTRACTION: State.TWO_LETTERS_DUE,
}


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if char_class == CharClass.LETTER and state == State.TWO_LETTERS_DUE:
        return State.ONE_LETTER_DUE, False
    if char_class == CharClass.LETTER and state == State.ONE_LETTER_DUE:
        return State.CLOSED, False
    if char_class in (
        CharClass.SHORT_CONTRACTION,
        CharClass.LONG_CONTRACTION,
    ) and state in (State.OTHERS, State.SPACE):
        return State.OTHERS, False
    return _START_STATE_BY_CLASS[
        char_class
    ], char_class > CharClass.BLANK or state not in (
        _START_STATE_BY_CLASS[char_class],
        State.SPACE,
    )


@cache
def _build_composition_table() -> np.ndarray:
    """Build a lookup table where ``table[f, g]`` is the index of the function that applies ``f`` and then ``g``.

    The constant functions come first, indexed by state, followed by each character class's transition function.
    """
    functions = [(state,) * len(State) for state in State]
    functions += [
        tuple(_transition(state, char_class)[0] for state in State)
        for char_class in CharClass
    ]
    while True:
        composed = [
            [tuple(second[state] for state in first) for second in functions]
            for first in functions
        ]
        new_functions = sorted(
            {function for row in composed for function in row} - set(functions)
        )
        if not new_functions:
            return np.array(
                [[functions.index(function) for function in row] for row in composed],
                np.uint16,
            )
        functions += new_functions


_STARTS_PIECE = np.array(
    [[_transition(state, char_class)[1] for char_class in CharClass] for state in State]
)


@cache
def code_point_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Python's Unicode version may differ from the one that rank files are used with,
    so class membership is derived from ``tiktoken`` once and cached.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, CharClass.OTHER, np.uint8)
    for char_class, pattern in (
        (CharClass.LETTER, r"\p{L}"),
        (CharClass.NUMBER, r"\p{N}"),
        (CharClass.BLANK, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            char_class.name,
            pat_str=pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        classes[_code_points(encoding.decode(encoding.encode_ordinary(all_chars)))] = (
            char_class
        )
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def find_piece_offsets(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all pieces in the UTF-8 texts stored in ``data`` at ``offsets``."""
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    text_starts = np.searchsorted(byte_offsets, offsets[offsets < len(data)])
    classes = _classes(_code_points(data.tobytes().decode()), text_starts, class_table)
    prev_states = np.roll(_scan_states(classes, text_starts), 1)
    prev_states[text_starts] = State.CLOSED
    return np.append(
        byte_offsets.compress(
            _STARTS_PIECE.take(prev_states * len(CharClass) + classes)
        ),
        len(data),
    )


def _classes(
    code_points: np.ndarray, text_starts: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    classes = class_table.take(code_points)
    continues_text = np.ones(len(code_points) + 2, bool)
    continues_text[text_starts] = continues_text[len(code_points) :] = False

    is_blank = classes == CharClass.BLANK.value
    last_blanks = np.flatnonzero(
        is_blank[:-1] & ~is_blank[1:] & continues_text[1 : len(code_points)]
    )
    classes[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "),
        CharClass.LEADING_SPACE,
        CharClass.LAST_BLANK,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[continues_text[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        classes[matches] = (
            CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else CharClass.LONG_CONTRACTION
        )
    return classes


def _scan_states(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the state after each code point. Stop once every function is constant, as all states are then known."""
    table = _build_composition_table()
    functions = classes.astype(np.uint16) + len(State)
    functions[text_starts] = table[State.CLOSED, functions[text_starts]]
    stride = 1
    while functions.max(initial=0) >= len(State):
        functions[stride:] = table.take(
            functions[:-stride] * len(table) + functions[stride:]
        )
        stride *= 2
    return functions
