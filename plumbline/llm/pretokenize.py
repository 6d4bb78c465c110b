r"""Pre-tokenize UTF-8 text into pieces for byte-level BPE without a regex engine.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each byte is assigned its code point's character class, refined by the pattern's limited lookahead.
Each class defines a transition function of a small finite automaton. Function composition is
associative, so the state after each byte is computed with a parallel prefix scan (Hillis and
Steele, "Data parallel algorithms", 1986). A lookup table by state and class marks piece boundaries.
"""

import sys
import unicodedata
from functools import cache

import numpy as np

from plumbline.llm.arrays import Ragged, concat_ranges

# Character classes of code points.
LETTER, NUMBER, SYMBOL, SPACE = range(4)
# Lookahead classes: the last space or other whitespace character before non-whitespace, and the
# apostrophe and suffix letters of a possible contraction.
LAST_BLANK, LAST_SPACE, APOSTROPHE, ENDING = range(4, 8)
# Automaton states. Within a run of one of the four character classes, the state is that class.
AFTER_BLANK, IN_CONTRACTION, START = range(4, 7)
STATES = range(7)

CONTRACTION_ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Hexadecimal code point ranges: Unicode's White_Space, plus the letters and numbers added in
# Unicode 16.0, which tokenizer libraries support but Python before 3.14 does not.
LISTED_CODE_POINTS = {
    SPACE: "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000",
    LETTER: """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4
        11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D
        16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0""",
    NUMBER: "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}


def piece_starts(texts: Ragged) -> np.ndarray:
    """Return the starting byte offset of each piece. Pieces never cross text boundaries."""
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    classes = byte_classes(texts.values)
    _apply_lookahead(texts, classes)
    class_to_function, composition_table, boundary_table = _build_automaton()

    # A constant function ignores earlier input, so those positions drop out of the scan.
    prefix = _translate(classes, class_to_function)
    prefix[text_starts] = composition_table[START, prefix[text_starts]]
    pending = np.flatnonzero(prefix >= len(STATES))
    stride = 1
    while len(pending):
        prefix[pending] = composition_table[prefix[pending - stride], prefix[pending]]
        pending = pending[prefix[pending] >= len(STATES)]
        stride = 2 * stride

    prev_states = np.roll(prefix, 1)
    prev_states[text_starts] = START
    return np.flatnonzero(
        _translate(prev_states * 8 + classes, boundary_table).view(bool)
    )


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each UTF-8 byte. Orphan continuation bytes are `SYMBOL`."""
    table = _code_point_classes()
    classes = _translate(data, np.append(table[:128], [SYMBOL] * 128))
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[lead_offsets].astype(np.int64)
    widths = np.minimum(
        2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0), len(data) - lead_offsets
    )
    code_points = lead_bytes & (0x7F >> widths)
    for step in (1, 2, 3):
        incomplete = np.flatnonzero(widths > step)
        code_points[incomplete] = (
            code_points[incomplete] << 6 | data[lead_offsets[incomplete] + step] & 0x3F
        )
    classes[concat_ranges(lead_offsets, widths)] = np.repeat(
        table.take(code_points, mode="clip"), widths
    )
    return classes


def _apply_lookahead(texts: Ragged, classes: np.ndarray) -> None:
    """Update `classes` in place for bytes whose class depends on the following bytes."""
    data = texts.values
    in_same_text = np.ones(len(data) + 2, bool)
    in_same_text[texts.offsets] = False

    is_space = classes == SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & in_same_text[1 : len(data)]
    )
    multibyte = np.flatnonzero(data[last_spaces] >= 0x80)
    for _ in range(2):
        last_spaces[multibyte] -= data[last_spaces[multibyte]] < 0xC0
    classes[last_spaces] = np.where(
        data[last_spaces] == ord(" "), LAST_BLANK, LAST_SPACE
    )

    apostrophes = np.flatnonzero(data == ord("'"))
    for suffix in CONTRACTION_ENDINGS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[in_same_text[matches + step]]
            matches = matches[data[matches + step] == letter]
        classes[matches] = APOSTROPHE
        classes[matches + 1] = classes[matches + len(suffix)] = ENDING


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a byte of `char_class`, and whether that byte starts a piece."""
    if char_class == LAST_BLANK:
        return AFTER_BLANK, True
    if char_class in (SPACE, LAST_SPACE):
        return SPACE, char_class == LAST_SPACE or state != SPACE
    if char_class == APOSTROPHE and state not in (SYMBOL, AFTER_BLANK):
        return IN_CONTRACTION, True
    if char_class == ENDING and state == IN_CONTRACTION:
        return IN_CONTRACTION, False
    base_class = {APOSTROPHE: SYMBOL, ENDING: LETTER}.get(char_class, char_class)
    return base_class, state not in (base_class, AFTER_BLANK)


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the class-to-function, function composition and piece boundary lookup tables.

    Constant functions are numbered first, so each one's index equals the state it returns.
    """
    class_functions = [
        tuple(_transition(state, char_class)[0] for state in STATES)
        for char_class in range(8)
    ]
    functions = list(
        dict.fromkeys([(state,) * len(STATES) for state in STATES] + class_functions)
    )
    while True:
        compositions = [
            [tuple(second[s] for s in first) for second in functions]
            for first in functions
        ]
        new_functions = {
            composed for row in compositions for composed in row
        }.difference(functions)
        if not new_functions:
            break
        functions += sorted(new_functions)
    return (
        np.array([functions.index(function) for function in class_functions]),
        np.array(
            [[functions.index(composed) for composed in row] for row in compositions],
            np.uint8,
        ),
        np.array(
            [
                _transition(state, char_class)[1]
                for state in STATES
                for char_class in range(8)
            ]
        ),
    )


@cache
def _code_point_classes() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    major_categories = np.fromiter(categories, "S1")
    table = np.full(len(major_categories), SYMBOL, np.uint8)
    table[major_categories == b"L"] = LETTER
    table[major_categories == b"N"] = NUMBER
    for char_class, hex_ranges in LISTED_CODE_POINTS.items():
        for bounds in (hex_range.split("-") for hex_range in hex_ranges.split()):
            table[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    return table


def _translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for bytes, several times faster than NumPy indexing."""
    padded = table.astype(np.uint8).tobytes().ljust(256, b"\0")
    return np.frombuffer(bytearray(data).translate(padded), np.uint8)
