"""Conversion of text batches to code point arrays, and lookup tables of character properties."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np

from fretscope.llm.arrays import lengths_to_offsets

# One bit flag per character class. Punctuation and symbols have no flag set.
LOWER = 1
UPPER = 2
CASELESS = 4
DIGIT = 8
SPACE = 16
LETTER = LOWER | UPPER | CASELESS


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each followed by a newline, and their offsets."""
    joined = "\n".join([*texts, ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


@cache
def kind_table() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(characters)
    class_masks = {
        UPPER: is_letter & np.strings.istitle(characters),
        LOWER: is_letter & np.strings.islower(characters),
        CASELESS: is_letter,
        DIGIT: np.strings.isdecimal(characters),
        SPACE: np.strings.isspace(characters),
    }
    return np.select(list(class_masks.values()), list(class_masks)).astype(np.uint8)


@cache
def lower_case_table() -> np.ndarray:
    """Return a lookup table from code point to its lower-case form."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    upper_codes = np.flatnonzero(kind_table() == UPPER)
    table[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    return table
