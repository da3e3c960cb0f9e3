"""Convert between code point and byte offsets in UTF-8 data without decoding it."""

import numpy as np

from fretscope.llm.arrays import lengths_to_offsets

# Minimum lead byte values for two-, three- and four-byte characters.
_TWO, _THREE, _FOUR = 0xC0, 0xE0, 0xF0


class MultibyteIndex:
    """Index of multibyte character positions and the number of continuation bytes before each one.

    Between multibyte characters, byte and code point offsets differ by a constant, so ASCII text needs no entries.
    """

    def __init__(self, data: np.ndarray):
        starts = np.flatnonzero(data >= _TWO)
        continuation_counts = (
            1 + (data[starts] >= _THREE).astype(np.int8) + (data[starts] >= _FOUR)
        )
        self._excess_before = lengths_to_offsets(continuation_counts)
        self._byte_ends = starts + continuation_counts + 1
        self._characters = np.append(starts, len(data)) - self._excess_before

    def __len__(self) -> int:
        return len(self._byte_ends)

    def byte_of(self, char_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset for each code point offset."""
        return (
            char_offsets
            + self._excess_before[np.searchsorted(self._characters, char_offsets)]
        )

    def character_of(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the offset of the code point that contains each byte."""
        n_before = np.searchsorted(self._byte_ends, byte_offsets, "right")
        return np.minimum(
            byte_offsets - self._excess_before[n_before], self._characters[n_before]
        )
