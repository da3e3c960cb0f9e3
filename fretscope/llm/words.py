"""Vectorized word tokenization and hashing for batches of texts, operating on their UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fretscope.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

WHITE_SPACE = b" \t\n\v\f\r"


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by a space, and their offsets. Nulls are treated as empty."""
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    return b" ".join([*encoded, b""]), lengths_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def byte_membership_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `byte_set`."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty slice, reading 8-byte chunks."""
    chunks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = (ends - positions).view(np.uint64)
        return hash_columns(
            remaining, chunks[positions] << (64 - 8 * np.minimum(remaining, 8))
        )

    hashes = hash_chunks(starts, ends)
    long_indices = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_indices] - starts[long_indices] - 1) >> 3
    extra_hashes = hash_chunks(
        np.repeat(starts[long_indices], n_extra_chunks)
        + 8 * concat_ranges(np.ones_like(long_indices), n_extra_chunks),
        np.repeat(ends[long_indices], n_extra_chunks),
    )
    hashes[long_indices] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch's word hashes in one flat array. Each text is zero-padded so that no n-gram spans two texts."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes, padding: int) -> "Words":
        """Lowercase A-Z, split on the ASCII `separators`, and hash the words, with `padding` zeros around each text."""
        data, offsets = concat_text_bytes(texts)
        data = data.lower()
        starts, ends = find_true_runs(~byte_membership_mask(data, separators))
        word_offsets = np.searchsorted(starts, offsets)
        counts = np.diff(word_offsets)
        padded_starts = word_offsets[:-1] + padding * np.arange(1, len(texts) + 1)
        hashes = np.zeros(len(starts) + padding * (len(texts) + 1), np.uint64)
        hashes[concat_ranges(padded_starts, counts)] = hash_slices(data, starts, ends)
        return cls(hashes, padded_starts, counts)

    def grams(self, size: int) -> np.ndarray:
        """Return the hash of the n-gram of `size` words starting at each position."""
        count = len(self.hashes) - size + 1
        return hash_columns(
            *[self.hashes[shift : shift + count] for shift in range(size)]
        )
