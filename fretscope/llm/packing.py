"""Pack documents into training sequences with online Sum-of-Squares bin packing (Csirik et al., JACM 2006).

Each partition is processed as a single stream: its task tokenises the documents, packs them and emits each sequence
as soon as it is full. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fretscope.llm.arrays import chunk_batches
from fretscope.llm.tokenizing import encoder_for, broadcast_vocabulary

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_PIECE_TYPE)}
)
_NO_WINDOW = 1 << 30
_TOKENS_PER_BATCH = 1 << 19
_CHUNK_BYTES = 1 << 18


class Piece(NamedTuple):
    """A contiguous slice of one document's token IDs, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    by_word: bool = False,
    top_up: bool = True,
    max_open: int = 4096,
) -> DataFrame:
    """Return sequences (sequence_id, n_tokens, ids, pieces) containing every token of every document exactly once.

    Each document is encoded as its token IDs followed by `end_id`, then split into full sequences and a remainder
    that is placed as one piece. A task keeps at most `max_open` sequences open and closes the fullest one when it
    exceeds that limit or reaches the end of its partition. With `top_up`, that sequence is first filled with tokens
    split off the emptiest ones.
    `ids` holds little-endian uint32 values, padded to `capacity` unless `n_tokens` is a power of two.
    `pieces` (doc_id, start, length, doc_tokens, offset) maps token ranges back to their source documents.
    See WordEncoder for `by_word`.

    Null or empty text is encoded as just `end_id`. Duplicate rows and null doc_ids are packed like any other row.
    Other columns are ignored, and empty input gives empty output. Each partition is packed in doc_id order, so task
    retries are deterministic.
    """
    if min(capacity, max_open) < 1:
        raise ValueError(
            "a sequence must hold at least one token, and at least one must be open"
        )
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in chunk_batches(batches, _CHUNK_BYTES):
            offsets, ids = encoder_for(vocabulary.value, by_word).encode(batch["text"])
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                yield Piece(
                    doc_id,
                    end - start + 1,
                    0,
                    np.append(ids[start:end], np.uint32(end_id)),
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = packed(tokenize_documents(batches), capacity, top_up, max_open)
        for window_batch in batched(windows, max(1, _TOKENS_PER_BATCH // capacity)):
            rows = [
                _build_sequence(window, capacity, pad_id) for window in window_batch
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_SEQUENCE_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sequences = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def packed(
    documents: Iterable[Piece], capacity: int, top_up: bool, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents and yield each window as it is closed."""
    windows = OpenWindows(capacity)
    for remainder in documents:
        while len(remainder.ids) > capacity:
            head, remainder = remainder.cut(capacity)
            yield [head]
        if full_window := windows.place(remainder._replace(ids=remainder.ids.copy())):
            yield full_window
        if windows.n_open > max_open:
            yield windows.close_fullest(top_up)
    while windows.n_open:
        yield windows.close_fullest(top_up)


class OpenWindows:
    """Tracks partially filled windows (bins). `counts` holds the number of windows at each fill level."""

    def __init__(self, capacity: int):
        self.capacity, self.n_open = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int32)
        # Change in the sum of squares when a window leaves or enters each level. Empty and full levels have zero cost.
        self._leaving = np.full(capacity + 1, _NO_WINDOW, np.int32)
        self._arriving = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._arriving[capacity] = 0
        self._by_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding a piece of `size` tokens minimises the sum of squared counts.

        Ties go to the highest level. Level 0 means opening a new window.
        """
        max_level = self.capacity - size
        return max_level - int(
            (self._leaving[: max_level + 1] + self._arriving[size:])[::-1].argmin()
        )

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a window at the best fill level. Close and return the window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        if level + len(piece.ids) == self.capacity:
            return window
        self._keep(window, level + len(piece.ids))
        return None

    def close_fullest(self, top_up: bool) -> list[Piece]:
        """Close and return the fullest window. With `top_up`, first fill its free space from the emptiest windows."""
        level = int(np.flatnonzero(self.counts)[-1])
        window = self._take(level)
        free_space = self.capacity - level
        while top_up and free_space and self.n_open:
            level = int(np.flatnonzero(self.counts)[0])
            emptiest = self._take(level)
            piece, remainder = emptiest.pop().cut(free_space)
            window.append(piece)
            free_space -= len(piece.ids)
            if level > len(piece.ids):
                self._keep(
                    [*emptiest, remainder] if len(remainder.ids) else emptiest,
                    level - len(piece.ids),
                )
        return window

    def _take(self, level: int) -> list[Piece]:
        self._count(level, -1)
        return self._by_level[level].pop()

    def _keep(self, window: list[Piece], level: int) -> None:
        self._by_level[level].append(window)
        self._count(level, 1)

    def _count(self, level: int, delta: int) -> None:
        self.n_open += delta
        self.counts[level] = count = int(self.counts[level]) + delta
        self._leaving[level], self._arriving[level] = (
            1 - 2 * count if count else _NO_WINDOW
        ), 2 * count + 1


def _build_sequence(
    window: list[Piece], capacity: int, pad_id: int
) -> tuple[int, bytes, list[tuple]]:
    ids = np.full(capacity, pad_id, "<u4")
    pieces = []
    offset = 0
    for piece in window:
        ids[offset : offset + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return offset, (ids[:offset] if offset.bit_count() == 1 else ids).tobytes(), pieces
