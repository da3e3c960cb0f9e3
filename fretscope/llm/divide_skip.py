"""T-occurrence search over the inverted lists of one shard, using DivideSkip (Li, Lu and Lu, ICDE 2008).

Posting lists are paged: each entry is a page number and a 64-bit mask of the sets in that page. One heap operation or
probe therefore covers up to 64 sets, which keeps clusters of near-duplicates cheap to search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from fretscope.llm.arrays import search_sorted, offsets_to_row_indices, run_offsets

_PAGE_SIZE = 64

# The paper's coefficient for the cost of a probe relative to a merge step. It does not affect the result.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to the sets that contain it. Set ids follow input order."""

    def __init__(self, offsets: np.ndarray, tokens: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        set_ids = offsets_to_row_indices(offsets)[order]
        list_offsets = run_offsets(tokens)
        self._n_pages = len(offsets) // _PAGE_SIZE + 1
        self._tokens = tokens[list_offsets[:-1]]
        self._lengths = np.diff(list_offsets)
        keys = (
            offsets_to_row_indices(list_offsets) * self._n_pages + set_ids // _PAGE_SIZE
        )
        entry_starts = run_offsets(keys)[:-1]
        self._keys = keys[entry_starts]
        self._masks = np.bitwise_or.reduceat(
            np.uint64(1) << (set_ids % _PAGE_SIZE).astype(np.uint64), entry_starts
        )
        self._pages = (self._keys % self._n_pages).tolist()
        self._first_entries = np.searchsorted(entry_starts, list_offsets)

    def search(
        self, query: np.ndarray, min_overlap: int, below: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets with id < `below` that contain at least `min_overlap` query tokens.

        Posting lists are divided into long and short lists. A set that reaches the threshold must appear in at least
        `min_overlap` - n_long short lists, so merging those finds all candidates and the long lists are only probed.
        """
        list_ids, is_indexed = search_sorted(self._tokens, query)
        list_ids = list_ids[is_indexed]
        overlaps = np.zeros((self._n_pages, _PAGE_SIZE), np.int64)
        if len(list_ids) >= min_overlap:
            list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
            n_long = min(
                min_overlap - 1,
                int(
                    min_overlap
                    / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
                ),
            )
            long_lists = np.sort(list_ids[:n_long])
            short_lists = list_ids[n_long:]
            extents = zip(
                self._first_entries[short_lists].tolist(),
                self._first_entries[short_lists + 1].tolist(),
            )
            for page, entries in merge_skip(self._pages, extents, min_overlap - n_long):
                if page * _PAGE_SIZE >= below:
                    break
                counts = self._count_per_set(entries)
                if counts.max() >= min_overlap - n_long:
                    probed_entries, is_found = search_sorted(
                        self._keys, long_lists * self._n_pages + page
                    )
                    overlaps[page] = counts + self._count_per_set(
                        probed_entries[is_found]
                    )
        overlaps = overlaps.ravel()[:below]
        set_ids = np.flatnonzero(overlaps >= min_overlap)
        return set_ids, overlaps[set_ids]

    def _count_per_set(self, entries: Sequence[int]) -> np.ndarray:
        bits = np.unpackbits(
            self._masks[entries].astype("<u8").view(np.uint8), bitorder="little"
        )
        return bits.reshape(-1, _PAGE_SIZE).sum(axis=0, dtype=np.int32)


def merge_skip(
    values: list[int], extents: Iterable[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield each value that occurs in at least `min_count` of the sorted lists values[start:end], with its positions.

    If the smallest value misses the threshold, so does every value below the `min_count`-th smallest list head. The
    lists with smaller heads skip ahead to that head by binary search.
    """
    heap = [(values[start], start, end) for start, end in extents]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_value = heap[0][0]
        popped = [heapq.heappop(heap) for _ in range(min_count - 1)]
        target = heap[0][0]
        if target == min_value:
            while heap and heap[0][0] == min_value:
                popped.append(heapq.heappop(heap))
            yield min_value, [position for _, position, _ in popped]
            target += 1
        for _, position, end in popped:
            position = bisect_left(values, target, position, end)
            if position < end:
                heapq.heappush(heap, (values[position], position, end))
