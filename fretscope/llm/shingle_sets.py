"""Reduce each document to the shingles it shares with at least one other document.

Most shingles occur in only one document and cannot contribute to any intersection. Two shuffles filter them out:
postings are first bucketed by shingle, then the shared ones are bucketed by document. Postings are packed into
arrays because one row per posting would double the shuffle size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from fretscope.llm.arrays import (
    to_list_array,
    is_run_start,
    from_list_array,
    mix64,
    offsets_to_row_indices,
    chunk_batches,
    concat_ranges,
    run_offsets,
)
from fretscope.llm.words import WHITE_SPACE, Words
from fretscope.llm.worker_memory import get_stage_cache

# Posting kinds: the value is a shingle not yet known to be shared, a shared shingle, or the document's set size.
_UNDECIDED, _SHARED, _SIZE = range(3)

_PACKED_SCHEMA = "bucket long, first_id long, id_steps array<long>, values array<long>, kinds array<tinyint>"
_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, digest binary, shared array<long>"
_CHUNK_BYTES = 2 << 20


def find_shared_shingles(
    docs: DataFrame, shingle_words: int, threshold_percent: int, n_buckets: int
) -> DataFrame:
    """Return (doc_id, n_shingles, digest, shared) for each document. Document ids must be unique.

    `digest` is a hash of the set size and the shared shingles. It is null if less than `threshold_percent` of the set
    is shared, which rules out any match. `shared` holds the sorted shared shingles in at least one row per digest.
    """
    postings = docs.mapInArrow(
        partial(_emit_postings, shingle_words=shingle_words, n_buckets=n_buckets),
        _PACKED_SCHEMA,
    )

    def filter_shared(packed: pa.Table) -> pa.Table:
        get_stage_cache()
        shared = _drop_singleton_postings(_Postings.unpack(packed))
        return pa.table(shared.pack(_bucket(shared.ids, n_buckets)))

    def aggregate_by_doc(packed: pa.Table) -> pa.Table:
        get_stage_cache()
        return _aggregate_postings(_Postings.unpack(packed), threshold_percent)

    return (
        postings.groupBy("bucket")
        .applyInArrow(filter_shared, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(aggregate_by_doc, _SHINGLE_SET_SCHEMA)
    )


class _Postings(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    kinds: np.ndarray

    @classmethod
    def concat(cls, parts: list["_Postings"]) -> "_Postings":
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def unpack(cls, packed: pa.RecordBatch | pa.Table) -> "_Postings":
        offsets, deltas = from_list_array(packed["id_steps"])
        prefix_sums = np.cumsum(deltas)
        ids = (
            prefix_sums
            + (packed["first_id"].to_numpy() - prefix_sums[offsets[:-1]])[
                offsets_to_row_indices(offsets)
            ]
        )
        return cls(
            ids,
            from_list_array(packed["values"])[1],
            from_list_array(packed["kinds"])[1],
        )

    def pack(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack the postings into one row per bucket. Ids are delta-encoded so that they compress well."""
        order = np.argsort(buckets, kind="stable")
        (ids, values, kinds), offsets = self.take(order), run_offsets(buckets[order])
        list_cols = {
            "id_steps": np.diff(ids, prepend=ids[:1]),
            "values": values,
            "kinds": kinds,
        }
        scalar_cols = {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
            "first_id": ids[offsets[:-1]],
        }
        return pa.record_batch(
            scalar_cols
            | {
                name: to_list_array(offsets, column)
                for name, column in list_cols.items()
            }
        )

    def take(self, selection: np.ndarray) -> "_Postings":
        return _Postings(*(column[selection] for column in self))


def _bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], shingle_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one posting per distinct shingle of each document, plus one holding the document's shingle count.

    Within a chunk, only the first posting of each shingle is bucketed by shingle. The rest are known to be shared and
    are bucketed by document, which avoids skew from hot keys such as a line found in a third of all documents.
    """
    get_stage_cache()
    for batch in chunk_batches(batches, _CHUNK_BYTES):
        ids = batch["doc_id"].to_numpy()
        words = Words.of(batch["text"], WHITE_SPACE, shingle_words)
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingles = words.grams(shingle_words)[concat_ranges(words.starts, counts)].view(
            np.int64
        )
        rows = np.repeat(np.arange(len(ids)), counts)

        order = np.argsort(shingles, kind="stable")
        distinct_indices = order[is_run_start(shingles[order], rows[order])]
        shingle_offsets = run_offsets(shingles[distinct_indices])
        doc_freq = np.zeros(len(shingles), np.int32)
        is_first = np.zeros(len(shingles), bool)
        doc_freq[distinct_indices] = np.diff(shingle_offsets)[
            offsets_to_row_indices(shingle_offsets)
        ]
        is_first[distinct_indices[shingle_offsets[:-1]]] = True

        is_distinct = doc_freq > 0
        kinds = np.where(doc_freq > 1, np.int8(_SHARED), np.int8(_UNDECIDED))
        postings = _Postings(ids[rows], shingles, kinds).take(is_distinct)
        sizes = _Postings(
            ids,
            np.bincount(rows[is_distinct], minlength=len(ids)),
            np.full(len(ids), _SIZE, np.int8),
        )
        bucket_keys = np.concatenate(
            [np.where(is_first[is_distinct], postings.values, postings.ids), ids]
        )
        yield _Postings.concat([postings, sizes]).pack(_bucket(bucket_keys, n_buckets))


def _drop_singleton_postings(postings: _Postings) -> _Postings:
    """Drop undecided postings whose shingle occurs only once in the bucket."""
    sorted_shingles = np.sort(postings.values[postings.kinds != _SIZE])
    duplicates = pa.array(sorted_shingles[~is_run_start(sorted_shingles)])
    is_duplicate = pc.is_in(postings.values, duplicates).to_numpy(zero_copy_only=False)
    return postings.take(is_duplicate | (postings.kinds != _UNDECIDED))


def _aggregate_postings(postings: _Postings, threshold_percent: int) -> pa.Table:
    is_size = postings.kinds == _SIZE
    sizes, shingles = postings.take(is_size), postings.take(~is_size)
    sizes, shingles = sizes.take(np.argsort(sizes.ids)), shingles.take(
        np.argsort(shingles.ids, kind="stable")
    )
    starts, ends = (
        np.searchsorted(shingles.ids, sizes.ids, side) for side in ("left", "right")
    )
    digests = [None] * len(starts)
    shared_sets = [None] * len(starts)
    seen = set()
    for row in np.flatnonzero(
        (ends > starts) & (100 * (ends - starts) >= threshold_percent * sizes.values)
    ):
        shared = np.sort(shingles.values[starts[row] : ends[row]])
        digests[row] = xxhash.xxh3_128_digest(
            shared.tobytes(), seed=int(sizes.values[row])
        )
        if digests[row] not in seen:
            seen.add(digests[row])
            shared_sets[row] = shared
    digests = pa.array(digests, pa.binary())
    shared_sets = pa.array(shared_sets, pa.list_(pa.int64()))
    return pa.table(
        {
            "doc_id": sizes.ids,
            "n_shingles": sizes.values,
            "digest": digests,
            "shared": shared_sets,
        }
    )
