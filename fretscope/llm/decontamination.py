"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Both sides keep the minimum k-gram hash of every sliding window, so a shared window produces the same fingerprint on
both. Each fingerprint stores the hashes of its surrounding windows, which lets a hit be extended to the full matching
run without shuffling any text. The benchmark is deduplicated to one row per fingerprint and per window, regardless of
how many items share it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope.llm.arrays import (
    to_list_array,
    hash_columns,
    chunk_batches,
    concat_ranges,
)
from fretscope.llm.words import Words
from fretscope.llm.worker_memory import get_stage_cache
from fretscope.operators.joins import MAX_BROADCAST_ROWS, skew_safe_join
from fretscope.scratch import checkpoint, checkpoint_and_count
from fretscope.shipping import ship_package

# All ASCII characters except digits and letters (text is lower-cased first).
_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_FINGERPRINT_SCHEMA = "fingerprint long, start long, around array<long>"

# The broadcast bitmap filter is capped at 32 MB. As it fills, more false positives reach the join; no match is lost.
_BITMAP_BITS_PER_FINGERPRINT = 1024
_MAX_SIEVE_BITS = 1 << 28


@dataclass(frozen=True)
class ContaminationResult:
    """Holds `documents` (doc_id, n_words, n_hit, spans, groups) and `groups`, which maps each `group` to its item_ids.

    A group is the set of items that contain a given window, so a prompt that all items begin with forms one group.
    """

    documents: DataFrame
    groups: DataFrame

    def with_items(self, *summary_exprs: str) -> DataFrame:
        """Return the documents with their sorted distinct `item_ids`, or with the given SQL expressions over them.

        These are computed once per distinct set of matched groups rather than once per document.
        """
        documents = checkpoint(self.documents)
        exploded_df = (
            documents.select("groups")
            .distinct()
            .withColumn("group", F.explode_outer("groups"))
        )
        item_ids = F.expr(
            "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
        )
        item_ids_df = (
            exploded_df.join(self.groups, "group", "left")
            .groupBy("groups")
            .agg(item_ids)
        )
        summary_df = checkpoint(
            item_ids_df.selectExpr("groups", *summary_exprs or ["item_ids"])
        )
        return skew_safe_join(documents, summary_df, ["groups"]).drop("groups")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> ContaminationResult:
    """Find the overlap between each row of `docs` and the benchmark items (item_id, text).

    A-Z are lower-cased, and text is split into words at non-alphanumeric ASCII characters. Words are compared by
    64-bit hash. A window is `window_words` consecutive words of an item, or all words of a shorter item. Every
    occurrence of a window is found. `spans` are the word ranges covered by matches (0-based, end exclusive), and
    `n_hit` is their total length. `gram_words` does not affect the result.

    Null and blank texts have no words. Duplicate rows and null doc_ids each get an output row. Item ids need not be
    unique; an item with a null id still matches but is not listed. Other columns are ignored, texts are never
    truncated, and an empty benchmark produces no matches.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    ship_package(docs.sparkSession.sparkContext)
    items_df = checkpoint(_fingerprint_benchmark(benchmark, window_words, gram_words))
    fingerprints_df = checkpoint(items_df.select("fingerprint", "length").distinct())
    n_fingerprints, lengths = fingerprints_df.agg(
        F.count("*"), F.collect_set("length")
    ).first()
    window_items_df = (
        _explode_windows(items_df)
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    windows_df, n_windows = checkpoint_and_count(
        window_items_df.withColumn("group", F.xxhash64("item_ids"))
    )
    hashed_docs_df = checkpoint(
        _fingerprint_documents(
            docs,
            _build_bitmap_filter(fingerprints_df, n_fingerprints),
            lengths or [window_words],
            gram_words,
        )
    )

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, n_keys: int, join_key: str
    ) -> DataFrame:
        if n_keys <= MAX_BROADCAST_ROWS:
            return df.join(F.broadcast(lookup_df), join_key)
        return skew_safe_join(df, lookup_df, [join_key], "inner")

    hits_df = join_lookup(
        hashed_docs_df.select("row", F.inline("marks")),
        fingerprints_df,
        n_fingerprints,
        "fingerprint",
    )
    runs_df = join_lookup(
        _explode_windows(hits_df),
        windows_df.select("window", "group"),
        n_windows,
        "window",
    )
    matches_df = runs_df.groupBy("row").agg(
        F.sort_array(F.collect_set("group")).alias("groups"),
        F.collect_set(F.struct("start", "length")).alias("runs"),
    )
    hit_positions_sql = "array_distinct(flatten(transform(runs, run -> sequence(run.start, run.start + run.length - 1))))"
    documents = (
        hashed_docs_df.drop("marks")
        .join(
            matches_df.selectExpr(
                "row", "groups", f"sort_array({hit_positions_sql}) AS hit"
            ),
            "row",
            "left",
        )
        .withColumns({name: F.coalesce(name, F.array()) for name in ("groups", "hit")})
        .select(
            "doc_id",
            "n_words",
            F.size("hit").cast("long").alias("n_hit"),
            _positions_to_spans("hit"),
            "groups",
        )
    )
    return ContaminationResult(
        documents, windows_df.select("group", "item_ids").distinct()
    )


def winnow(grams: np.ndarray, window_starts: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash (rightmost on ties) in each window of `width` k-grams."""
    n_windows = max(0, len(grams) - width + 1)
    min_hashes = grams[:n_windows]
    min_shifts = np.zeros(n_windows, np.int32)
    for shift in range(1, width):
        candidates = grams[shift : shift + n_windows]
        min_shifts = np.maximum(
            min_shifts, np.int32(shift) * (candidates <= min_hashes)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    is_selected = np.zeros(len(grams), bool)
    is_selected[window_starts + min_shifts[window_starts]] = True
    return np.flatnonzero(is_selected)


def _compute_fingerprints(
    words: Words,
    n_windows: np.ndarray,
    length: int,
    gram_words: int,
    sieve: np.ndarray | None,
) -> pa.Table:
    """Fingerprint each text's windows of `length` words, attaching the hashes of all windows around each fingerprint.

    The first surrounding window begins at `start`. Windows that extend outside the text get a hash of 0.
    """
    gram_size = min(gram_words, length)
    max_shift = length - gram_size
    grams = words.grams(gram_size)
    positions = winnow(grams, concat_ranges(words.starts, n_windows), max_shift + 1)
    fingerprints = (grams[positions] + np.uint64(length)).view(np.int64)
    if sieve is not None:
        passes_filter = (
            sieve[(fingerprints >> 6) & (len(sieve) - 1)] >> (fingerprints & 63) & 1
        ).astype(bool)
        positions = positions[passes_filter]
        fingerprints = fingerprints[passes_filter]
    text_indices = np.searchsorted(words.starts, positions, "right") - 1
    absolute_starts = positions[:, None] + np.arange(-max_shift, 1)
    starts = absolute_starts - words.starts[text_indices, None]
    hashes = hash_columns(
        *[words.hashes[absolute_starts.ravel() + offset] for offset in range(length)]
    ) + np.uint64(length)
    in_bounds = (starts >= 0) & (starts < n_windows[text_indices, None])
    window_hashes = to_list_array(
        (max_shift + 1) * np.arange(len(positions) + 1),
        hashes.view(np.int64) * in_bounds.ravel(),
    )
    return pa.table(
        [text_indices, fingerprints, starts[:, 0], window_hashes],
        ["text", "fingerprint", "start", "around"],
    )


def _explode_windows(marks: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per `window` that may contain it, with that window's `start`."""
    windows_df = marks.select(
        "*", F.posexplode("around").alias("shift", "window")
    ).filter("window != 0")
    return windows_df.withColumn("start", F.col("start") + F.col("shift")).drop(
        "around", "shift"
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_stage_cache()
        for batch in chunk_batches(batches):
            words = Words.of(batch["text"], _SEPARATORS, window_words)
            lengths = np.minimum(words.counts, window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                n_windows = np.where(lengths == length, words.counts - length + 1, 0)
                fingerprints = _compute_fingerprints(
                    words, n_windows, length, gram_words, sieve=None
                )
                fingerprints = fingerprints.append_column(
                    "length", pa.repeat(length, len(fingerprints))
                )
                fingerprints = fingerprints.append_column(
                    "item_id", batch["item_id"].take(fingerprints["text"])
                )
                yield from fingerprints.drop_columns("text").to_batches()

    items_df = benchmark.select("item_id", F.col("text").cast("string"))
    return items_df.mapInArrow(
        fingerprint_partition,
        f"{_FINGERPRINT_SCHEMA}, length long, item_id {items_df.schema[0].dataType.simpleString()}",
    )


def _build_bitmap_filter(fingerprints_df: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a bitmap with a bit set for each benchmark fingerprint, indexed by the fingerprint's low bits."""
    n_cells = (
        min(
            1 << (_BITMAP_BITS_PER_FINGERPRINT * (n_fingerprints + 1)).bit_length(),
            _MAX_SIEVE_BITS,
        )
        // 64
    )
    cell = F.expr(f"shiftright(fingerprint, 6) & {n_cells - 1}").alias("cell")
    cell_bits = (
        fingerprints_df.groupBy(cell)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return bitmap


def _fingerprint_documents(
    docs: DataFrame, sieve: np.ndarray, lengths: list[int], gram_words: int
) -> DataFrame:
    """Return each document with its fingerprints that pass the bitmap filter `sieve`.

    Also adds a `row` id, which is stable only once the result is checkpointed.
    """
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(sieve)

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_stage_cache()
        for batch in chunk_batches(batches):
            words = Words.of(batch["text"], _SEPARATORS, max(lengths))
            fingerprints = pa.concat_tables(
                _compute_fingerprints(
                    words,
                    np.maximum(words.counts - length + 1, 0),
                    length,
                    gram_words,
                    bitmap_broadcast.value,
                )
                for length in lengths
            ).sort_by("text")
            offsets = np.searchsorted(
                fingerprints["text"].to_numpy(), np.arange(len(batch) + 1)
            )
            fields = [column.combine_chunks() for column in fingerprints.columns[1:]]
            fingerprint_lists = to_list_array(
                offsets,
                pa.StructArray.from_arrays(fields, fingerprints.column_names[1:]),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "marks": fingerprint_lists,
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    hashed_docs_df = texts_df.mapInArrow(
        fingerprint_partition,
        f"doc_id long, n_words long, marks array<struct<{_FINGERPRINT_SCHEMA}>>",
    )
    return hashed_docs_df.withColumn("row", F.monotonically_increasing_id())


def _positions_to_spans(positions_col: str) -> Column:
    """Collapse ascending positions into (start, end) spans of consecutive values."""
    run_starts = F.filter(
        positions_col,
        lambda pos, index: ~F.get(positions_col, index - 1).eqNullSafe(pos - 1),
    )
    run_ends = F.filter(
        positions_col,
        lambda pos, index: ~F.get(positions_col, index + 1).eqNullSafe(pos + 1),
    )
    spans = F.zip_with(
        run_starts,
        run_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    return spans.alias("spans")
