"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022): split a text in three and move the middle to the end.

Texts stay in their Arrow buffer as UTF-8 bytes. A sparse index of multibyte characters maps split points to byte
offsets, and the segments are copied directly from the buffer. No decoding or shuffle is needed.
"""

from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fretscope.llm.arrays import chunk_slices
from fretscope.llm.multibyte import MultibyteIndex
from fretscope.llm.worker_memory import get_stage_cache
from fretscope.shipping import ship_package

_PREFIX, _MIDDLE, _SUFFIX = range(3)
_PLAIN, _PSM, _SPM = range(3)
_PART_ORDER_BY_FORM = {
    "plain": (_PREFIX, _MIDDLE, _SUFFIX),
    "psm": (_PREFIX, _SUFFIX, _MIDDLE),
    "spm": (_SUFFIX, _PREFIX, _MIDDLE),
}

_LENGTH_COLUMNS = ("prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")
_INFILL_RESULT_TYPE = pa.struct(
    {
        "n": pa.int64(),
        **dict.fromkeys(_LENGTH_COLUMNS, pa.int64()),
        "output": pa.string(),
    }
)


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, middle and suffix."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def are_unambiguous(self) -> bool:
        """Return True if no sentinel contains another and none can partially overlap itself or another."""
        overlaps = (
            a.endswith(b[:size])
            for a, b in product(self, self)
            for size in range(1, len(b))
        )
        return not any(a in b for a, b in permutations(self, 2)) and not any(overlaps)


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    by_bytes: bool = False,
    seed: int = 1,
) -> DataFrame:
    """Add `form`, `output`, the text length `n` in code points, and the prefix and middle lengths in chars and bytes.

    `percent` of the documents are transformed, and `spm_percent` of those start with the suffix ('spm') rather than
    the prefix ('psm'). The first four 32-bit words of the SHA-256 of '{seed}:{doc_id}' determine the two split points,
    whether to transform, and the order. Split points are uniform over the n + 1 code point boundaries; with `by_bytes`,
    they are uniform over bytes and rounded down to a character boundary. Equal split points give an empty middle.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay 'plain', with null prefix and middle
    lengths. A null doc_id is hashed as an empty string, and duplicate rows are split identically. Texts are never
    truncated, existing columns with the output names are overwritten, and empty input gives empty output.
    """
    if not (
        0 <= percent <= 100 and 0 <= spm_percent <= 100 and sentinels.are_unambiguous()
    ):
        raise ValueError(
            "percentages must lie in 0..100, and sentinels must neither contain nor overlap each other"
        )
    ship_package(docs.sparkSession.sparkContext)

    @F.arrow_udf(from_arrow_type(_INFILL_RESULT_TYPE))
    def apply_fim(
        texts: pa.Array, forms: pa.Array, first_hash: pa.Array, second_hash: pa.Array
    ) -> pa.Array:
        get_stage_cache()
        forms, split_hashes = forms.to_numpy(), np.column_stack(
            [first_hash.to_numpy(), second_hash.to_numpy()]
        )
        chunks = [
            _split_and_reorder(
                texts[rows], forms[rows], split_hashes[rows], sentinels, by_bytes
            )
            for rows in chunk_slices(texts)
        ]
        return pa.chunked_array(chunks, _INFILL_RESULT_TYPE).combine_chunks()

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    first_hash, second_hash, sample_hash, order_hash = (
        F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    is_plain = (
        (text == "")
        | F.greatest(*map(text.contains, sentinels))
        | (sample_hash % 100 >= percent)
    )
    form = (
        F.when(is_plain, _PLAIN)
        .when(order_hash % 100 < spm_percent, _SPM)
        .otherwise(_PSM)
    )

    # Marked non-deterministic only to stop Spark from inlining the UDF call into every use of its result.
    fim_df = docs.withColumn("form", form).withColumn(
        "output", apply_fim.asNondeterministic()(text, "form", first_hash, second_hash)
    )
    fields = {field.name: F.col("output")[field.name] for field in _INFILL_RESULT_TYPE}
    return fim_df.withColumns(
        {"form": F.lit(list(_PART_ORDER_BY_FORM))[F.col("form")], **fields}
    )


def restore_original_text(
    output: Column | str, form: Column | str, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the input text of `fill_in_middle` from its `output` and `form` columns."""
    head, middle = (
        F.substring_index(output, sentinels.middle, side) for side in (1, -1)
    )

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        return F.substring_index(
            F.substring_index(head, start_sentinel, -1), end_sentinel, 1
        )

    restored = F.concat(
        extract_between(sentinels.prefix, sentinels.suffix),
        middle,
        extract_between(sentinels.suffix, sentinels.prefix),
    )
    return F.when(F.concat(form) == "plain", F.concat(output)).otherwise(restored)


def _split_and_reorder(
    texts: pa.Array,
    forms: np.ndarray,
    split_hashes: np.ndarray,
    sentinels: Sentinels,
    by_bytes: bool,
) -> pa.StructArray:
    """Split and reorder a chunk of texts using one shared index. Offsets are relative to the start of the chunk."""
    byte_offsets, data = _to_string_buffers(texts)
    index = MultibyteIndex(np.frombuffer(data, np.uint8))
    char_offsets = index.character_of(byte_offsets)

    def sample_splits(offsets: np.ndarray) -> np.ndarray:
        return offsets[:-1, None] + np.sort(
            split_hashes % (np.diff(offsets)[:, None] + 1)
        )

    split_points = (
        index.character_of(sample_splits(byte_offsets))
        if by_bytes
        else sample_splits(char_offsets)
    )
    char_starts = np.column_stack([char_offsets[:-1], split_points])
    byte_starts = index.byte_of(char_starts)

    # `pieces` holds three parts per text, then the sentinels and an empty string. Each output concatenates six pieces.
    parts = _from_string_buffers(np.append(byte_starts, len(data)), data)
    pieces = pa.concat_arrays([parts, pa.array([*sentinels, ""], parts.type)])
    part_order = np.array(list(_PART_ORDER_BY_FORM.values()))[forms]
    is_plain = forms == _PLAIN
    sentinel_indices = len(parts) + np.where(
        is_plain[:, None], len(sentinels), part_order
    )
    piece_indices = np.stack(
        [sentinel_indices, 3 * np.arange(len(texts))[:, None] + part_order], axis=2
    )
    piece_offsets, output = _to_string_buffers(pieces.take(piece_indices.ravel()))

    lengths = [
        pa.array(column, mask=is_plain)
        for column in np.hstack([np.diff(char_starts), np.diff(byte_starts)]).T
    ]
    columns = [
        pa.array(np.diff(char_offsets)),
        *lengths,
        _from_string_buffers(piece_offsets[::6], output).cast(pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, type=_INFILL_RESULT_TYPE)


def _to_string_buffers(texts: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return the zero-based offsets and the data buffer of a string array. The array must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return offsets - offsets[0], (data or pa.py_buffer(b""))[offsets[0] : offsets[-1]]


def _from_string_buffers(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), data
    )
