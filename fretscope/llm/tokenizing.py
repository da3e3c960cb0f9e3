"""Tokenize text on executors using a vocabulary file from the `tokenizers` library."""

import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fretscope.llm.arrays import is_run_start, lengths_to_offsets
from fretscope.llm.words import WHITE_SPACE, concat_text_bytes, hash_slices
from fretscope.llm.worker_memory import kept_for_stage
from fretscope.shipping import ship_package

# Words are split on whitespace and between a letter and common trailing punctuation. All other bytes have kind 0.
_SPACE, _LETTER, _TRAILING = 1, 2, 3
_KINDS = {
    _SPACE: WHITE_SPACE,
    _LETTER: string.ascii_letters.encode(),
    _TRAILING: b".,;:!?#$%&*)",
}
_BYTE_KINDS = bytes(
    sum(kind for kind, members in _KINDS.items() if byte in members)
    for byte in range(256)
)

_END_OF_CYRILLIC = 0x530

# Each worker's cache uses a 50 MB hash table and is cleared once it holds more than about 50 MB of token ids.
_SLOT_BITS = 22
_MAX_CACHED_IDS = 10_000_000


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file (a few megabytes) on the driver and broadcast it, so executors need no local copy."""
    ship_package(spark.sparkContext)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and token ids for one or more texts. Nulls are treated as empty strings."""
        encodings = (
            self.tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids_per_text = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return lengths_to_offsets([len(ids) for ids in ids_per_text]), np.concatenate(
            ids_per_text
        )


class CachingWordEncoder(TextEncoder):
    """Encoder that caches token ids per word, for a roughly 10x speedup.

    The output matches `TextEncoder` provided that the tokenizer drops whitespace, treats each run of letters as a
    separate word, and normalises European letters independently of each other.
    """

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letters = filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC)))
        letter_splits = {
            letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in letters
        }
        self._spellings = {
            ord(letter): splits[0][0]
            for letter, splits in letter_splits.items()
            if len(splits) == 1
        }
        self._plain_word = re.compile(f"[{''.join(map(chr, self._spellings))}]+")
        self._model = self.tokenizer.model
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        data, text_offsets = concat_text_bytes(texts)
        kinds = np.frombuffer((b" " + data).translate(_BYTE_KINDS), np.uint8)
        is_punct_boundary = (kinds[:-1] == _LETTER) & (kinds[1:] == _TRAILING)
        is_space = kinds == _SPACE
        starts = np.flatnonzero(is_punct_boundary | (is_space[:-1] > is_space[1:]))
        ends = np.flatnonzero(is_punct_boundary | (is_space[:-1] < is_space[1:]))

        cache_indices = self._word_numbers(data, starts, ends)
        buffers = [None, pa.py_buffer(self._byte_offsets), pa.py_buffer(self._ids)]
        cached = pa.Array.from_buffers(
            pa.binary(), len(self._byte_offsets) - 1, buffers
        )
        _, offsets, ids = cached.take(cache_indices).buffers()
        offsets = (
            np.frombuffer(offsets, np.int32)[np.searchsorted(starts, text_offsets)]
            // self._ids.itemsize
        )
        return offsets, np.frombuffer(ids, np.uint32, offsets[-1])

    def _forget(self) -> None:
        self._slot_hashes, self._slot_numbers = (
            np.zeros(1 << _SLOT_BITS, dtype) for dtype in (np.uint64, np.int32)
        )
        self._byte_offsets, self._ids = array("i", [0]), array("I")

    def _word_numbers(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each word's cache index, encoding any misses. The cache is direct-mapped, so collisions evict."""
        hashes = hash_slices(data, starts, ends)
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        cache_indices = self._slot_numbers.take(slots)
        misses = np.flatnonzero(self._slot_hashes.take(slots) != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        cache_indices[misses] = len(self._byte_offsets) - 1 + inverse
        new_words = misses[first_indices]
        for start, end in zip(starts[new_words].tolist(), ends[new_words].tolist()):
            self._ids.extend(self._word_ids(data[start:end].decode()))
            self._byte_offsets.append(len(self._ids) * self._ids.itemsize)
        new_words = new_words[is_run_start(slots[new_words])]
        self._slot_hashes[slots[new_words]], self._slot_numbers[slots[new_words]] = (
            hashes[new_words],
            cache_indices[new_words],
        )
        return cache_indices

    def _word_ids(self, word: str) -> list[int]:
        """Tokenize a word. Letter-only words skip the normalizer and pre-tokenizer, which would take 3x as long."""
        if self._plain_word.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


@kept_for_stage
def encoder_for(vocabulary: str, by_word: bool) -> TextEncoder:
    """Return this Python worker's encoder, cached across all tasks of a stage."""
    return CachingWordEncoder(vocabulary) if by_word else TextEncoder(vocabulary)
