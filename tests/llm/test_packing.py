import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fretscope.llm import queries, tokenizing
from fretscope.llm.packing import OpenWindows, Piece, pack_documents, packed
from fretscope.llm.tokenizing import (
    TextEncoder,
    CachingWordEncoder,
    resolve_vocabulary_path,
)
from tests.llm.corpus import frame, get_executed_plan, stored, with_conflicting_columns

FRAGMENTS = [
    *"aBsΣİJé漢😀19'.,!)* \t\n\x0b\x00\x1c\x85\u00a0\u0301\u030c",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_vocabulary_path(queries.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def word_encoder(vocabulary) -> CachingWordEncoder:
    return CachingWordEncoder(Tokenizer.from_file(vocabulary).to_str())


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoding_matches_full_text_encoding(word_encoder, texts):
    column = pa.array(texts, pa.string())
    for actual, expected in zip(
        word_encoder.encode(column), TextEncoder.encode(word_encoder, column)
    ):
        assert actual.tolist() == expected.tolist()


def test_encoding_is_correct_after_cache_eviction(word_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_CACHED_IDS", 1)
    for text in ("one two three", "three four"):
        assert (
            word_encoder.encode(pa.array([text]))[1].tolist()
            == word_encoder.tokenizer.encode(text).ids
        )


def test_best_level_minimizes_sum_of_squares():
    rng, windows = Random(1), OpenWindows(12)
    for _ in range(500):
        size = rng.randint(1, 12)

        def compute_sum_of_squares(level: int) -> int:
            counts = windows.counts.copy()
            counts[level] -= 1
            counts[level + size] += 1
            return int((counts[1:-1] ** 2).sum())

        candidate_levels = [
            level
            for level in range(12 - size, -1, -1)
            if level == 0 or windows.counts[level]
        ]
        assert windows.best_level(size) == min(
            candidate_levels, key=compute_sum_of_squares
        )
        windows.place(Piece(0, size, 0, np.zeros(size)))


@pytest.mark.parametrize(
    ("top_up", "max_open", "most_padding"),
    [(False, 4096, 0.01), (True, 4096, 0.0002), (True, 20, 0.02)],
)
def test_padding_ratio_stays_below_threshold(top_up, max_open, most_padding):
    sizes = np.random.default_rng(2).integers(1, 150, 8000).tolist()
    windows = list(
        packed(
            (Piece(n, size, 0, np.zeros(size)) for n, size in enumerate(sizes)),
            100,
            top_up,
            max_open,
        )
    )
    token_counts = [sum(len(piece.ids) for piece in window) for window in windows]
    assert sum(token_counts) == sum(sizes) and max(token_counts) == 100
    assert 1 - sum(token_counts) / (100 * len(windows)) < most_padding


def test_closes_only_fullest_window_at_max_open():
    pieces = (
        Piece(n, size, 0, np.zeros(size)) for n, size in enumerate([60, 80, 70, 40, 30])
    )
    windows = packed(pieces, 100, top_up=False, max_open=2)
    assert [[len(piece.ids) for piece in window] for window in windows] == [
        [80],
        [60, 40],
        [70, 30],
    ]


def test_pieces_cover_stored_documents_without_gaps_or_overlaps(
    spark, data_dir, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = queries.packed_pieces(spark, data_dir).collect()
    doc_ids, texts = zip(*stored(data_dir, "documents", "doc_id", "text"))
    ids = {
        doc_id: [*encoding.ids, 1]
        for doc_id, encoding in zip(doc_ids, tokenizer.encode_batch(list(texts)))
    }
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("by_word", [False, True])
def test_handles_edge_case_rows(spark, vocabulary, by_word):
    docs = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a a"), (4, "a " * 100_000)]
    docs_df = with_conflicting_columns(frame(spark, docs), "ids", "sequence_id")
    sequences = pack_documents(
        docs_df, vocabulary, capacity=512, pad_id=7, by_word=by_word
    ).collect()
    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_padding = 0 if sequence.n_tokens.bit_count() == 1 else 512 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [7] * n_padding
        for piece in sequence.pieces:
            tokens_by_doc[piece.doc_id] += ids[piece.offset :][: piece.length]
    expected = {1: (1, 1), 2: (1, 1), 3: (4, 2), None: (3, 1), 4: (100_001, 1)}
    assert {
        doc_id: (len(ids), ids.count(1)) for doc_id, ids in tokens_by_doc.items()
    } == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packing_is_order_independent_and_avoids_shuffle(spark, vocabulary):
    docs = [(n, "a " * (n * 7 % 23)) for n in range(50)]
    forward_df, reversed_df = (
        pack_documents(frame(spark, rows).coalesce(1), vocabulary, 32)
        for rows in (docs, docs[::-1])
    )
    assert "Exchange" not in get_executed_plan(forward_df)
    assert forward_df.collect() == reversed_df.collect()


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(frame(spark, []), vocabulary).collect() == []
