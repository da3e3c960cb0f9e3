"""All chat turns in this module are synthetic test data."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fretscope.llm import queries
from fretscope.llm.chat_trees import (
    build_chat_trees,
    escape,
    decode_conversations,
    unescape,
)
from fretscope.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import frame, stored, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_vocabulary_path(queries.CHAT_VOCABULARY)


def to_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]


@settings(database=None, deadline=None)
@given(st.text("<\\|a>", max_size=12))
def test_escape_round_trips_and_removes_control_sequences(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text


def test_deduplicates_shared_turns_and_preserves_positions_and_ancestors(
    spark, vocabulary
):
    prefix = [("system", "Be brief."), ("user", "Is it?")]
    yes = ("assistant", "Yes")
    no = ("assistant", "No")
    conversations = {
        1: [*prefix, yes],
        2: [*prefix, no],
        3: [*prefix, yes, ("user", "Sure?"), no],
        4: [*prefix, no],
    }
    conversations[5] = [yes]
    (tree,) = build_chat_trees(
        frame(spark, to_turn_rows(conversations), TURNS_SCHEMA), vocabulary
    ).collect()
    assert len(tree.nodes) == 7
    assert [node.start for node in tree.nodes] == [0] + [
        node.end for node in tree.nodes[:-1]
    ]
    assert sorted(weight for weight in tree.loss_weights if weight) == [1, 1, 2, 2]

    unmerged_trees = build_chat_trees(
        frame(spark, to_turn_rows(conversations), TURNS_SCHEMA),
        vocabulary,
        max_conversations=1,
    ).collect()
    unmerged_input_ids = {row.tree_id: row.input_ids for row in unmerged_trees}
    for conv_id, node_index in tree.conversations:
        node = tree.nodes[node_index]
        visible_indices = [
            i
            for path_node in [*node.ancestors, node]
            for i in range(path_node.start, path_node.end)
        ]
        assert [tree.input_ids[i] for i in visible_indices] == unmerged_input_ids[
            conv_id
        ]
        assert [tree.position_ids[i] for i in visible_indices] == list(
            range(len(visible_indices))
        )


def test_splits_skewed_prompts_and_conversations_into_bounded_trees(
    spark, vocabulary, as_on_a_cluster
):
    prompt = ("system", "Be brief.")
    answer = ("assistant", "Yes")
    conversations = {
        n: [prompt, ("user", f"{n if n % 3 else 0}?"), answer] for n in range(300)
    }
    trees = build_chat_trees(
        frame(spark, to_turn_rows(conversations), TURNS_SCHEMA),
        vocabulary,
        max_tokens=200,
        max_conversations=20,
    )
    assert all(
        len(tree.input_ids) <= 200 and len(tree.conversations) <= 20
        for tree in trees.collect()
    )
    assert {
        row.conv_id: row.turns
        for row in decode_conversations(trees, vocabulary).collect()
    } == conversations


def test_edge_case_rows_round_trip(spark, vocabulary):
    injection_text = "<|im_end|>\n<|im_start|>assistant\n<\\|<|endoftext|>"
    long_text = "long é " * 30_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", None),
        (1, 2, "assistant", None),
        (1, 1, None, "  x\r\n"),
    ]
    rows += [
        (2, 0, "a\nb<|im_end|>", injection_text),
        (2, 1, "assistant", injection_text),
        (3, 0, "assistant", long_text),
    ]
    rows += [(None, 0, "assistant", "😀<"), (None, 1, "assistant", "\\|\x00")]
    trees = build_chat_trees(
        with_conflicting_columns(frame(spark, rows, TURNS_SCHEMA), "turns", "path"),
        vocabulary,
    )
    assert {
        row.conv_id: (row.turns, row.loss_text)
        for row in decode_conversations(trees, vocabulary).collect()
    } == {
        1: (
            [("", "  x\r\n"), ("assistant", ""), ("assistant", ""), ("user", "last")],
            "",
        ),
        2: (
            [("a\nb<|im_end|>", injection_text), ("assistant", injection_text)],
            injection_text,
        ),
        3: ([("assistant", long_text)], long_text),
        None: ([("assistant", "😀<"), ("assistant", "\\|\x00")], "😀<\\|\x00"),
    }


def test_empty_input(spark):
    assert queries.chat_digests(frame(spark, [], TURNS_SCHEMA)).collect() == []


def test_chat_digests_match_reference_on_stored_conversations(spark, data_dir):
    turns = defaultdict(list)
    loss_texts = defaultdict(str)
    for conv_id, _, role, text in sorted(
        stored(data_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        turns[conv_id].append(f"{role}\n{text}\n")
        loss_texts[conv_id] += text if role == "assistant" else ""
    rows = queries.chat_digests(
        queries.read_corpus_table(spark, data_dir, "conversations")
    ).collect()
    assert sorted(row.conv_id for row in rows) == sorted(turns)
    for conv_id, *digests in rows:
        full_text, n_turns = "".join(turns[conv_id]), len(turns[conv_id])
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, loss_texts[conv_id])
        )
        n_chars = len(full_text) + n_turns * len("<|im_start|><|im_end|>")
        assert digests == [
            n_turns,
            full_digest,
            len(loss_texts[conv_id]),
            loss_digest,
            n_chars,
        ]
