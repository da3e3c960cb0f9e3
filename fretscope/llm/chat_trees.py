"""Format conversations as prefix trees, so that shared turns are stored and trained on only once.

Conversations are sorted by the hashes of their turns, which is the depth-first order of the global prefix tree. Each
task can therefore build trees of bounded size from one range partition, and a system prompt shared by most
conversations is spread over many tasks instead of causing skew.
"""

import re
from base64 import b64decode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, groupby, takewhile
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tiktoken import Encoding

from fretscope.llm.arrays import concat_ranges, find_true_runs
from fretscope.llm.tokenizing import broadcast_vocabulary

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

# Special tokens are assigned the first ids after the base vocabulary.
_SPECIAL_TOKENS = ("<|endoftext|>", TURN_START, TURN_END)

# The standard pre-tokenization pattern for byte-level BPE.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encode text in chunks, split at word boundaries where possible, since a very long word would stall the encoder.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,10000}(?= \S|\Z)|.{1,10000}", re.DOTALL)

_INT_LIST_TYPE = pa.list_(pa.int32())
_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_TREE_SCHEMA = pa.schema(
    {
        "input_ids": _INT_LIST_TYPE,
        "position_ids": _INT_LIST_TYPE,
        "loss_weights": _INT_LIST_TYPE,
        "nodes": pa.list_(
            pa.struct(
                {**_INTERVAL_FIELDS, "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS))}
            )
        ),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "node": pa.int32()})
        ),
    }
)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turns": _TURNS_TYPE,
        "loss_text": pa.string(),
        "formatted": pa.string(),
    }
)
_ROWS_PER_BATCH = 32

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Escape special tokens by inserting a backslash into every <|, including those that are already escaped."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def build_chat_trees(
    conversations: DataFrame,
    vocabulary_path: str,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Build tokenized prefix trees from (conv_id, turn, role, text) rows.

    Returns (tree_id, input_ids, position_ids, loss_weights, nodes, conversations).

    A turn is formatted as <|im_start|>, its role, a newline, its escaped text, <|im_end|> and a newline, and encoded
    with a byte-level vocabulary. Each node is one turn at [start, end) of `input_ids`, in depth-first order. Its tokens
    attend to earlier tokens of the same node and to the `ancestors` intervals. `position_ids` holds each token's
    position within its conversations. `loss_weights` is the number of conversations sharing the token for assistant
    text, and 0 otherwise. `conversations` maps each conversation to its last node.

    A new tree starts before `max_tokens` or `max_conversations` would be exceeded, and repeats the shared turns. A
    conversation over `max_tokens` gets its own tree and is never truncated, so each conversation must fit in one row.

    Turns are ordered by `turn`, nulls last, then by role and text; duplicate rows are kept. Null roles and texts are
    treated as empty, and rows with a null conv_id form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    vocabulary = broadcast_vocabulary(conversations.sparkSession, vocabulary_path)

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = _build_trees(
            _iter_conversations(batches),
            _load_template(vocabulary.value),
            max_tokens,
            max_conversations,
        )
        return _to_record_batches((tree.as_row() for tree in trees), _TREE_SCHEMA)

    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = F.sort_array(F.collect_list(F.struct(F.isnull("turn"), "turn", role, text)))
    grouped_df = conversations.groupBy(
        F.col("conv_id").cast("long").alias("conv_id")
    ).agg(
        F.transform(turns, lambda turn: F.struct(turn["role"], turn["text"])).alias(
            "turns"
        )
    )
    sorted_df = (
        grouped_df.withColumn(
            "path", F.transform("turns", lambda turn: F.xxhash64(turn))
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    trees_df = sorted_df.drop("path").mapInArrow(
        build_partition_trees, from_arrow_schema(_TREE_SCHEMA)
    )
    return trees_df.select(F.col("conversations")[0]["conv_id"].alias("tree_id"), "*")


def decode_conversations(trees: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode (conv_id, turns, loss_text, formatted) from the tokens that each conversation's last node attends to."""
    vocabulary = broadcast_vocabulary(trees.sparkSession, vocabulary_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _load_template(vocabulary.value)
        rows = (
            row
            for batch in batches
            for tree in batch.to_struct_array()
            for row in _decode_tree(tree, template)
        )
        return _to_record_batches(rows, _DECODED_SCHEMA)

    projected_df = trees.select("input_ids", "loss_weights", "nodes", "conversations")
    return projected_df.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))


class _ChatTemplate:
    """Encodes turns to token ids and decodes them, using byte-level BPE ranks in tiktoken's format."""

    def __init__(self, vocabulary: str):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(str.split, vocabulary.splitlines())
        }
        special_ids = {
            token: len(ranks) + index for index, token in enumerate(_SPECIAL_TOKENS)
        }
        self._encoding = Encoding(
            "chat",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        self._frame = lru_cache(maxsize=64)(
            partial(self._encoding.encode, allowed_special="all")
        )

    def _ids(self, text: str) -> list[int]:
        return [
            token
            for chunk in _TEXT_CHUNK_PATTERN.findall(text)
            for token in self._encoding.encode_ordinary(chunk)
        ]

    def encode(self, turn: Turn) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask of a turn."""
        role, text = turn
        parts = (
            self._frame(f"{TURN_START}{quote(role)}\n"),
            self._ids(escape(text)),
            self._frame(f"{TURN_END}\n"),
        )
        mask = np.repeat(
            [False, role == TRAINED_ROLE, False], [len(part) for part in parts]
        )
        return np.concatenate(parts).astype(np.int32), mask

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())

    @staticmethod
    def turns(formatted: str) -> list[Turn]:
        bodies = [
            turn.removeprefix(TURN_START).partition("\n")
            for turn in formatted.split(f"{TURN_END}\n")[:-1]
        ]
        return [(unquote(role), unescape(text)) for role, _, text in bodies]


@lru_cache(maxsize=1)
def _load_template(vocabulary: str) -> _ChatTemplate:
    return _ChatTemplate(vocabulary)


@dataclass
class _Node:
    number: int
    turn: Turn
    ids: np.ndarray
    mask: np.ndarray
    start: int
    ancestors: list[tuple[int, int]]
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token intervals of the ancestors and this node, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _PrefixTree:
    """A prefix tree built in depth-first order: a new conversation can share turns only with the previous one."""

    def __init__(self):
        self.nodes: list[_Node] = []
        self.path: list[_Node] = []
        self.conversations: list[tuple[int | None, int]] = []
        self.n_tokens = 0

    def shared_nodes(self, turns: list[Turn]) -> list[_Node]:
        return [
            node
            for node, _ in takewhile(
                lambda pair: pair[0].turn == pair[1], zip(self.path, turns)
            )
        ]

    def add(
        self,
        conv_id: int | None,
        turns: list[Turn],
        encoded: list[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        self.path = self.shared_nodes(turns)
        for turn, (ids, mask) in list(zip(turns, encoded))[len(self.path) :]:
            ancestors = self.path[-1].lineage() if self.path else []
            self.path.append(
                _Node(len(self.nodes), turn, ids, mask, self.n_tokens, ancestors)
            )
            self.nodes.append(self.path[-1])
            self.n_tokens += len(ids)
        for node in self.path:
            node.n_conversations += 1
        self.conversations.append((conv_id, self.path[-1].number))

    def as_row(self) -> tuple:
        prefix_lengths = [
            sum(end - start for start, end in node.ancestors) for node in self.nodes
        ]
        return (
            np.concatenate([node.ids for node in self.nodes]),
            concat_ranges(
                np.array(prefix_lengths),
                np.array([len(node.ids) for node in self.nodes]),
            ).astype(np.int32),
            np.concatenate(
                [node.mask * np.int32(node.n_conversations) for node in self.nodes]
            ),
            [(node.start, node.end, node.ancestors) for node in self.nodes],
            self.conversations,
        )


def _iter_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, list[Turn]]]:
    for batch in batches:
        for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
            yield conv_id, list(
                zip(*[field.to_pylist() for field in turns.values.flatten()])
            )


def _build_trees(
    conversations: Iterable[tuple[int | None, list[Turn]]],
    template: _ChatTemplate,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for conv_id, turns in conversations:
        encoded_prefix = [(node.ids, node.mask) for node in tree.shared_nodes(turns)]
        encoded_suffix = [
            template.encode(turn) for turn in turns[len(encoded_prefix) :]
        ]
        exceeds_max_tokens = (
            encoded_suffix
            and tree.n_tokens + sum(len(ids) for ids, _ in encoded_suffix) > max_tokens
        )
        if tree.nodes and (
            exceeds_max_tokens or len(tree.conversations) >= max_conversations
        ):
            yield tree
            tree = _PrefixTree()
        tree.add(conv_id, turns, encoded_prefix + encoded_suffix)
    if tree.nodes:
        yield tree


def _decode_tree(tree: pa.StructScalar, template: _ChatTemplate) -> Iterator[tuple]:
    ids = tree["input_ids"].values.to_numpy()
    weights = tree["loss_weights"].values.to_numpy()
    for node_index, conversations in groupby(
        tree["conversations"].as_py(), lambda conversation: conversation["node"]
    ):
        node = tree["nodes"][node_index].as_py()
        attended = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in [*node["ancestors"], node]
            ]
        )
        formatted = template.decode(ids[attended])
        loss_runs = [
            ids[attended[start:end]]
            for start, end in zip(*find_true_runs(weights[attended] > 0))
        ]
        decoded = (
            template.turns(formatted),
            "".join(unescape(template.decode(run)) for run in loss_runs),
            formatted,
        )
        yield from (
            (conversation["conv_id"], *decoded) for conversation in conversations
        )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
