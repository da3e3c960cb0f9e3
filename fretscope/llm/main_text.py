"""Main text extraction for web pages, using a linear-chain conditional random field (CRF) over their leaf blocks.

Each block is labelled as main text or boilerplate. Its features describe its ancestor elements, its own text and its
position in the page. Transition scores depend on how closely adjacent blocks are related in the DOM.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from fretscope.llm.fitting import bounded_sample, minimize_adagrad
from fretscope.llm.html_blocks import Block, Element, parse_leaf_blocks
from fretscope.shipping import ship_package

BLOCK_SEPARATOR = "\n\n"

# DOM relation between a block and the previous block.
_RELATIONS = _SIBLING, _NEAR, _FAR = range(3)

# Phrases that are typical of short notices and footers.
_BOILERPLATE_PATTERN = re.compile(
    "©|cookie|rights reserved|subscribe|sign up|log in|privacy|advertisement|sponsored|comment"
)
_MAX_NOTICE_CHARS = 200

_FORM_MARKS = frozenset({"in:form", "within:form"})
_WRAPPED_TEXT_RATIO = 0.8


@dataclass(frozen=True)
class BlockCRF:
    """CRF model: feature weights for the main text label, and transition scores indexed [relation][previous][next]."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def main_text(self, html: str) -> str:
        blocks = parse_leaf_blocks(html)
        scores = [
            sum([self.weights.get(name, 0.0) for name in names])
            for names in extract_block_features(blocks)
        ]
        labels = viterbi(
            scores,
            [
                self.transitions[relation]
                for relation in _adjacent_block_relations(blocks)
            ],
        )
        return BLOCK_SEPARATOR.join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )


def extract_main_text(pages: DataFrame, model: BlockCRF) -> DataFrame:
    """Add a `text` column with the main text blocks of `html`, in page order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null or empty HTML
    and pages without main text produce an empty string. Malformed markup is parsed on a best-effort basis, with no
    limit on page length or nesting depth. Duplicate rows get the same result, an existing `text` column is
    overwritten, and empty input returns an empty DataFrame.
    """
    sc = pages.sparkSession.sparkContext
    ship_package(sc)
    broadcast_model = sc.broadcast(model)

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.main_text(html.as_py() or "") for html in htmls],
            pa.string(),
        )

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call wherever its result is used.
    return pages.withColumn(
        "text", extract.asNondeterministic()(F.col("html").cast("string"))
    )


def fit_block_crf(
    labelled: DataFrame,
    max_pages: int = 800,
    max_chars: int = 20_000_000,
    steps: int = 60,
    penalty: float = 1.0,
) -> BlockCRF:
    """Fit a BlockCRF on (html, text) rows, where `text` is the expected main text.

    Training uses a sample of at most `max_pages` pages and `max_chars` characters in total. For an unlabelled crawl,
    generate the training rows with `page_examples`.
    """
    sample = bounded_sample(
        labelled.select("html", "text").dropna(subset="html"),
        "html",
        max_pages,
        max_chars,
    )
    pages = [parse_leaf_blocks(row.html) for row in sample]
    labels = np.array(
        [
            label
            for blocks, row in zip(pages, sample)
            for label in _label_blocks(blocks, row.text or "")
        ],
        int,
    )
    relations = np.array(
        [
            relation
            for blocks in pages
            for relation in _adjacent_block_relations(blocks)
        ],
        int,
    )
    features = [names for blocks in pages for names in extract_block_features(blocks)]
    feature_ids: dict[str, int] = {}
    columns = np.array(
        [
            feature_ids.setdefault(name, len(feature_ids))
            for names in features
            for name in names
        ],
        int,
    )
    rows = offsets_to_row_indices(
        lengths_to_offsets([len(names) for names in features])
    )

    offsets = lengths_to_offsets([len(blocks) for blocks in pages])
    non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
    observed = np.zeros((len(_RELATIONS), 2, 2))
    np.add.at(
        observed,
        (relations[non_initial], labels[non_initial - 1], labels[non_initial]),
        1,
    )

    def compute_gradients(
        weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.bincount(rows, weights[columns], len(labels))
        marginals, pair_marginals = forward_backward(
            scores, transitions[relations], offsets
        )
        expected = np.array(
            [
                pair_marginals[relations == relation].sum(axis=0)
                for relation in _RELATIONS
            ]
        )
        return (
            np.bincount(columns, (marginals - labels)[rows], len(feature_ids)),
            expected - observed,
        )

    weights, transitions = minimize_adagrad(
        compute_gradients, [(len(feature_ids),), observed.shape], steps, penalty
    )
    return BlockCRF(dict(zip(feature_ids, weights.tolist())), transitions.tolist())


def viterbi(
    scores: Sequence[float], transitions: Sequence[Sequence[Sequence[float]]]
) -> list[bool]:
    """Return the highest-scoring label sequence, where True means main text.

    `transitions[i]` scores the transition into block i. Ties resolve to boilerplate.
    """
    if not scores:
        return []
    best_out = 0.0
    best_in = scores[0]
    backpointers = []
    for score, ((out_out, out_in), (in_out, in_in)) in zip(scores[1:], transitions[1:]):
        to_out = (best_out + out_out, best_in + in_out)
        to_in = (best_out + out_in, best_in + in_in)
        backpointers.append((to_out[1] > to_out[0], to_in[1] > to_in[0]))
        best_out = max(to_out)
        best_in = max(to_in) + score
    labels = [best_in > best_out]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's marginal probability of being main text, and the pairwise marginals of its incoming edge.

    Vectorized across all chains. With only two labels, each message is a single number: the log odds of main text.
    """
    forward = scores.astype(float)
    backward = scores.astype(float)
    starts, lengths = offsets[:-1], np.diff(offsets)
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    for idx in indices_by_step:
        incoming = np.logaddexp(
            transitions[idx, 0], transitions[idx, 1] + forward[idx - 1, None]
        )
        forward[idx] += incoming[:, 1] - incoming[:, 0]
    pair_marginals = np.zeros(transitions.shape)
    for idx in reversed(indices_by_step):
        outgoing = transitions[idx] + backward[idx, None, None] * [0, 1]
        backward[idx - 1] += np.diff(
            np.logaddexp(outgoing[:, :, 0], outgoing[:, :, 1])
        )[:, 0]
        joint = outgoing + forward[idx - 1, None, None] * [[0], [1]]
        pair_marginals[idx] = np.exp(
            joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
        )
    return (1 + np.tanh((forward + backward - scores) / 2)) / 2, pair_marginals


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the feature names for each block of a single page."""
    containers = _find_containers(blocks)
    non_link_chars = Counter()
    n_blocks = Counter(containers)
    for block, container in zip(blocks, containers):
        non_link_chars[container] += len(block.text) - block.link_chars
    max_chars = max(non_link_chars.values(), default=0) or 1
    h1_indices = [i for i, block in enumerate(blocks) if block.element.tag == "h1"]
    title_idx = max(
        h1_indices,
        key=lambda i: (not blocks[i].link_chars, non_link_chars[containers[i]]),
        default=None,
    )
    page_marks = frozenset().union(*{block.element.marks for block in blocks})
    content_mark = next(
        (
            mark
            for mark in ("in:article", "in:main", "within:main")
            if mark in page_marks
        ),
        None,
    )

    # Ignore form marks when forms wrap most of the page, since they no longer help to distinguish blocks.
    form_chars = sum(
        len(block.text) for block in blocks if "in:form" in block.element.marks
    )
    ignored_marks = (
        _FORM_MARKS
        if form_chars > _WRAPPED_TEXT_RATIO * sum(len(block.text) for block in blocks)
        else frozenset()
    )

    features = []
    for i, (block, container) in enumerate(zip(blocks, containers)):
        element, text = block.element, block.text
        position = (
            "untitled"
            if title_idx is None
            else (i >= title_idx, _classify_relation(container, containers[title_idx]))
        )
        text_share = 4 * non_link_chars[container] // max_chars
        in_content = content_mark and content_mark in element.marks
        region = (
            "none" if ignored_marks and element.region == "form" else element.region
        )
        features.append(
            [
                "bias",
                f"tag:{element.tag}",
                f"region:{region}",
                f"region:{region}:{in_content}:{element.tag == 'h1'}",
                f"frame:{content_mark}:{in_content}",
                f"place:{position}",
                f"share:{text_share}",
                f"share:{text_share}:{position}",
                f"siblings:{min(n_blocks[container], 4)}",
                f"length:{min(len(text).bit_length(), 10)}",
                f"links:{-(-3 * block.link_chars // len(text))}",
                f"sentence:{text[-1] in '.!?'}",
                f"stock:{len(text) < _MAX_NOTICE_CHARS and bool(_BOILERPLATE_PATTERN.search(text.lower()))}",
                *sorted(element.marks - ignored_marks),
                *element.words,
            ]
        )
    return features


def _find_containers(blocks: list[Block]) -> list[Element]:
    """Return each block's container, skipping unmarked single-block containers, which only act as paragraphs."""
    n_blocks = Counter(block.element.container for block in blocks)

    def resolve_container(element: Element) -> Element:
        is_paragraph = (
            n_blocks[element] == 1
            and element.parent
            and element.parent.region == element.region
        )
        return (element.parent if is_paragraph else element).container

    return [resolve_container(block.element) for block in blocks]


def _classify_relation(container: Element, other: Element) -> int:
    if container is other:
        return _SIBLING
    return (
        _NEAR
        if container.parent is other
        or other.parent is container
        or container.parent is other.parent
        else _FAR
    )


def _adjacent_block_relations(blocks: list[Block]) -> list[int]:
    containers = _find_containers(blocks)
    return [
        _classify_relation(current, previous)
        for current, previous in zip(containers, containers[:1] + containers)
    ]


def _label_blocks(blocks: list[Block], main_text: str) -> list[bool]:
    """Return whether each block is part of `main_text`, using sequence alignment."""
    labels = [False] * len(blocks)
    expected_blocks = [
        " ".join(part.split()) for part in main_text.split(BLOCK_SEPARATOR)
    ]
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], expected_blocks, autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels
