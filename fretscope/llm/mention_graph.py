"""Graph construction for PII labelling: tokens, their features, and the chain and skip edges between them.

Function words are never PII, and neither are lowercase words unless they directly follow a cue word. Since their
label is fixed, they serve as features of neighbouring tokens rather than as nodes. About one token in eight remains.
"""

import re
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from fretscope.llm.arrays import (
    hash_columns,
    search_sorted,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from fretscope.llm.characters import (
    DIGIT,
    LETTER,
    LOWER,
    UPPER,
    to_code_points,
    kind_table,
    lower_case_table,
)
from fretscope.llm.personal_patterns import Span, is_card
from fretscope.llm.personal_words import CONJUNCTIONS, COPULAS, CUES, FUNCTION_WORDS
from fretscope.llm.skip_chain import NO_FEATURE, ChainGraph

(
    _TITLE,
    _GREETING,
    _NAMING,
    _CONTACT,
    _SPEECH,
    _SECRET,
    _PHONE,
    _ADDRESS,
    _INSTITUTION,
    _GIVEN_NAME,
) = range(1, 11)

# Type of chain edge to the previous node: none, a one-character gap on the same line, or any other gap.
APART, _CLOSE, _LOOSE = range(3)

# Type of gap that precedes a token.
_BLANK, _FULL_STOP, _OTHER_GAP = range(3)

_MAX_CUE_DISTANCE = 3
_LENGTH_BUCKETS = [2, 3, 4, 5, 6, 8, 12, 20, 32]

# The value assigned to a keyword like 'password' is a single token, and its punctuation gets its own character class.
_VALUE_PATTERN = re.compile(r"""([^\s"']{0,511}[^\s"'.,;:)\]}])""")
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:["']? *[:=] *| is:? +| +)["']?""" + _VALUE_PATTERN.pattern
)
_SYMBOL = 32


class Tokens:
    """A batch of texts tokenized into runs of letters and digits. Positions are relative to the start of the batch."""

    def __init__(self, texts: Sequence[str]):
        self.codes, self.offsets = to_code_points(texts)
        kinds = kind_table().take(self.codes) & (LETTER | DIGIT)
        self._split(kinds)

        def merge_into_token(text_idx: int, match: re.Match) -> None:
            value_kinds = kinds[self.offsets[text_idx] :][match.start(1) : match.end(1)]
            value_kinds[value_kinds == 0] = _SYMBOL

        secrets_by_text: dict[int, set[str]] = {}
        for token in np.flatnonzero(self.cues == _SECRET):
            text_idx = self.texts[token]
            match = _ASSIGNMENT_PATTERN.match(
                texts[text_idx], self.ends[token] - self.offsets[text_idx]
            )
            if match and not match[1].isalnum():
                merge_into_token(text_idx, match)
                secrets_by_text.setdefault(text_idx, set()).add(match[1])
        for text_idx, secrets in secrets_by_text.items():
            for occurrence in filter(
                lambda match: match[1] in secrets,
                _VALUE_PATTERN.finditer(texts[text_idx]),
            ):
                merge_into_token(text_idx, occurrence)
        if secrets_by_text:
            self._split(kinds)

    def _split(self, kinds: np.ndarray) -> None:
        self.starts, self.ends = find_true_runs(kinds > 0)
        self.texts = offsets_to_row_indices(np.searchsorted(self.starts, self.offsets))
        self.first_kinds, self.all_kinds = kinds[self.starts], np.bitwise_or.reduceat(
            kinds, self.starts
        )
        self.words = _hash_slices(
            lower_case_table().take(self.codes), self.starts, self.ends
        )
        self.cues = _lookup_word_list_ids(self.words, *CUES.values())

    def covered_by(
        self, spans: Sequence[Sequence[Span]], label_by_kind: dict[str, int]
    ) -> np.ndarray:
        """Label each token by the kind of the span it overlaps in its text, or with 0 if there is none."""
        labels = np.zeros(len(self.starts), np.int64)
        for offset, text_spans in zip(self.offsets, spans):
            for kind, start, end in text_spans:
                first = np.searchsorted(self.ends, offset + start, "right")
                labels[first : np.searchsorted(self.starts, offset + end)] = (
                    label_by_kind.get(kind, 0)
                )
        return labels

    def beside(
        self, values: np.ndarray, indices: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the value of the token `offset` positions from each index, or 0 if that is outside the same text."""
        neighbours = np.clip(indices + offset, 0, len(self.starts) - 1)
        return values[neighbours] * (
            (neighbours == indices + offset)
            & (self.texts[neighbours] == self.texts[indices])
        )

    def gaps_before(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of the gap between each given token and the previous one."""
        return (
            np.maximum(
                self.beside(self.ends, indices, -1), self.offsets[self.texts[indices]]
            ),
            self.starts[indices],
        )


class Mentions(NamedTuple):
    """Candidate PII tokens, with one `evidence` column per token. Positions are relative to each token's `text`."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    is_cued: np.ndarray
    is_common: np.ndarray
    tie: np.ndarray
    evidence: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, is_matched: np.ndarray) -> "Mentions":
        """Build mentions with their features as `evidence`. `is_matched` flags tokens already matched by a pattern."""
        cues = _propagate_cues_to_copulas(tokens)
        is_candidate = (tokens.all_kinds & (UPPER | DIGIT | _SYMBOL)) > 0
        is_candidate[1:] |= (cues[:-1] == _SECRET) & (
            tokens.texts[1:] == tokens.texts[:-1]
        )
        is_candidate[is_candidate] = (
            _lookup_word_list_ids(tokens.words[is_candidate], FUNCTION_WORDS) == 0
        )
        nodes = np.flatnonzero(
            is_candidate & (~is_matched | (tokens.all_kinds >= _SYMBOL))
        )

        cues[_find_conjunctions(tokens, nodes, cues, is_candidate)] = _CONTACT
        (prev_cue, prev_dist), (next_cue, next_dist) = (
            _find_nearest_cue(tokens, nodes, cues, is_candidate, direction)
            for direction in (-1, 1)
        )
        cue_gap = np.where(prev_cue > 0, _classify_gaps(tokens, nodes - prev_dist), 0)
        has_next_cue = np.isin(next_cue, (_SPEECH, _ADDRESS, _INSTITUTION))
        context = hash_columns(
            cues[nodes],
            prev_cue,
            prev_dist,
            cue_gap,
            next_cue * has_next_cue,
            next_dist * has_next_cue,
        )
        has_prev_cue = ~np.isin(prev_cue, (0, _ADDRESS, _INSTITUTION)) & (
            (cue_gap != _FULL_STOP) | (prev_cue == _TITLE)
        )
        is_cued = np.where(
            cues[nodes] > 0,
            cues[nodes] == _GIVEN_NAME,
            has_prev_cue | (next_cue == _SPEECH),
        )
        is_common = _has_lowercase_occurrence(tokens, nodes)
        signals = [
            (cues[nodes],),
            (prev_cue, prev_dist, cue_gap),
            (next_cue, next_dist),
            (is_common,),
        ]

        text_ids = tokens.texts[nodes]
        features = _extract_features(tokens, nodes, context, signals)
        bounds = (
            tokens.starts[nodes] - tokens.offsets[text_ids],
            tokens.ends[nodes] - tokens.offsets[text_ids],
        )
        return cls(
            text_ids,
            *bounds,
            tokens.words[nodes],
            is_cued,
            is_common,
            _chain_edge_types(tokens, nodes),
            features
        )

    def take(self, selection: np.ndarray) -> "Mentions":
        return Mentions(*(column[..., selection] for column in self))

    def graph(self) -> ChainGraph:
        """Build the skip-chain graph.

        Uncued repeats of a cued word have their features cleared in place, so they are labelled through their edges
        alone. This does not apply if the word is also a common word.
        """
        skip_edges = _build_skip_edges(
            hash_columns(self.text, self.word), self.is_cued & ~self.is_common
        )
        _, repeats = skip_edges[0]
        self.evidence[:, repeats[~self.is_cued[repeats]]] = NO_FEATURE
        chain_edges = [
            (dst - 1, dst)
            for dst in (
                np.flatnonzero(self.tie == edge_type) for edge_type in (_CLOSE, _LOOSE)
            )
        ]
        return ChainGraph(self.evidence, chain_edges, skip_edges)


def _find_nearest_cue(
    tokens: Tokens,
    nodes: np.ndarray,
    cues: np.ndarray,
    is_candidate: np.ndarray,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the kind of the nearest cue in `direction` and the number of tokens in between.

    Both are 0 if a non-candidate word comes first or no cue is in range.
    """
    (kinds, distances), is_searching = np.zeros((2, len(nodes)), np.int64), np.ones(
        len(nodes), bool
    )
    for distance in range(_MAX_CUE_DISTANCE):
        cue = tokens.beside(cues, nodes, direction * (distance + 1)) * is_searching
        kinds = kinds + cue
        distances = distances + distance * (cue > 0)
        is_searching &= (cue == 0) & tokens.beside(
            is_candidate, nodes, direction * (distance + 1)
        )
    return kinds, distances


def _propagate_cues_to_copulas(tokens: Tokens) -> np.ndarray:
    """Return the token cues, with the copula in phrases like 'name is' or 'password is' taking its subject's cue."""
    subjects = np.flatnonzero((tokens.cues == _NAMING) | (tokens.cues == _SECRET))
    cues = tokens.cues.copy()
    subjects = subjects[
        _lookup_word_list_ids(tokens.beside(tokens.words, subjects, 1), COPULAS) > 0
    ]
    cues[subjects + 1] = cues[subjects]
    return cues


def _find_conjunctions(
    tokens: Tokens, nodes: np.ndarray, cues: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return the token index of each 'and' or 'or' between a cued name and a node."""
    conjunctions = (
        nodes[
            _lookup_word_list_ids(tokens.beside(tokens.words, nodes, -1), CONJUNCTIONS)
            > 0
        ]
        - 1
    )
    prev_cue, distance = _find_nearest_cue(tokens, conjunctions, cues, is_candidate, -1)
    return conjunctions[
        np.isin(prev_cue, (_TITLE, _GREETING, _NAMING, _CONTACT, _GIVEN_NAME))
        & (distance > 0)
    ]


def _classify_gaps(tokens: Tokens, indices: np.ndarray) -> np.ndarray:
    starts, ends = tokens.gaps_before(indices)
    first_char = tokens.codes[starts]
    is_single_space = (ends - starts == 1) & (first_char == ord(" "))
    return np.select(
        [is_single_space, np.isin(first_char, list(b".!?"))],
        [_BLANK, _FULL_STOP],
        _OTHER_GAP,
    )


def _has_lowercase_occurrence(tokens: Tokens, nodes: np.ndarray) -> np.ndarray:
    """Return whether each node is capitalized and also occurs in lowercase, between spaces, in the same text."""
    keys = tokens.words + tokens.texts.view(np.uint64)
    adjacent_chars = tokens.codes[[tokens.starts - 1, tokens.ends]]
    is_lowercase_word = (tokens.all_kinds == LOWER) & (adjacent_chars == ord(" ")).all(
        axis=0
    )
    return (tokens.first_kinds[nodes] == UPPER) & search_sorted(
        np.sort(keys[is_lowercase_word]), keys[nodes]
    )[1]


def _extract_features(
    tokens: Tokens, nodes: np.ndarray, context: np.ndarray, signals: list[tuple]
) -> np.ndarray:
    """Return hashed word and word-shape features for the tokens around each node.

    Shape features are crossed with `context`, a combined hash of the cue-related `signals`.
    """
    lengths = np.minimum(tokens.ends - tokens.starts, _LENGTH_BUCKETS[-1])
    forms = tokens.first_kinds.astype(np.int64) * 64 + tokens.all_kinds
    shapes = (
        forms
        + 4096
        * np.digitize(np.arange(_LENGTH_BUCKETS[-1] + 1), _LENGTH_BUCKETS)[lengths]
    )
    word = {
        offset: tokens.beside(tokens.words, nodes, offset) for offset in range(-2, 3)
    }
    shape = {offset: tokens.beside(shapes, nodes, offset) for offset in range(-2, 3)}
    form = {offset: shape[offset] & 4095 for offset in shape}
    gap = _hash_slices(tokens.codes, *tokens.gaps_before(nodes))
    next_char = tokens.codes[tokens.ends[nodes]]
    gap_type = _classify_gaps(tokens, nodes)
    precedes_capitalized = (next_char == ord(" ")) & (form[1] >> 6 == UPPER)
    templates = [
        (),
        *[
            (*signal, form[0] * (signal[0] > 0), gap_type * (signal[0] > 0))
            for signal in signals
        ],
        (context,),
        (context, form[0], precedes_capitalized),
        (context, form[0] & DIGIT, shape[0] >> 12),
        (context, shape[0], _is_card_number(tokens, nodes)),
        (context, form[-1], form[0], gap),
        (context, shape[0], gap, next_char),
        (context, shape[-2], shape[-1], shape[0], gap),
        (context, shape[0], shape[1], shape[2], next_char),
        (word[0], form[0], form[-1], form[-2]),
        (word[-1], form[0]),
        (word[-1], gap),
        (word[-2], word[-1], form[0]),
        (word[-2], word[-1], form[0] & DIGIT),
        (word[1], form[-1], form[0], form[1]),
        (word[2], form[0], form[1]),
    ]
    return np.array(
        [
            hash_columns(np.full(len(nodes), i + 1), *parts)
            for i, parts in enumerate(templates)
        ]
    )


def _chain_edge_types(tokens: Tokens, nodes: np.ndarray) -> np.ndarray:
    starts, ends = tokens.gaps_before(nodes)
    is_adjacent = (np.diff(nodes, prepend=-2) == 1) & (
        np.diff(tokens.texts[nodes], prepend=-1) == 0
    )
    return np.int8(
        is_adjacent
        * np.where(
            (ends - starts == 1) & (tokens.codes[starts] != ord("\n")), _CLOSE, _LOOSE
        )
    )


def _build_skip_edges(
    keys: np.ndarray, is_cued: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Link all mentions of a word in a text, ignoring case, to one hub: the first cued mention, or else the first.

    A star keeps the edge count linear in the number of mentions, whereas a clique would be quadratic. Edges from cued
    hubs are returned separately because they have their own potentials.
    """
    order = np.lexsort((~is_cued, keys))
    group_offsets = run_offsets(keys[order])
    hubs = order[group_offsets[:-1]][offsets_to_row_indices(group_offsets)]
    hubs, mentions = hubs[hubs != order], order[hubs != order]
    return [(hubs[mask], mentions[mask]) for mask in (is_cued[hubs], ~is_cued[hubs])]


def _hash_slices(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice of code points. Empty slices hash to 0."""
    positions = concat_ranges(np.zeros_like(starts), ends - starts)
    offsets = lengths_to_offsets(ends - starts)
    char_hashes = mix64(
        ((positions << 21) + codes[np.repeat(starts, ends - starts) + positions]).view(
            np.uint64
        )
    )
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(char_hashes)])[offsets]
    )


def _is_card_number(tokens: Tokens, nodes: np.ndarray) -> np.ndarray:
    starts = tokens.starts[nodes]
    ends = tokens.ends[nodes]
    card_mask = (tokens.all_kinds[nodes] == DIGIT) & (ends - starts >= 12)
    for node in np.flatnonzero(card_mask):
        card_mask[node] = is_card(
            tokens.codes[starts[node] : ends[node]].tobytes().decode("utf-32-le")
        )
    return card_mask


def _lookup_word_list_ids(word_hashes: np.ndarray, *lists: str) -> np.ndarray:
    """Return the 1-based index of the word list containing each word hash, or 0 if none contains it."""
    sorted_hashes, list_ids = _build_word_list_index(lists)
    positions, is_found = search_sorted(sorted_hashes, word_hashes)
    return list_ids[positions] * is_found


@cache
def _build_word_list_index(lists: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    codes, offsets = to_code_points([word for words in lists for word in words.split()])
    hashes = _hash_slices(codes, offsets[:-1], offsets[1:] - 1)
    order = np.argsort(hashes)
    return (
        hashes[order],
        1
        + offsets_to_row_indices(
            lengths_to_offsets([len(words.split()) for words in lists])
        )[order],
    )
