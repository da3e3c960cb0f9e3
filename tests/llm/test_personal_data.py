"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are fictitious."""

import hashlib
import re
from collections import Counter
from dataclasses import replace
from itertools import product
from pydoc_data.topics import topics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fretscope.llm import personal_data, queries
from fretscope.llm.personal_data import find_personal_data, fit_tagger, tag
from fretscope.llm.personal_examples import generate_pii_examples
from fretscope.llm.personal_patterns import find_pattern_spans
from fretscope.llm.skip_chain import ChainGraph, propagate_beliefs
from tests.llm.corpus import (
    frame,
    measure_peak_memory_mb,
    stored,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a@.-+ ()0159é٣",
    "x@y.z",
    "1.2.3.4",
    "256",
    "4111 1111 1111 1111",
    "+1 555 010 0199",
]

# Handwritten evaluation set, never used for training. PII spans are delimited by ⟦ and ⟧.
ANNOTATED_TEXT = """
Hi ⟦Tobias⟧, the parcel left Rotterdam on Tuesday. If it hasn't come by Friday, ask ⟦Noor Haddad⟧ in the warehouse.
The report was written by ⟦Ingrid Halvorsen⟧ and ⟦Kwame Boateng⟧. ⟦Boateng⟧ also drew the maps of Lake Victoria.
"We never expected such a harvest," said ⟦Oksana Melnyk⟧, who farms near Poltava. This year ⟦Melnyk⟧ sowed barley.
Please send the keys to ⟦18 Marlowe Avenue⟧ or call ⟦555-014-2290⟧ after six. The office closes in August.
Staging is back. Log in as admin with password: ⟦Wint3r!garden_42⟧ and change it at once. The old token has expired.
export API_KEY=⟦pk_test_9fQ2mXv71LbRt0Zc⟧ and then run the importer. The key is only valid for Europe.
Professor ⟦Adeyemi⟧ lectures on Roman history at Durham University. Students like ⟦Adeyemi⟧ for the field trips.
Dear ⟦Henrike Vogt⟧, your order 55120 has shipped. Kind regards, ⟦Samuel Okafor⟧
The committee met in Geneva on Monday. ⟦Patricia Lindqvist⟧ chaired it, and Mr. ⟦Tanaka⟧ took the minutes.
To sort by length, pass key=len. The function returns None. If the list is empty, Python raises ValueError.
Our neighbour ⟦Radek Novotny⟧ moved to ⟦240 Juniper Lane⟧ in May. The house was built by Harbour Homes Ltd.
The Golden Gate Bridge opened in 1937. Its towers are painted International Orange, which suits San Francisco.
curl -H "Authorization: Bearer ⟦eyJhbGci.OiJIUzI1NiJ9.k3Jd8sQ2⟧" fetches the list. Use HTTPS for every call.
Author: ⟦Mirela Dragomir⟧. First published by Northgate Press in London, and reprinted in Toronto.
⟦Rachel⟧ and I walked to Central Station. There we met ⟦Joaquin Ferreira⟧, who had missed the train to Porto.
The match went to extra time. ⟦Sunita Patwardhan⟧ scored twice, and the crowd in Mumbai sang until midnight.
Set client_secret = "⟦c81e728d9d4c2f636f067f89cc14862c⟧" in the file. Keep the secret out of Git.
Guten Tag, Frau ⟦Brandhuber⟧ ist heute in München. Bitte rufen Sie an, Telefon: ⟦089 55501234⟧.
"""


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_entities(text: str, tagger) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end, _ in tag([text], tagger)[0]]


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return fit_tagger(
        generate_pii_examples(queries.read_corpus_table(spark, data_dir, "documents"))
    )


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_linear_search_matches_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize(("skips", "tolerance"), [([], 1e-5), ([(0, 3)], 0.02)])
def test_belief_propagation_is_exact_on_chain_and_approximate_with_cycle(
    skips, tolerance
):
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(3, 4))
    potentials = rng.normal(size=(2, 3, 3))
    edge_groups = [[(0, 1), (1, 2), (2, 3)], skips]
    expected = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        pairwise_score = sum(
            table[labels[a], labels[b]]
            for table, edges in zip(potentials, edge_groups)
            for a, b in edges
        )
        expected[labels, range(4)] += np.exp(
            scores[labels, range(4)].sum() + pairwise_score
        )
    graph = ChainGraph(
        np.empty((0, 4)),
        *([tuple(np.array(edges, int).reshape(-1, 2).T)] for edges in edge_groups),
    )
    beliefs = np.exp(propagate_beliefs(scores, graph, potentials)[0])
    assert beliefs / beliefs.sum(axis=0) == pytest.approx(
        expected / expected.sum(axis=0), abs=tolerance
    )


def test_detecting_distant_name_mentions_requires_skip_edges(tagger):
    text = (
        "Quorvath was late. "
        + "It is of the and to. " * 200
        + "We met Dr. Quorvath at noon. Then QUORVATH left."
    )
    assert find_entities(text, tagger) == [
        ("name", "Quorvath"),
        ("name", "Quorvath"),
        ("name", "QUORVATH"),
    ]
    linear_chain_tagger = replace(
        tagger, potentials=tagger.potentials * np.array([1, 1, 0, 0])[:, None, None]
    )
    assert len(find_entities(text, linear_chain_tagger)) <= 1
    assert tag(["We met Dr. Quorvath at noon.", "Quorvath was late."], tagger)[1] == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "so my name is Ilsabet Wrenshaw and that is it",
            [("name", "Ilsabet Wrenshaw")],
        ),
        ('with api_key = "Zx81kQp0Lm27VbN4" in it', [("secret", "Zx81kQp0Lm27VbN4")]),
        ("or phone: 555-010-0199 at noon", [("phone", "555-010-0199")]),
        ("in 42 Fernwick Road is a", [("address", "42 Fernwick Road")]),
        (
            "to +1 (555) 010-0199 4111111111111111 of",
            [("phone", "1 (555) 010-0199"), ("card", "4111111111111111")],
        ),
        (
            "The key is on the table. Call me in 2031, about order 4111111111111112 and version 1.2.3.400.",
            [],
        ),
    ],
)
def test_tagger_detects_entities_missed_by_patterns(tagger, text, expected):
    assert find_entities(text, tagger) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            'api_key = "sk-live-Zx81kQp0Lm27VbN4"',
            [("secret", "sk-live-Zx81kQp0Lm27VbN4")],
        ),
        (
            "token: ghp_Zx81kQp0Lm27VbN4aaBB11",
            [("secret", "ghp_Zx81kQp0Lm27VbN4aaBB11")],
        ),
        ("password: tr0ub4dor&horse!staple", [("secret", "tr0ub4dor&horse!staple")]),
        (
            "Contact Priya Raman or Wei Zhang",
            [("name", "Priya Raman"), ("name", "Wei Zhang")],
        ),
        ("Dear This, ask Mr. The or Dr. If. This is it. The end. If so.", []),
    ],
)
def test_tags_entire_secrets_and_ignores_stop_words(tagger, text, expected):
    assert find_entities(text, tagger) == expected


def test_precision_and_recall_on_handwritten_text(tagger):
    expected, predicted = Counter(), Counter()
    for line in ANNOTATED_TEXT.strip().splitlines():
        expected.update((line, value) for value in re.findall("⟦(.*?)⟧", line))
        predicted.update(
            (line, value)
            for _, value in find_entities(re.sub("[⟦⟧]", "", line), tagger)
        )
    assert (expected & predicted).total() >= 0.9 * max(
        expected.total(), predicted.total()
    )


def test_few_false_positives_on_python_docs(tagger):
    assert sum(map(len, tag(list(topics.values()), tagger))) <= 12


def test_slicing_preserves_spans_and_bounds_memory(tagger, monkeypatch):
    text = re.sub("[⟦⟧]", "", ANNOTATED_TEXT)
    assert (
        measure_peak_memory_mb(
            tag, [(text + "It is as plain as can be. " * 100) * 2200], tagger
        )
        < 150
    )
    expected = tag(["Dr. Quorvath", text, ""], tagger)
    monkeypatch.setattr(personal_data, "_SLICE_CHARS", 37)
    assert tag(["Dr. Quorvath", text, ""], tagger) == expected


def test_held_out_precision_and_recall(spark, data_root, tagger):
    docs_df = queries.read_corpus_table(spark, f"{data_root}/sf0.1", "documents")
    examples = generate_pii_examples(docs_df, n_examples=1300).collect()[1000:]
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    spans_per_example = tag([example.text for example in examples], tagger)
    predicted = {
        (n, *span[:3]) for n, spans in enumerate(spans_per_example) for span in spans
    }
    expected, predicted = (
        {span for span in spans if span[1] in ("name", "secret", "address")}
        for spans in (expected, predicted)
    )
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_detects_pii_in_stored_documents(spark, data_dir):
    rows_by_doc = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    n_false_positives = 0
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        row, pattern_spans = rows_by_doc[doc_id], [
            ":".join(map(str, span)) for span in reference_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(pattern_spans)
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer('token = "([0-9a-f]+)"', text)
        ]
        assert set(pattern_spans + secret_spans) <= set(row.spans.split(","))
        n_false_positives += bool(row.spans) and not re.search("[0-9]", text)
    assert n_false_positives <= 0.002 * len(rows_by_doc)


def test_handles_edge_case_rows(spark, tagger):
    long_text = "a" * 300_000 + " " + "9" * 300_000 + " Word" * 50_000
    expected = {
        None: None,
        "": "",
        "?": "?",
        "😀é a@b.example": "😀é [EMAIL]",
        "x 10.0.0.1@b.example y": "x [EMAIL] y",
    }
    expected[f"{long_text} of 10.0.0.1"] = f"{long_text} of [IP]"
    docs_df = with_conflicting_columns(
        frame(spark, [(None, text) for text in expected] * 2), "spans", "redacted"
    )
    assert [
        row.redacted for row in find_personal_data(docs_df, tagger).collect()
    ] == list(expected.values()) * 2


def test_handles_empty_input(spark):
    docs_df = frame(spark, [])
    assert (
        find_personal_data(
            docs_df, fit_tagger(generate_pii_examples(docs_df, n_examples=20))
        ).collect()
        == []
    )
    untrained_tagger = fit_tagger(generate_pii_examples(docs_df, n_examples=0))
    assert find_entities("Dr. Quorvath, a@b.example", untrained_tagger) == [
        ("email", "a@b.example")
    ]
