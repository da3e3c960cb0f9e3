"""The HTML pages defined in this module are synthetic test data."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fretscope.llm import queries
from fretscope.llm.html_blocks import parse_leaf_blocks
from fretscope.llm.main_text import (
    extract_main_text,
    fit_block_crf,
    forward_backward,
    viterbi,
)
from fretscope.llm.page_examples import build_labelled_pages
from tests.llm.corpus import frame, stored, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"
FIRST_PARAGRAPH = "The top of a guitar is usually spruce, because that wood is both light and stiff along the grain."
SECOND_PARAGRAPH = "Braces underneath keep it from folding under the pull of the strings, and they shape its tone as well."
COMMENT = "I built one last winter and found that cedar worked just as well for me, although it dents more easily."
ARTICLE_HTML = f"<h1>Tops &amp; braces</h1><p>{FIRST_PARAGRAPH}</p><h2>Inside</h2><p>{SECOND_PARAGRAPH}</p><p>Try it.</p>"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/shop">Shop</a><li><a href="/about">About</a></ul>'


@pytest.fixture(scope="module")
def field(spark, data_dir):
    return fit_block_crf(
        build_labelled_pages(queries.read_corpus_table(spark, data_dir, "pages"))
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=12)
    transitions = rng.normal(size=(12, 2, 2))
    offsets = np.array([0, 1, 1, 7, 12])
    marginals, pair_marginals = forward_backward(scores, transitions, offsets)
    for start, end in ((0, 1), (1, 7), (7, 12)):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        transition_indices = np.arange(start + 1, end)
        weights = np.exp(
            paths @ scores[start:end]
            + transitions[transition_indices, paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        weights /= weights.sum()
        assert (
            viterbi(scores[start:end].tolist(), transitions[start:end].tolist())
            == paths[weights.argmax()].tolist()
        )
        assert marginals[start:end] == pytest.approx(weights @ paths)
        assert pair_marginals[transition_indices, 0, 1] == pytest.approx(
            weights @ (paths[:, :-1] < paths[:, 1:])
        )


def test_parses_blocks_from_malformed_html():
    page = (
        "<title>t</title><script>a='</p><p>x'</script><!-- <p>y --><P>One\n <b>t</b>wo<br>three&#33;<p><i>1 &lt; 2"
        '<div hidden><p>no</div><span style="display: none">no</span><ul><li>a<li>b</ul></nothing>tail'
    )
    assert [block.text for block in parse_leaf_blocks(page)] == [
        "One two three!",
        "1 < 2",
        "a",
        "b",
        "tail",
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/![]-&#; x="', *"<p> </p> <li> <td> </div> <div> <a> <svg/>".split()]
        )
    )
)
def test_parser_accepts_arbitrary_input(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_leaf_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><p>Luthier Weekly</p><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f'<section id="comments"><h3>Replies</h3><p>{COMMENT}</p></section></main><aside><p>{COMMENT}</p></aside>'
        "<footer><p>Written in a shed.</p></footer>",
        f'<div class="cookieBar">This site stores data.</div><div id="top-menu">{MENU_HTML}</div><div class="post-body">'
        f'{ARTICLE_HTML.replace("<h2>", "<div class=ad-slot>Buy strings today.</div><h2>")}</div>'
        f'<div class="comment"><p>{COMMENT}</p></div><form><label>Your address</label><button>Send</button></form>',
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>2 comments</h3><div><b>kim</b><p>{COMMENT}</p></div></div>"
        "<div>&copy; Luthier Weekly</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div><a href=/terms>Terms</a> | <a href=/jobs>Jobs</a></div>",
    ],
    ids=["tags", "classes", "plain", "table"],
)
def test_generalizes_to_unseen_layouts(field, page):
    assert (
        field.main_text(page)
        == f"Tops & braces\n\n{FIRST_PARAGRAPH}\n\nInside\n\n{SECOND_PARAGRAPH}\n\nTry it."
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{ARTICLE_HTML}</article>".replace(
            "spruce,", 'spruce,<span class="ad"> Buy strings today.</span>'
        ),
        f"<article>{ARTICLE_HTML}</article>".replace(
            "<h2>", '<ins class="advert">Buy strings today.</ins><h2>'
        ),
        f"<article>{ARTICLE_HTML}</article>".replace(
            "spruce", "<x-term>spruce</x-term>"
        ).replace("it ", "<math>it</math> "),
        f"<div>{ARTICLE_HTML}</div><site-footer><p>{COMMENT}</p></site-footer>",
        f"<form><div>{ARTICLE_HTML}</div></form>",
        f'<form method="post"><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><label>Search</label><button>Go</button></form>',
    ],
    ids=[
        "advert in a sentence",
        "advert between blocks",
        "inline tags",
        "custom footer",
        "form",
        "form with controls",
    ],
)
def test_handles_inline_ads_unknown_tags_and_page_wide_forms(field, page):
    assert (
        field.main_text(page)
        == f"Tops & braces\n\n{FIRST_PARAGRAPH}\n\nInside\n\n{SECOND_PARAGRAPH}\n\nTry it."
    )


def test_viterbi_labels_ties_as_boilerplate():
    assert viterbi([0.0, 1.0, 0.0, 0.0], np.zeros((4, 2, 2)).tolist()) == [
        False,
        True,
        False,
        False,
    ]


def test_samples_long_training_pages_within_character_budget(spark, caplog):
    pages = frame(
        spark,
        [
            (n, f"<article><h1>{n}</h1>{f'<p>{FIRST_PARAGRAPH}' * 300}")
            for n in range(20)
        ],
        PAGES_SCHEMA,
    )
    sampled = build_labelled_pages(pages, n_composed=0, max_chars=200_000).collect()
    assert len(sampled) == 6 and all(
        row.text.count(FIRST_PARAGRAPH) == 300 for row in sampled
    )
    assert (
        build_labelled_pages(pages, n_composed=0, max_chars=1000).isEmpty()
        and "none is trained on" in caplog.text
    )


def test_extracts_article_text_from_stored_pages(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows_by_id = {
        row.page_id: row for row in queries.page_main_texts(spark, data_dir).collect()
    }
    for page_id, page in stored(data_dir, "pages", "page_id", "html"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        ]
        expected = "\n\n".join(block for block in blocks if block)
        assert (rows_by_id[page_id].text, rows_by_id[page_id].n_chars) == (
            expected,
            len(expected),
        )


def test_edge_case_rows(spark, field):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "<div>" * 20_000 + f"<article><p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
    }
    expected["<article>" + f"<p>{FIRST_PARAGRAPH}" * 10_000] = "\n\n".join(
        [FIRST_PARAGRAPH] * 10_000
    )
    expected[f"<article><p>{FIRST_PARAGRAPH} &#{'9' * 5000};"] = (
        f"{FIRST_PARAGRAPH} \ufffd"
    )
    pages = with_conflicting_columns(
        frame(spark, [(None, page) for page in expected] * 2, PAGES_SCHEMA), "text"
    )
    assert [row.text for row in extract_main_text(pages, field).collect()] == list(
        expected.values()
    ) * 2


def test_empty_input(spark):
    pages = frame(spark, [], PAGES_SCHEMA)
    assert (
        extract_main_text(
            pages, fit_block_crf(build_labelled_pages(pages, n_composed=20))
        ).collect()
        == []
    )
    assert (
        fit_block_crf(build_labelled_pages(pages, n_composed=0)).main_text(ARTICLE_HTML)
        == ""
    )
