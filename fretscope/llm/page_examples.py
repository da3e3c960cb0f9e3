"""Generate labelled training pages for an unlabelled crawl.

Pages with an <article> element are labelled from their own markup. Their paragraphs are also reused in synthetic
layouts, with and without semantic tags and class names, so the model learns to detect articles without markup hints.
"""

from collections.abc import Callable
from html import escape, unescape
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fretscope.llm.fitting import bounded_sample
from fretscope.llm.html_blocks import REGION_KEYWORDS, Block, parse_leaf_blocks
from fretscope.llm.main_text import BLOCK_SEPARATOR
from fretscope.sources.tables import create_small_df

# Standard HTML element for each page region.
_SEMANTIC_TAGS = {
    "main": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}

# Templates that wrap the entire page body.
_WRAPPER_TEMPLATES = (
    "{}",
    "<div>{}</div>",
    '<div class="page with-sidebar">{}</div>',
    '<form id="page">{}</form>',
)

# Common boilerplate notice text.
_BOILERPLATE_NOTICES = (
    "We use cookies to improve your experience.",
    "Subscribe to our newsletter.",
    "Log in or sign up to continue.",
    "Advertisement",
)

# Fallback text for crawls in which no page has article markup.
_FILLER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit. Sed do eiusmod tempor incididunt ut labore et dolore "
    "magna aliqua. Ut enim ad minim veniam, quis nostrud exercitation ullamco laboris nisi ut aliquip ex ea commodo."
)


def build_labelled_pages(
    pages: DataFrame,
    max_sampled: int = 200,
    n_composed: int = 600,
    max_chars: int = 8_000_000,
) -> DataFrame:
    """Return (html, text) rows for a sample of pages with article markup, plus `n_composed` synthetic pages.

    The sample is limited to `max_sampled` pages and `max_chars` characters in total.
    """
    article_pages = pages.select(F.col("html").cast("string")).filter(
        F.col("html").contains("<article")
    )
    sample = bounded_sample(article_pages, "html", max_sampled, max_chars)
    articles = [
        (
            row.html,
            [
                block.text
                for block in parse_leaf_blocks(row.html)
                if _is_marked_main(block)
            ],
        )
        for row in sample
    ]
    paragraphs = [text for _, texts in articles for text in texts] or [_FILLER_TEXT]
    random = Random(0)
    articles += [_PageGenerator(paragraphs, random).page() for _ in range(n_composed)]
    rows = [
        {"html": html, "text": BLOCK_SEPARATOR.join(texts)} for html, texts in articles
    ]
    return create_small_df(
        pages.sparkSession, rows, StructType.fromDDL("html string, text string")
    )


def _is_marked_main(block: Block) -> bool:
    marks = block.element.marks
    allowed = (
        {"within:main", "within:header"}
        if block.element.tag == "h1"
        else {"within:main"}
    )
    return "in:article" in marks and all(
        mark in allowed for mark in marks if mark.startswith("within:")
    )


class _PageGenerator:
    """Generates one synthetic page. A random style marks regions with semantic tags, class names or neither."""

    def __init__(self, paragraphs: list[str], random: Random):
        self._paragraphs = paragraphs
        self._random = random
        self._style = random.choice(["tags", "classes", "plain"])
        self._paragraph_tag = "div" if self._maybe(0.15) else "p"
        self._main: list[str] = []

    def page(self) -> tuple[str, list[str]]:
        """Return the page HTML and its main text blocks."""
        top_html = self._some(
            {self._notice: 0.3, self._header: 0.6, self._menu: 0.8, self._advert: 0.4}
        )
        content = self._article() if self._maybe(0.95) else ""
        content += self._some({self._comments: 0.5, self._form: 0.2, self._advert: 0.2})
        if self._maybe(0.4):
            content = (
                f"<main>{content}</main>"
                if self._style == "tags"
                else self._region("main", content)
            )
        columns = self._random.sample([content, self._some({self._sidebar: 0.6})], 2)
        if self._maybe(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        body = (
            top_html
            + "".join(columns)
            + self._some({self._form: 0.2, self._footer: 0.9, self._notice: 0.2})
        )
        wrapper = self._random.choice(_WRAPPER_TEMPLATES)
        return f"<html><body>{wrapper.format(body)}</body></html>", self._main

    def _article(self) -> str:
        title = (
            self._kept(self._random.choice(["h1", "h1", "h1", "h2"]), self._words(10))
            if self._maybe(0.9)
            else ""
        )
        if self._style != "plain" and self._maybe(0.2):
            title = self._region("header", title)
        parts = []
        for _ in range(self._random.choice([1, 2, 3, 4, 6, 9])):
            parts.append(self._kept(self._paragraph_tag, self._prose()))
            parts.append(self._some({self._inset: 0.3}))
            if self._style != "plain":
                parts.append(
                    self._some(
                        {self._advert: 0.12, self._sidebar: 0.06, self._notice: 0.05}
                    )
                )
        body = "".join(parts)
        if self._maybe(0.25):
            body = (
                f"<section>{body}</section>"
                if self._style == "tags"
                else self._region("main", body)
            )
        extras = {self._menu: 0.15, self._form: 0.1}
        if self._style != "plain":
            extras |= {self._footer: 0.15, self._comments: 0.15}
        return self._region("main", title + body + self._some(extras))

    def _inset(self) -> str:
        """Generate main text other than a regular paragraph, such as a heading, list or table."""
        tag = self._random.choice(["h2", "h3", "ul", "blockquote", "pre", "table", "p"])
        if tag == "ul":
            return f"<ul>{''.join(self._kept('li', self._words(12)) for _ in range(3))}</ul>"
        if tag == "table":
            rows = [
                f"<tr>{self._kept('td', self._words(3))}{self._kept('td', self._words(3))}</tr>"
                for _ in range(2)
            ]
            return f"<table>{''.join(rows)}</table>"
        return self._kept(
            tag,
            (
                "All rights reserved."
                if tag == "p"
                else self._words(6 if tag[0] == "h" else 40)
            ),
        )

    def _menu(self) -> str:
        return self._region("menu", self._links())

    def _header(self) -> str:
        site_name = self._random.choice(
            ["<div>{}</div>", "<h1><a>{}</a></h1>", "<p>{}</p>"]
        ).format(self._words(4))
        return self._region(
            "header", site_name + self._some({self._line: 0.4, self._menu: 0.5})
        )

    def _footer(self) -> str:
        line = self._random.choice(
            ["&copy; {}", "<p>{} All rights reserved.</p>", "<p>{}</p>"]
        ).format(self._words(20))
        return self._region("footer", line + self._some({self._links: 0.4}))

    def _sidebar(self) -> str:
        body = self._some({self._line: 0.5, self._links: 0.8, self._paragraph: 0.3})
        return self._region("sidebar", self._some({self._heading: 0.7}) + body)

    def _advert(self) -> str:
        return self._region(
            "advert",
            self._random.choice(["{}", "<p>{}</p>", "<a>{}</a>"]).format(
                self._words(30)
            ),
        )

    def _notice(self) -> str:
        text = (
            f"{self._random.choice(_BOILERPLATE_NOTICES)} {self._words(12)}"
            if self._maybe(0.6)
            else self._words(30)
        )
        return self._region(
            "notice",
            self._random.choice(["{}", "<p>{}</p><button>OK</button>"]).format(text),
        )

    def _form(self) -> str:
        return f"<form>{self._some({self._line: 0.5})}<label>{self._words(3)}</label><input><button>Go</button></form>"

    def _comments(self) -> str:
        author_template = self._random.choice(
            ["<b>{}</b>", "<div><a>{}</a></div>", "<h4>{}</h4>", ""]
        )
        wrap_item = self._random.choice(
            [
                lambda inner_html: self._region("comments", inner_html),
                "<div>{}</div>".format,
                str,
            ]
        )
        if self._style == "tags" and self._maybe(0.3):
            wrap_item = "<article>{}</article>".format
        items = [
            wrap_item(author_template.format(self._words(2)) + self._paragraph())
            for _ in range(self._random.randint(1, 5))
        ]
        return self._region(
            "comments", self._some({self._heading: 0.7}) + "".join(items)
        )

    def _region(self, region: str, inner_html: str) -> str:
        if self._style == "tags" and region in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[region]}>{inner_html}</{_SEMANTIC_TAGS[region]}>"
        class_name = (
            ""
            if self._style == "plain"
            else self._random.choice(REGION_KEYWORDS[region].split())
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _links(self) -> str:
        links = [
            f"<a>{self._words(self._random.choice([1, 2, 8]))}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self._maybe(0.3)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(3)}</h3>"

    def _line(self) -> str:
        return f"<p>{self._words(20)}</p>"

    def _paragraph(self) -> str:
        return f"<{self._paragraph_tag}>{self._prose()}</{self._paragraph_tag}>"

    def _kept(self, tag: str, text: str) -> str:
        """Record `text` as main text and render its element, occasionally with an inline link or advert."""
        self._main.append(unescape(text))
        if self._maybe(0.05):
            class_name = self._random.choice(REGION_KEYWORDS["advert"].split())
            return f'<{tag}>{text}<span class="{class_name}">{self._words(12)}</span></{tag}>'
        first, space, rest = text.partition(" ")
        return (
            f"<{tag}><a>{first}</a> {rest}</{tag}>"
            if space and self._maybe(0.15)
            else f"<{tag}>{text}</{tag}>"
        )

    def _prose(self) -> str:
        return escape(self._random.choice(self._paragraphs))

    def _words(self, max_words: int) -> str:
        return " ".join(self._prose().split()[: self._random.randint(1, max_words)])

    def _some(self, probabilities: dict[Callable[[], str], float]) -> str:
        return "".join(
            render()
            for render, probability in probabilities.items()
            if self._maybe(probability)
        )

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability
