"""Parse an HTML page into leaf text blocks, each linked to its enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Standard HTML elements: block-level, void (no end tag), and those that render no text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol optgroup option "
    "p pre search section select summary table tbody td textarea tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)

# Open elements that a start tag implicitly closes (in addition to <p>), innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
    "body": ("head",),
}

# Keywords that identify a page region, matched against an element's tag and the words in its class, id or role.
REGION_KEYWORDS = {
    "main": "article main content post entry story text prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar tags",
    "header": "header masthead topbar branding logo",
    "footer": "footer contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget related recommended popular share social",
    "advert": "ad ads advert advertisement banner promo sponsor sponsored",
    "notice": "dialog cookie cookies consent gdpr notice alert popup modal",
    "form": "form button label select textarea newsletter subscribe signup login search",
    "comments": "comment comments reply replies discussion responses",
}
_KEYWORD_TO_REGION = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Text content elements, as opposed to layout containers.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `region` is the nearest labelled region; `marks` holds its own and inherited tags and regions."""

    tag: str
    parent: "Element | None" = None
    words: tuple[str, ...] = ()
    region: str = "none"
    marks: frozenset[str] = frozenset()
    container: "Element | None" = None


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


# (tag, is_hidden, outer_state). For inline boilerplate, outer_state saves the outer block's text parts and link length.
_OpenTag = tuple[str, bool, tuple[list[str], int] | None]


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in page order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser = _BlockParser()
    # HTMLParser raises on malformed marked sections (comments in HTML) and character references with thousands of digits.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<!")))
    parser.close()
    return parser.blocks


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, names: str
) -> tuple[tuple[str, ...], str | None, frozenset[str]]:
    """Return the words in `names` and the element's own region and marks. The 'main' region has the lowest priority."""
    words = (
        ()
        if tag in ("html", "body")
        else tuple(word.lower() for word in _NAME_WORD_PATTERN.findall(names))
    )
    regions = [
        _KEYWORD_TO_REGION[word] for word in (tag, *words) if word in _KEYWORD_TO_REGION
    ]
    region = max(regions, key=lambda name: name != "main", default=None)
    marks = (
        {f"in:{tag}"}
        if tag in _KEYWORD_TO_REGION or tag in _TEXT_TAGS or tag == "table"
        else set()
    )
    return words, region, frozenset(marks | {f"within:{region}"} if region else marks)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("page")
        self._element.container = self._element
        self._open: list[_OpenTag] = []
        self._n_open: Counter[str] = Counter()
        self._n_hiding = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Treat tags outside _BLOCK_TAGS as inline, except for adverts and custom elements named as boilerplate.

        Such inline boilerplate is extracted into its own block without splitting the surrounding text.
        """
        attributes = dict(attrs)
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attrs
            else ""
        )
        is_custom, outer_state = "-" in tag, None
        if tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS:
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._element.tag == implied_tag:
                    self.handle_endtag(implied_tag)
            self._begin_element(tag, names)
        elif (names or is_custom) and tag not in _VOID_TAGS:
            region = _classify_element(tag, f"{tag} {names}")[1]
            if region == "advert" or (is_custom and region not in (None, "main")):
                outer_state, self._parts, self._link_chars = (
                    (self._parts, self._link_chars),
                    [],
                    0,
                )
                self._begin_element(tag, f"{tag} {names}")
        if tag not in _VOID_TAGS:
            self._open.append((tag, is_hidden, outer_state))
            self._n_open[tag] += 1
            self._n_hiding += is_hidden

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            closed_tag, is_hidden, outer_state = self._open.pop()
            if closed_tag in _BLOCK_TAGS or outer_state:
                self.end_block()
                self._element = self._element.parent
                self._parts, self._link_chars = outer_state or ([], 0)
            self._n_open[closed_tag] -= 1
            self._n_hiding -= is_hidden

    def close(self) -> None:
        super().close()
        while self._open:
            self.handle_endtag(self._open[-1][0])
        self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._n_hiding:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._n_open["a"] else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._element)
                )
            self._parts, self._link_chars = [], 0

    def _begin_element(self, tag: str, names: str) -> None:
        self.end_block()
        if tag not in _VOID_TAGS:
            parent, (words, region, marks) = self._element, _classify_element(
                tag, names
            )
            marks = parent.marks if marks <= parent.marks else parent.marks | marks
            self._element = Element(
                tag, parent, words or parent.words, region or parent.region, marks
            )
            self._element.container = (
                parent.container if tag in _TEXT_TAGS else self._element
            )
