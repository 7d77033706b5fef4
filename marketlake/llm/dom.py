"""A light tree of an HTML page: its block elements, their features and texts."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown.
HIDDEN = frozenset("head script style noscript template title textarea select option svg iframe object".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# A start tag of the value's elements ends an open element of the key.
ENDS = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}
# Where the search for such an open element stops.
SCOPE = frozenset("ul ol dl table body html article section div nav aside footer header main form".split())

TAGS = ("p", "h1 h2 h3 h4 h5 h6", "article main", "nav", "header", "footer", "aside", "form fieldset button", "ul ol dl", "li dt dd", "section", "div", "table tr td th", "blockquote pre")
# Words in an element's name, class, id and role that hint at what a part of a page is.
ATTRIBUTE_WORDS = (
    r"nav|menu|breadcrumb", r"head(er)?\b|masthead|topbar|logo", r"foot", r"side|widget|aside", r"comment|respon|discuss|repl(y|ies)", r"\bads?\b|advert|sponsor|promo|banner",
    r"cookie|consent|notice|gdpr|alert|modal|popup", r"form|subscri|newsletter|search|login", r"share|social|related|recommend|\btags?\b", r"article|content|post|entry|story|main|body|text",
)
_TAG_KIND = {tag: i for i, kind in enumerate(TAGS) for tag in kind.split()}
_HINTS = [re.compile(x) for x in ATTRIBUTE_WORDS]
_hints: dict[str, np.ndarray] = {}
FEATURES = 2 * len(ATTRIBUTE_WORDS) + len(TAGS) + 11


class Page(HTMLParser):
    """Parses a page into block elements and runs of text between block borders.

    ``blocks`` holds the text runs in page order with the element they belong
    to; white space is made one space and empty runs are left out.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.attributes, self.main = [-1], ["html"], [""], [False]
        self.blocks: list[tuple[int, str]] = []
        self.links: dict[int, int] = {}
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._text: list[str] = []
        self._hidden = self._in_link = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text.clear()
            if text:
                self.blocks.append((self._open[-1][1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            # The page begins to show here, whatever was left open before.
            self._open = [(name, node) for name, node in self._open if name not in HIDDEN and node >= 0]
            self._hidden = 0
            return
        if tag in INLINE:
            if tag == "br":
                self._text.append(" ")
            elif tag == "a":
                self._in_link = 1
            return
        if tag in HIDDEN:
            self._hidden += 1
            self._open.append((tag, self._open[-1][1]))
            return
        if self._hidden:
            if tag not in VOID:
                self._open.append((tag, -1))  # no element of the page that shows
            return
        self._flush()
        for i in range(len(self._open) - 1, 0, -1):
            name = self._open[i][0]
            if tag in ENDS.get(name, ()):
                del self._open[i:]
                break
            if name in SCOPE:
                break
        if tag in VOID:
            return
        values = dict(attrs)
        self.parent.append(self._open[-1][1])
        self.tag.append(tag)
        self.attributes.append(" ".join(values.get(k) or "" for k in ("class", "id", "role")).lower())
        self.main.append("data-main" in values)
        self._open.append((tag, len(self.tag) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = 0
        if tag in INLINE or tag in ("html", "body"):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                hidden = sum(name in HIDDEN for name, _ in self._open[i:])
                if any(name not in HIDDEN and node >= 0 for name, node in self._open[i:]):
                    self._flush()  # scripts and icons don't divide the text around them
                self._hidden -= hidden
                del self._open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if self._in_link:
                self.links[self._open[-1][1]] = self.links.get(self._open[-1][1], 0) + len(data)


def hints(attributes: str) -> np.ndarray:
    if attributes not in _hints:
        if len(_hints) > 10_000:
            _hints.clear()
        _hints[attributes] = np.array([bool(h.search(attributes)) for h in _HINTS], float)
    return _hints[attributes]


def features(page: Page) -> np.ndarray:
    """One row per element: hints of its own and its ancestors' names, its
    kind, and the size, density, depth and siblings of its subtree."""
    n = len(page.tag)
    own = np.zeros((n, 4))  # characters, characters in links, runs of text, sentence marks
    for node, text in page.blocks:
        own[node] += (len(text), 0, 1, text.count(".") + text.count(","))
    for node, size in page.links.items():
        own[node, 1] += size
    depth, siblings, place, above = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros((n, len(_HINTS)))
    marks = np.array([hints(f"{t} {a}") for t, a in zip(page.tag, page.attributes, strict=True)])
    before, seen = np.zeros(n), 0.0
    starts = own[:, 0].copy()
    for i in range(1, n):
        up = page.parent[i]
        depth[i] = depth[up] + 1
        place[i] = siblings[up]
        siblings[up] += 1
        above[i] = np.maximum(above[up], marks[up])
        seen += starts[i - 1]
        before[i] = seen
    for i in range(n - 1, 0, -1):
        own[page.parent[i]] += own[i]
    parents = np.array(page.parent)
    parents[0] = 0
    chars = own[:, 0]
    kinds = np.zeros((n, len(TAGS)))
    for i, tag in enumerate(page.tag):
        if tag in _TAG_KIND:
            kinds[i, _TAG_KIND[tag]] = 1
    total = max(1.0, chars[0])
    shape = np.column_stack([
        np.log1p(chars), chars / total, own[:, 1] / np.maximum(1, chars), np.log1p(chars / np.maximum(1, own[:, 2])), own[:, 3] / np.maximum(1, chars) * 100,
        depth, np.log1p(siblings), np.log1p(siblings[parents]), place / np.maximum(1, siblings[parents]), before / total, chars / np.maximum(1, chars[parents]),
    ])
    return np.hstack([marks, above, kinds, shape])
