"""Parse a web page into its visible text blocks and its element tree."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags start a new text block, void tags have no end tag, and the content of hidden tags is not page text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{20,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element(NamedTuple):
    """A DOM node. ``parent`` and ``box`` (the nearest block-level ancestor or self) are element indices."""

    tag: str
    names: str
    parent: int
    box: int
    depth: int
    unseen: bool
    in_link: bool


class TextBlock(NamedTuple):
    """A run of text directly inside the block-level element at index ``box``.

    ``distance`` is the tree distance from the previous block. ``holder`` is the index of the innermost element that
    contains all of the text, which may be an inline element.
    """

    text: str
    link_share: float
    box: int
    holder: int
    distance: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", "", 0, 0, 0, False, False)]
        self.blocks: list[TextBlock] = []
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._holder = self._last_depth = self._least_depth = 0

    @property
    def _current(self) -> Element:
        return self.elements[self._open[-1]]

    def end_block(self) -> None:
        if not self._pieces:
            return
        words = "".join(self._pieces).split()
        depth = self._current.depth
        link_density = self._linked / sum(map(len, words))
        distance = self._last_depth + depth - 2 * self._least_depth
        self.blocks.append(
            TextBlock(
                " ".join(words), link_density, self._current.box, self._holder, distance
            )
        )
        self._last_depth = self._least_depth = depth
        self._pieces, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            if not self._current.unseen:
                self.end_block()
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while (container := self.elements[self._current.box]).tag in (
                "p",
                *tags_to_close,
            ) and container.unseen == self._current.unseen:
                self.handle_endtag(container.tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent = self._current
        idx = len(self.elements)
        attr_map = dict(attrs)
        names = (
            " ".join(
                filter(None, map(attr_map.get, ("class", "id", "role", "itemprop")))
            )
            if attr_map
            else ""
        )
        hidden_by_attr = (
            "hidden" in attr_map
            or "style" in attr_map
            and bool(_HIDDEN_STYLE.search(attr_map["style"] or ""))
        )
        is_hidden = parent.unseen or hidden_by_attr or tag in _HIDDEN_TAGS
        in_link = parent.in_link or "href" in attr_map
        container = idx if is_block else parent.box
        self.elements.append(
            Element(
                tag,
                names,
                self._open[-1],
                container,
                parent.depth + is_block,
                is_hidden,
                in_link,
            )
        )
        self._open.append(idx)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._current.unseen:
            self.end_block()
        target_open_count = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_open_count:
            element = self._current
            if element.tag in _BLOCK_TAGS and not element.unseen:
                self.end_block()
                self._least_depth = min(self._least_depth, element.depth - 1)
            self._open.pop()
            self._open_tags[element.tag] -= 1

    def handle_data(self, data: str) -> None:
        current = self._current
        if current.unseen or not (self._pieces or data.strip()):
            return
        if not self._pieces:
            self._holder = self._open[-1]
        elif data.strip():
            self._holder = self._open[bisect_right(self._open, self._holder) - 1]
        self._pieces.append(data)
        if current.in_link:
            self._linked += sum(map(len, data.split()))


def _sanitize_html(html: str) -> str:
    """Rewrite input that makes the parser raise: marked sections and oversized numeric character references.

    The appended comment terminates any truncated tag or comment, which the parser would otherwise rescan as text.
    """
    html = _OVERSIZED_CHAR_REF.sub("&#xFFFD;", html.removeprefix("\ufeff"))
    return html.replace("<![", "<!-[") + "<!--\"'-->"


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements (parents first) and its text blocks in document order, tolerating malformed HTML."""
    parser = _BlockParser()
    parser.feed(_sanitize_html(html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks
