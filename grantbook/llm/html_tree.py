"""Parse an HTML page into text fragments and the elements that span them, each with a hash of its subtree."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Inline elements, which do not cause a line break. All others are treated as block elements.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "script small span strike strong style sub sup time tt u var wbr".split()
)
# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open block elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the text fragments from ``start`` (inclusive) to ``end`` (exclusive).

    ``digest`` is a hash of the subtree's tags and text, ignoring attributes and indentation.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    start: int
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


class ParsedPage(HTMLParser):
    """A page's decoded text ``pieces``, with a space around each block, and its ``elements`` in document order.

    The first element is the root and spans the whole page. Unclosed elements are closed with their parents, and
    unmatched end tags are ignored. Parsing is iterative, so nesting depth is unlimited.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        root = Element("", {}, None, 0)
        self.pieces: list[str] = []
        self.elements = [root]
        self._open = [root]
        self._block_depths = [0]
        self._depths_by_tag: dict[str, list[int]] = defaultdict(list)
        # Browsers treat an unknown <![...]> section as a comment, but the standard library parser fails on it.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
        self.close()
        self._close_from(1)
        root.end = len(self.pieces)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            while tag not in _VOID_TAGS and self._open[self._block_depths[-1]].tag in (
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self._close_from(self._block_depths[-1])
            self.pieces.append(" ")
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in _VOID_TAGS:
            return
        if tag not in INLINE_TAGS:
            self._block_depths.append(len(self._open))
        self._depths_by_tag[tag].append(len(self._open))
        self.elements.append(
            Element(tag, dict(attrs), self._open[-1], len(self.pieces))
        )
        self._open.append(self.elements[-1])

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths_by_tag[tag]
        if depths and (tag not in INLINE_TAGS or depths[-1] > self._block_depths[-1]):
            self._close_from(depths[-1])
        elif tag in ("p", "br"):
            self.pieces.append(" ")

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if text := data.strip():
            self._open[-1].content.append(text)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths_by_tag[element.tag].pop()
            element.end = len(self.pieces)
            if element.content:
                subtree = "\0".join([element.tag, *element.content]).encode(
                    errors="replace"
                )
                element.digest = xxhash.xxh3_64_intdigest(subtree) - 2**63
                element.parent.content.append(f"\1{element.digest}")
                element.content.clear()
            if element.tag not in INLINE_TAGS:
                self._block_depths.pop()
                self.pieces.append(" ")
