"""Extract a page's main text by removing the site template and any boilerplate identified by its markup.

Frequency counts detect repeated content. Adverts, comments and rotating menus vary between pages, and small
sites have too few pages for reliable counts, so markup heuristics are applied as well.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable
from itertools import accumulate

import xxhash

from grantbook.llm.html_tree import INLINE_TAGS, Element, ParsedPage

# Elements that never contain article text.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
# ARIA roles that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Words within class names and ids that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Exact class names and ids that indicate the article container.
_ARTICLE_NAMES = frozenset("article content entry main main-content post story".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_DENSITY = 0.75


class ContentExtractor:
    """Extracts the main text of a ``page`` by pruning subtrees. Markup-based boilerplate is removed on construction."""

    def __init__(self, page: ParsedPage) -> None:
        self.pieces = list(page.pieces)
        self.root, *self.elements = page.elements
        self._piece_lengths = list(map(len, map(str.strip, self.pieces)))
        self._blank(filter(_is_boilerplate, self.elements))
        boilerplate_candidates = set(filter(_has_boilerplate_name, self.elements))
        # Remove long comment sections first, so that they do not reduce an article wrapper's share of the text.
        self._delete(
            lambda element: element in boilerplate_candidates
            and not self._holds_landmark(element)
        )
        self._delete(
            lambda element: element in boilerplate_candidates
            and not self._holds_most_text(element)
        )
        self._delete_menus()
        self.articles = self._marked_articles()
        self._delete(
            lambda element: _is_header(element)
            and not self._belongs_to_article(element)
        )

    def subtrees(self) -> set[int]:
        """Return the digests of the block elements that still contain text."""
        return {
            element.digest
            for element in self.elements
            if element.tag not in INLINE_TAGS
        }

    def story(self) -> int:
        """Return a hash of the article text, used to detect duplicates on other pages."""
        return xxhash.xxh3_64_intdigest(self._raw_text().strip().encode()) - 2**63

    def delete_template(
        self, common: Collection[int], ubiquitous: Collection[int]
    ) -> None:
        """Delete the ``common`` subtrees outside marked articles and the ``ubiquitous`` subtrees inside them."""
        self._delete(
            lambda element: element.digest
            in (ubiquitous if self._in_article(element) else common)
        )
        self.articles = self._marked_articles()

    def text(self) -> str:
        """Return the article text in document order, with whitespace collapsed to single spaces."""
        return " ".join(self._raw_text().split())

    def _raw_text(self) -> str:
        containers = self.articles or self._around_headline()
        return " ".join(
            "".join(self.pieces[container.start : container.end])
            for container in containers
        )

    def _delete(self, predicate: Callable[[Element], bool]) -> None:
        if matches := list(filter(predicate, self.elements)):
            self._blank(matches)

    def _blank(self, elements_to_remove: Iterable[Element]) -> None:
        for element in _outermost_elements(elements_to_remove):
            self.pieces[element.start : element.end] = [""] * (
                element.end - element.start
            )
            self._piece_lengths[element.start : element.end] = [0] * (
                element.end - element.start
            )
        self._lengths = [0, *accumulate(self._piece_lengths)]
        self.elements = [element for element in self.elements if self._length(element)]
        self._landmarks = [
            element.start for element in self.elements if element.tag in ("h1", "main")
        ]

    def _length(self, element: Element) -> int:
        return self._lengths[element.end] - self._lengths[element.start]

    def _holds_most_text(self, element: Element) -> bool:
        return 2 * self._length(element) > self._length(self.root)

    def _holds_landmark(self, element: Element) -> bool:
        """Return whether the element contains the headline or ``<main>``, as a form or ``has-sidebar`` wrapper may."""
        return (
            element.tag in ("html", "body")
            or _count_within(self._landmarks, element) > 0
        )

    def _in_article(self, element: Element) -> bool:
        insertion_point = bisect_left(
            self.articles, element.start + 1, key=lambda article: article.start
        )
        return (
            insertion_point > 0
            and element.end <= self.articles[insertion_point - 1].end
        )

    def _belongs_to_article(self, header: Element) -> bool:
        has_article_parent = bool(_class_and_id_names(header.parent) & _ARTICLE_NAMES)
        is_wrapper = header.tag != "header" and self._holds_most_text(header)
        return self._in_article(header) or (
            self._holds_landmark(header) and (has_article_parent or is_wrapper)
        )

    def _delete_menus(self) -> None:
        """Delete blocks with high link density, unless they are or contain a paragraph, headline or article."""
        links = [
            element
            for element in self.elements
            if element.tag == "a" and "href" in element.attributes
        ]
        if len(links) < _MIN_MENU_LINKS:
            return
        link_starts = [link.start for link in links]
        cumulative_lengths = [0, *accumulate(map(self._length, links))]
        content_starts = [
            element.start
            for element in self.elements
            if element.tag in ("h1", "article", "p")
        ]

        def is_menu(element: Element) -> bool:
            lo = bisect_left(link_starts, element.start)
            hi = bisect_left(link_starts, element.end)
            is_link_dense = cumulative_lengths[hi] - cumulative_lengths[
                lo
            ] >= _MIN_MENU_LINK_DENSITY * self._length(element)
            is_non_content_block = element.tag not in INLINE_TAGS and not _count_within(
                content_starts, element
            )
            return hi - lo >= _MIN_MENU_LINKS and is_link_dense and is_non_content_block

        self._delete(is_menu)

    def _marked_articles(self) -> list[Element]:
        """Return the outermost elements marked as ``article`` by tag or role, falling back to ``main``."""
        for predicate in (_is_article, _is_main):
            if matches := _outermost_elements(filter(predicate, self.elements)):
                return matches
        return []

    def _around_headline(self) -> list[Element]:
        """Return the headline's nearest ancestor that has an article class or id, or contains most of the text.

        Siblings with the same tag, classes and id are included. Without a headline, the whole page is returned.
        """
        container = next(
            (element.parent for element in self.elements if element.tag == "h1"),
            self.root,
        )
        while container is not self.root and not (
            self._holds_most_text(container)
            or _class_and_id_names(container) & _ARTICLE_NAMES
        ):
            container = container.parent
        return [
            element
            for element in self.elements
            if _sibling_signature(element) == _sibling_signature(container)
        ] or [self.root]


def _outermost_elements(elements: Iterable[Element]) -> list[Element]:
    outermost: list[Element] = []
    for element in elements:
        if not outermost or element.start >= outermost[-1].end:
            outermost.append(element)
    return outermost


def _count_within(positions: list[int], element: Element) -> int:
    return bisect_left(positions, element.end) - bisect_left(positions, element.start)


def _class_and_id_names(element: Element) -> set[str]:
    return set(
        f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}".split()
    )


def _class_and_id_words(element: Element) -> set[str]:
    """Return the words in an element's classes and id. Headings are skipped, since theirs describe the topic."""
    if not element.attributes or element.tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
        return set()
    return {
        word.lower()
        for name in _class_and_id_names(element)
        for word in _NAME_WORD_PATTERN.findall(name)
    }


def _sibling_signature(element: Element) -> tuple:
    return element.parent, element.tag, _class_and_id_names(element)


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    style = attributes.get("style")
    is_hidden = "hidden" in attributes or bool(
        style and _HIDDEN_STYLE_PATTERN.search(style)
    )
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or is_hidden
    )


def _has_boilerplate_name(element: Element) -> bool:
    is_code = element.parent.tag in ("code", "pre")
    return element.tag == "form" or not (
        is_code or _BOILERPLATE_NAMES.isdisjoint(_class_and_id_words(element))
    )


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in _class_and_id_words(element)


def _is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"
