"""Parse HTML into text blocks, each linked to its enclosing element and that element's ancestors.

Malformed markup is handled as browsers handle it wherever that affects the text: end tags may be
omitted, unmatched end tags are ignored, and script, style and comment content is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that delimit a text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Inline elements whose content is excluded from the extracted text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
            (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
        | [!?][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. ``chars`` counts the non-link characters in its subtree.

    ``holds_title`` is true if the subtree contains a headline or a ``main`` element.
    """

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    children: int = 0
    chars: int = 0
    is_headline: bool = False
    holds_title: bool = False


class TextBlock(NamedTuple):
    """Unescaped, whitespace-normalised text with its enclosing element and link character count."""

    text: str
    element: Element
    link_chars: int


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its own attributes."""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


class ParsedPage:
    """The ``elements`` and text ``blocks`` of an HTML page, both in document order."""

    def __init__(self, html: str):
        self.elements = [Element("html", {}, None)]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._silenced_by: list[str] = []

        position, title = 0, ""
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
            elif not title and (markup["raw"] or "").lower() == "title":
                title = " ".join(unescape(markup["content"].partition(">")[2]).split())
        self._add_text(html[position:])
        self._finish_block()
        self._mark_headlines(title)
        for element in reversed(self.elements[1:]):
            element.holds_title |= element.is_headline or element.tag == "main"
            element.parent.holds_title |= element.holds_title
            element.parent.chars += element.chars
            element.parent.children += 1

    def _mark_headlines(self, title: str) -> None:
        """Mark each ``h1`` as a headline, unless only lower-level headings match the page title.

        A heading matches if it makes up at least half of the title. When no ``h1`` matches but
        other headings do, the highest-level matches are marked instead.
        """
        headings = [block for block in self.blocks if block.element.tag in HEADING_TAGS]
        title_matches = [
            block
            for block in headings
            if 2 * len(block.text) >= len(title) and block.text in title
        ]
        headline_tag = min((block.element.tag for block in title_matches), default="h1")
        for block in headings if headline_tag == "h1" else title_matches:
            block.element.is_headline = block.element.tag == headline_tag

    def _add_text(self, raw_text: str) -> None:
        if not self._silenced_by:
            self._pieces.append(unescape(raw_text))
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_self_closing = tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS
        )
        if self._silenced_by:
            if not is_self_closing:
                self._silenced_by.append(tag)
        elif tag in _BLOCK_TAGS:
            self._finish_block()
            self._end_implied(tag)
            if not is_self_closing:
                self._open(tag, _parse_attributes(raw_attributes))
        elif tag == "br":
            self._break_line()
        elif tag in _NON_TEXT_TAGS or (
            _may_be_hidden(raw_attributes)
            and is_hidden(_parse_attributes(raw_attributes))
        ):
            if not is_self_closing and tag != "html":
                self._silenced_by.append(tag)
        elif tag == "a":
            self._in_link = "href" in raw_attributes.lower()

    def _end(self, tag: str) -> None:
        if tag in self._silenced_by:
            while self._silenced_by.pop() != tag:
                continue
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._silenced_by.clear()
            self._finish_block()
            while self._close() != tag:
                continue

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        while self._pieces and self._pieces[-1].isspace() and self._pieces[-1] != "\v":
            self._pieces.pop()
        if self._pieces and self._pieces[-1] == "\v":
            self._finish_block()
        else:
            self._pieces.append("\v")

    def _end_implied(self, tag: str) -> None:
        if self._current.tag == "p" or (
            self._current.tag in HEADING_TAGS and tag != "div"
        ):
            self._close()
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            element = self._current
            while element.tag not in tags_to_close and element.tag not in scope_tags:
                element = element.parent
            if element.tag in tags_to_close:
                self._end(element.tag)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        self._current = Element(tag, attributes, self._current)
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        if closed.tag not in HEADING_TAGS:
            self._in_link = False
        return closed.tag

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(TextBlock(text, self._current, link_chars))
                self._current.chars += len(text) - link_chars
            self._pieces, self._link_chars = [], 0


def _may_be_hidden(raw_attributes: str) -> bool:
    return "hidden" in raw_attributes or "none" in raw_attributes


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
