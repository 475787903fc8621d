"""Main text extraction from web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, and that path has a high text and
punctuation count. Both counts are summed per path, smoothed over the path tree so that neighbouring
headings and lists also score well, then combined into one score and compared with a threshold.
See Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.llm.html_blocks import (
    HEADING_TAGS,
    TextBlock,
    Element,
    ParsedPage,
    is_hidden,
)

_PUNCTUATION = ".,;:!?。，、；！？"

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr login menu modal nav navbar
    navigation newsletter notice notification overlay pager pagination popup promo promotion rail
    recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe tags toolbar trending widget""".split()
)
_HEADER_KEYWORDS = frozenset("banner head header masthead topbar".split())
# Classes such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\S*\b(?:has|with|without|no|tag|category)[-_]\S+"
)
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+\b")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Layout-only elements. Unlike prose elements, they separate their content from the rest of the page.
_LAYOUT_TAGS = frozenset("article body center div form main section".split())
_ROOT_TAGS = ("html", "body")

# Decay factors for propagating a score out of a layout element and into one, respectively.
_LEAVING, _ENTERING = 0.3, 0.7
# Score multiplier per landmark: inside an article, near the title, and adjacent to the title.
_LANDMARK_WEIGHT = 3


@dataclass(eq=False)
class TagPath:
    """A tag path from the root, with aggregate counts for the text blocks at that path."""

    tag: str
    parent: TagPath | None
    is_furniture: bool = False
    in_article: bool = False
    in_header: bool = False
    holds_title: bool = False
    is_titled: bool = False
    has_subheading: bool = False
    branches: int = 0
    elements: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0


def extract_main_text(pages_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace the ``html`` column with the article ``text`` and its length, ``n_chars``.

    Each page is processed independently and in full, without a shuffle, so duplicate rows are
    preserved and other columns may be null. Null or empty pages, and pages without an article,
    produce an empty string.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_from_html(page.as_py() or "", threshold) for page in html],
            pa.string(),
        )

    text_df = pages_df.withColumn(
        "text", extract_text_udf(F.col("html").cast("string"))
    )
    return text_df.withColumn("n_chars", F.length("text").cast("bigint")).drop("html")


def extract_text_from_html(html: str, threshold: float = 0.5) -> str:
    """Return the article's text blocks, separated by blank lines.

    A block is selected if its path scores at least ``threshold`` times the highest score.
    """
    page = ParsedPage(html.removeprefix("\ufeff"))
    path_by_element = _build_tag_paths(page.elements)
    for block in page.blocks:
        path = path_by_element[block.element]
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.marks += sum(map(block.text.count, _PUNCTUATION))

    paths = list(dict.fromkeys(path_by_element.values()))
    text_ratios = _smooth_scores(paths, lambda path: path.chars - path.link_chars)
    punctuation_ratios = _smooth_scores(paths, lambda path: path.marks + 1)
    scores = {
        path: text_ratios[path] ** 0.75 * punctuation_ratios[path] ** 0.25
        for path in paths
    }
    min_score = threshold * max(scores.values())
    selected_paths = {
        path
        for path in paths
        if _is_content_candidate(path) and scores[path] >= min_score > 0
    }
    selected_paths |= _find_detached_title(page.blocks, path_by_element, selected_paths)
    return "\n\n".join(
        block.text
        for block in page.blocks
        if path_by_element[block.element] in selected_paths
    )


def _build_tag_paths(elements: Sequence[Element]) -> dict[Element, TagPath]:
    """Map elements to tag paths, grouping them by parent path, tag, element key and roles."""
    root = elements[0]
    path_by_element = {root: TagPath(root.tag, None, elements=1)}
    path_by_key = {}
    for element in elements[1:]:
        parent = path_by_element[element.parent]
        roles = *_classify_element(element, parent, root.chars), element.holds_title
        key = parent, element.tag, _get_element_key(element, parent), roles
        if key not in path_by_key:
            path_by_key[key] = TagPath(element.tag, parent, *roles)
            parent.branches += 1
            parent.has_subheading |= element.tag in ("h2", "h3")
        path_by_element[element] = path = path_by_key[key]
        path.elements += 1
        if element.is_headline and not path.is_furniture:
            title_container = (
                parent.parent if parent.in_header and parent.in_article else parent
            )
            title_container.is_titled = title_container.tag not in _ROOT_TAGS
    return path_by_element


def _get_element_key(element: Element, parent: TagPath) -> str | Element:
    """Return the element's grouping key, normally its classes.

    A container without classes could hold any kind of content, so it gets a unique key.
    """
    if element.tag == "p":
        return ""
    classes = _NUMERIC_SUFFIX_PATTERN.sub("", element.attributes.get("class", ""))
    is_page_section = element.tag == "section" and parent.tag in _ROOT_TAGS
    is_container = element.children and (
        element.tag in ("article", "div", "td") or is_page_section
    )
    wraps_one_block = element.children == 1 and parent.is_titled
    return element if is_container and not classes and not wraps_one_block else classes


def _classify_element(
    element: Element, parent: TagPath, page_chars: int
) -> tuple[bool, bool, bool]:
    """Return whether an element is boilerplate, is inside the article, and is inside a header."""
    tag, keywords = element.tag, set()
    attributes = {} if tag == "body" else element.attributes
    if attributes and tag not in HEADING_TAGS:
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        keywords = set(
            map(
                str.lower,
                _IDENTIFIER_WORD_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", identifiers)
                ),
            )
        )

    # Some sites wrap the whole page in a form, or in an element named after its sidebar or header.
    wraps_page = element.holds_title and 2 * element.chars > page_chars
    is_likely_boilerplate = (
        tag == "form" or bool(keywords & _BOILERPLATE_KEYWORDS)
    ) and not element.holds_title
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_likely_boilerplate or is_hidden(attributes)
    )
    is_article = tag in ("article", "main") or bool(
        keywords & {"article", "entry", "post", "story"}
    )
    is_header = tag == "header" or (
        bool(keywords & _HEADER_KEYWORDS) and not wraps_page
    )
    in_article = parent.in_article or is_article or attributes.get("role") == "main"
    return (
        parent.is_furniture
        or is_boilerplate
        or (is_header and parent.tag in _ROOT_TAGS),
        in_article,
        parent.in_header or is_header,
    )


def _is_content_candidate(path: TagPath) -> bool:
    """Return whether a path may be content. Only headings may be in a header or mostly links."""
    if path.is_furniture or not path.chars:
        return False
    return path.tag in HEADING_TAGS or (
        not path.in_header and path.link_chars <= 0.7 * path.chars
    )


def _smooth_scores(
    paths: Sequence[TagPath], count_fn: Callable[[TagPath], int]
) -> dict[TagPath, float]:
    """Score each path as the maximum of its own ratio and the distance-decayed ratios of others.

    ``paths`` must list parents before their children.
    """
    scores = {
        path: (
            _density_per_container(path, count_fn(path))
            if _is_content_candidate(path)
            else 0.0
        )
        for path in paths
    }
    for path in reversed(paths[1:]):
        scores[path.parent] = max(
            scores[path.parent], scores[path] * _upward_propagation_weight(path)
        )
    for path in paths[1:]:
        scores[path] = max(
            scores[path], scores[path.parent] * _downward_propagation_weight(path)
        )
    return scores


def _upward_propagation_weight(path: TagPath) -> float:
    """Return the fraction of a path's score that propagates to its parent.

    A container's score is decayed unless the container is one part of a larger article.
    """
    if path.tag not in _LAYOUT_TAGS and path.tag != "td":
        return 1.0
    if path.parent.tag == "article" or (path.elements > 2 and not path.holds_title):
        return 1.0
    return _ENTERING if path.parent.is_titled else _LEAVING


def _downward_propagation_weight(path: TagPath) -> float:
    """Return the fraction of the parent's score that propagates to a path.

    A container of prose elements probably belongs to the enclosing article. Text placed directly
    in a layout element does not, nor do repeated multi-field records such as comments.
    """
    if path.tag not in _LAYOUT_TAGS or path.tag == "section" or path.holds_title:
        return 1.0
    has_article_parent = path.parent.is_titled or path.parent.tag == "article"
    has_fields = path.branches > 1 and not path.has_subheading
    is_record = path.elements > 1 and (has_fields or not has_article_parent)
    return _LEAVING if path.chars or is_record else _ENTERING


def _density_per_container(path: TagPath, count: int) -> float:
    """Return the landmark-weighted count per container.

    Comments and teasers score low because each one has its own container.
    """
    container = path.parent or path
    is_beside_title = path.is_titled or (
        container.is_titled and path.tag not in HEADING_TAGS
    )
    is_near_title = is_beside_title or (container.parent or container).is_titled
    landmark_count = path.in_article + is_near_title + is_beside_title
    return count * _LANDMARK_WEIGHT**landmark_count / container.elements


def _find_detached_title(
    blocks: Sequence[TextBlock],
    path_by_element: dict[Element, TagPath],
    selected_paths: set[TagPath],
) -> set[TagPath]:
    """Find the path of an ``h1`` directly preceding an article that starts without a heading."""
    content_paths = (
        path_by_element[block.element]
        for block in blocks
        if not path_by_element[block.element].is_furniture
    )
    for prev_path, path in pairwise(content_paths):
        if prev_path in selected_paths or path in selected_paths:
            return (
                {prev_path}
                if prev_path.tag == "h1" and path.tag not in HEADING_TAGS
                else set()
            )
    return set()
