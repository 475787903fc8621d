"""Tests for extracting complete article text without boilerplate. All pages are synthetic."""

from __future__ import annotations

import html
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sponsorlens.llm.html_text import extract_main_text, extract_text_from_html
from sponsorlens.operators.tables import create_summary_df
from tests.builders import collect_sorted
from tests.llm import corpora

TITLE = "River levels fall"
FIRST_PARAGRAPH = "The river fell overnight, and by dawn, crews had reopened two roads. More will follow."
SECOND_PARAGRAPH = "Engineers, who had feared for the bridge, found it sound. Still, the ferry stays in port."
ARTICLE_HTML = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_BLOCKS = [TITLE, FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]

BOILERPLATE_TEXT = (
    "We value your visit, truly. Please read on, agree, and come back tomorrow."
)
NAV_LINKS_HTML = (
    "<ul>" + '<li><a href="/s">A section of this site</a></li>' * 8 + "</ul>"
)
COMMENTS_HTML = f"<div class=k7><p>{BOILERPLATE_TEXT} {BOILERPLATE_TEXT}</p></div>" * 6

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1>{NAV_LINKS_HTML}</header><nav>{NAV_LINKS_HTML}</nav>
        <main><article>{ARTICLE_HTML}
        </article><aside><p>{BOILERPLATE_TEXT * 9}</p></aside></main><footer>{BOILERPLATE_TEXT}</footer>""",
    "named": f"""<div id="cookie-bar"><p>{BOILERPLATE_TEXT}</p></div><div class="page has-sidebar">
        <div class="text">{ARTICLE_HTML}</div><div class="sideBar"><p>{BOILERPLATE_TEXT * 9}</p></div></div>""",
    "meaningless classes": f"""<div class=a1>{NAV_LINKS_HTML}</div><div class=a2><p>{BOILERPLATE_TEXT}</p></div>
        <div class=a3>{ARTICLE_HTML}</div><div class=a4><h3>Readers say</h3>{COMMENTS_HTML}</div>""",
    "no classes": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{BOILERPLATE_TEXT}</p></div>",
    "table": f"<table><tr><td colspan=2>{BOILERPLATE_TEXT}<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><p>{BOILERPLATE_TEXT}",
    "flat": f"<body>{NAV_LINKS_HTML}{ARTICLE_HTML}<div>{BOILERPLATE_TEXT}</div><form><p>{BOILERPLATE_TEXT}</p><button>Go</button></form>",
    "inserts": f"""<article><header><h1>{TITLE}</h1><p>By a reporter</p></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot"><p>{BOILERPLATE_TEXT}</p></div><p>Yes.</p><div>{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}</p>{NAV_LINKS_HTML}
        <section id=comments><article><p>{BOILERPLATE_TEXT * 20}</p></article></section></article>""",
    "title beside the body": f"""<div class=x><h1>{TITLE}</h1><div class=y><p>{FIRST_PARAGRAPH}</p><p>Yes.</p>
        <p>{SECOND_PARAGRAPH}</p></div></div><div class=z><p>{BOILERPLATE_TEXT}</p></div>""",
    "wrapped paragraphs": f"""<div class=x><h1>{TITLE}</h1><div class=y><p>{FIRST_PARAGRAPH}</p></div>
        <div class=y><p>Yes.</p></div><div class=y><p>{SECOND_PARAGRAPH}</p></div></div><div>{BOILERPLATE_TEXT}</div>""",
    "paragraphs as divs": f"""<div class=x><h1>{TITLE}</h1><div>{FIRST_PARAGRAPH}</div><div>Yes.</div>
        <div>{SECOND_PARAGRAPH}</div></div><div class=z>{BOILERPLATE_TEXT}</div>""",
    "line breaks": f"""<div><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>Yes.<br/>
        <br/>{SECOND_PARAGRAPH}</div><div>Bye.</div>""",
    "sections": f"""<article><h1>{TITLE}</h1><section><p>{FIRST_PARAGRAPH}</p></section><section><p>Yes.</p>
        </section><section><p>{SECOND_PARAGRAPH}</p></section></article><section><p>{BOILERPLATE_TEXT}</p></section>""",
    "comments beside it": f"""<main><div class=x>{ARTICLE_HTML}</div><div class=y><h2>Six remarks</h2>
        {COMMENTS_HTML}</div></main>""",
    "lesser headline": f"""<title>{TITLE} | Daily</title><div><h1>Daily</h1><p>{BOILERPLATE_TEXT}</div>
        <div class=content-sidebar><div>{ARTICLE_HTML.replace("h1", "h2")}</div><div><p>{BOILERPLATE_TEXT * 3}""",
    "grid": f"""<div class=fixed-header><div class=row><p>{BOILERPLATE_TEXT}</div><div class=row>{ARTICLE_HTML}</div>
        <div class=row><p>{BOILERPLATE_TEXT}</div></div>""",
    "comments right below": f"<div>{ARTICLE_HTML}"
    + f"<div class=c><h5>Kim</h5><p>{BOILERPLATE_TEXT}</div>" * 3,
    "box beside the body": f"""<div><h1>{TITLE}</h1><div class=y><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div>
        <div class=z><h4>See also</h4><p>Another story.</div></div>""",
    "bare wrappers": f"<div><h1>{TITLE}</h1>"
    + "".join(f"<div><p>{p}</div>" for p in ARTICLE_BLOCKS[1:]),
    "one form around all": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "hidden": f"""<div>{ARTICLE_HTML}<p hidden>{BOILERPLATE_TEXT}</p><p style="display: none">{BOILERPLATE_TEXT}</p></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_text_from_html(LAYOUTS[layout]).split("\n\n") == ARTICLE_BLOCKS


def test_preserves_article_lists_quotes_and_tables():
    extra_html = """<h2><a href="#more">More</a></h2><ul><li>sand<li>bags<ol><li>large</ol></ul>
        <blockquote><p>Never again</blockquote><table><tr><th>Day<td>3 m</table><pre>a\n  b</pre>"""
    blocks = extract_text_from_html(
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}{extra_html}</div>"
    ).split("\n\n")
    assert blocks == [
        *ARTICLE_BLOCKS,
        "More",
        "sand",
        "bags",
        "large",
        "Never again",
        "Day",
        "3 m",
        "a b",
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<P>a &amp;lt; &#233;&#xE9; &copy b\n\t c", "a &lt; éé © b c"),
        (
            "<p>un<b>bro</b>ken <a href='x>y'>link</a>, and<br>more",
            "unbroken link, and more",
        ),
        (
            "<p>a<script>var t='</p><p>b';</script><style>p{}</style><!-- <p>c -->d",
            "ad",
        ),
        (
            "<p>1 < 2 > 0 <svg><g>icon</g></svg><span hidden>no</span>yes</i></div>",
            "1 < 2 > 0 yes",
        ),
        ("<title>Tab</title><p><b>open<br><p>next<script>never closed", "open\n\nnext"),
        ("no markup at all", "no markup at all"),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{BOILERPLATE_TEXT}</footer>",
            "",
        ),
    ],
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_text_from_html(markup) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<ul><li>", "<a ", "<!--", '<a b="', "</p>", "<br>"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert (
        extract_text_from_html(ARTICLE_HTML + piece * 50_000).split("\n\n")
        == ARTICLE_BLOCKS
    )


def test_extracts_articles_from_sample_pages(medium_dir):
    for page in pq.read_table(Path(medium_dir, "pages.parquet"))["html"].to_pylist():
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (" ".join(html.unescape(part).split()) for part in parts)
        assert extract_text_from_html(page) == "\n\n".join(filter(None, blocks))


def test_extracts_full_text_for_every_row(spark):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (3, "<p>🎉é"),
        (None, f"<p>{FIRST_PARAGRAPH}" * 20_000),
    ]
    pages_df = create_summary_df(spark, rows, "page_id bigint, html string").selectExpr(
        "*", "1 AS text"
    )

    result_df = extract_main_text(corpora.with_colliding_columns(pages_df))

    expected_sizes = [
        (None, 20_000 * (len(FIRST_PARAGRAPH) + 2) - 2),
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 2),
    ]
    assert collect_sorted(result_df.select("page_id", "n_chars")) == expected_sizes
    corpora.assert_colliding_columns_preserved(result_df)
