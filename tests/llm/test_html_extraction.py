"""Tests for main-text extraction across page layouts. The pages and their comments are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.html_extraction import (
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
    two_means_threshold,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows

FIRST_PARAGRAPH = (
    "The cold store kept its temperature through the night, although the outer door had been left open. "
    * 3
)
SECOND_PARAGRAPH = (
    "Engineers traced the fault to a worn seal and replaced it before the morning shift came in. "
    * 2
)
BODY_HTML = f"<h1>A cold night</h1><p>{FIRST_PARAGRAPH}</p><p>It held.</p><h2>The cause</h2><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
ARTICLE_TEXT = "\n".join(
    [
        "A cold night",
        FIRST_PARAGRAPH.strip(),
        "It held.",
        "The cause",
        SECOND_PARAGRAPH.strip(),
        "The end.",
    ]
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
COMMENT_TEXT = (
    "I have worked in such a store for years and never saw anything like this happen. "
    * 12
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <nav> <a href=x> </a> <main> <form> <h1> <svg> < <! & x y".split()

LAYOUTS = {
    "semantic": (
        f"<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{BODY_HTML}"
        f"<section id=comments><article><p>{COMMENT_TEXT}</p></article></section></article></main>"
        f"<aside><p>{COMMENT_TEXT}</p></aside><footer>All rights reserved</footer>"
    ),
    "named boxes": (
        f'<div class="cookie-notice">We use cookies.</div><div id="topNav">{NAV_LINKS_HTML}</div><div class="story">{BODY_HTML}'
        f'<div class="ad-slot">Buy a fridge today</div></div><div class="comment-list"><p>{COMMENT_TEXT}</p></div>'
    ),
    "nameless boxes": (
        f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">This site stores small files on your device.</div>'
        f'<div class="x3">{BODY_HTML}</div><div class="x4">{NAV_LINKS_HTML}<p>Printed on recycled pixels.</p></div>'
    ),
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<td>{NAV_LINKS_HTML}<tr><td>Imprint</table>",
    "no containers": f"{NAV_LINKS_HTML}{BODY_HTML}{NAV_LINKS_HTML}",
    "inside a form": f'<form><div class="has-sidebar"><article>{BODY_HTML}</article></div><button>Send</button></form>',
    "boxes inside a form": f'<form><div class="menu">{NAV_LINKS_HTML}</div><div class="story">{BODY_HTML}</div></form>',
    "named wrapper": f'<div class="with-sidebar"><div>{BODY_HTML}</div><div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>',
    "article header": "<article>"
    + BODY_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</h1>By us</header>"),
    "sections": "<div><section>"
    + BODY_HTML.replace("<h2>", "</section><section><h2>")
    + f"</section></div>{NAV_LINKS_HTML}",
    "title above": f"<div>{NAV_LINKS_HTML}</div>"
    + BODY_HTML.replace("</h1>", '</h1><div class="text">')
    + f"</div>{NAV_LINKS_HTML}",
    "nameless long discussion": f'<main><div class="x1">{BODY_HTML}</div><div class="x2">{f"<p>{COMMENT_TEXT}" * 9}</div></main>',
    "comments under a heading": f"<div>{BODY_HTML}<h3>2 Comments</h3><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>",
    "comments as inner articles": f"<article>{BODY_HTML}<article><p>{COMMENT_TEXT}</article></article>",
    "line breaks": f'<div><div class="x1">Sale!</div><div class="x2">{"<br>".join(ARTICLE_TEXT.splitlines())}</div></div>',
    "boxes as paragraphs": f'{NAV_LINKS_HTML}<div class="x1">{BODY_HTML.replace("p>", "div>")}</div><div>Imprint</div>',
    "byline": BODY_HTML.replace(
        "</h1>", '</h1><div class="x1">By us</div><div class="x2">'
    )
    + f"</div>{NAV_LINKS_HTML}",
    "unclosed menu": f"<nav>{NAV_LINKS_HTML}<article>{BODY_HTML}",
    "wrapper named after its sidebar": f'<div id="sidebar-wrap"><div>{BODY_HTML}</div><div id="sidebar"><p>{COMMENT_TEXT}</div>',
    "story open for comments": f'<div class="post comments-open">{BODY_HTML}<div class="comments"><p>{COMMENT_TEXT}</div></div>',
    "opinion piece": f'<article class="tone-comment">{BODY_HTML}</article><div>Printed on recycled pixels.</div>',
    "discussion with its own h1": f'<div>{BODY_HTML}</div><section id="comments"><h1>Your views</h1><p>{COMMENT_TEXT}</section>',
    "story header": '<div class="post">'
    + BODY_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</h1>By us</header>"),
    "named story header": '<div class="entry-header">'
    + BODY_HTML.replace("</h1>", '</h1>By us</div><div class="entry">'),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<head><title>A cold night | Gazette</title><style>p{}</style><script>write("<p>no</p>")</script></head>'
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>Fish &amp; chips\n\t at  5&#176;<b>C</b> <i>or</i> less&hellip;",
            "Fish & chips at 5°C or less…",
        ),
        ("<p>one<p><b>two<br><p>three<!-- four --></p>", "one\ntwo\nthree"),
        (
            '<p>See <a href="x">this</a><span class="ad">buy</span> here<span hidden>no</span>.',
            "See this here.",
        ),
        ("just text &amp", "just text &"),
        ("<p>cut off <a href='", "cut off"),
        (
            "<![if odd]><![x]><p>a &#" + "9" * 5000 + "; b",
            "a \N{REPLACEMENT CHARACTER} b",
        ),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            '<title>The Gazette</title><div class="masthead"><h1>The Gazette</h1><p>News since 1901</div>',
            "",
        ),
    ],
    ids=range(9),
)
def test_handles_entities_whitespace_and_malformed_markup(html, text):
    assert extract_page_text(html) == text


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_page_text(" ".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_smoothing_preserves_constant_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(3, 2.0), 1.0) == pytest.approx([2, 2, 2])
    assert gaussian_smooth(np.array([9.0, 0, 9]), 1.0)[1] > 4
    assert two_means_threshold(np.array([9.0, 1, 0, 8, 2, 10])) == 8


def test_handles_edge_case_rows_long_page_and_empty_input(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p>a", "a"),
        (3, "<p>b", "b"),
        (3, "<p>b", "b"),
    ]
    cases.append(
        (4, f"<article>{BODY_HTML * 3000}</article>", "\n".join([ARTICLE_TEXT] * 3000))
    )
    rows = ((page_id, None, html, "old") for page_id, html, _ in cases)
    pages = make_df(spark, rows, "page_id INT, url STRING, html STRING, text STRING")
    assert_same_rows(
        extract_main_text(pages), [(page_id, None, text) for page_id, _, text in cases]
    )
    assert extract_main_text(pages.limit(0)).collect() == []
