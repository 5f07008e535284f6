"""Tests for main text extraction from HTML. All inline pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from econpulse.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    html_to_main_text,
    gaussian_smooth,
)
from econpulse.llm.reports import page_texts
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import prose, stored_rows

FIRST, SECOND, ASIDE = (
    prose(n_words, n_words).replace("\n", " ") for n_words in (90, 60, 120)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>More</h2><p>{SECOND}<p>End."
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nMore\n\n{SECOND}\n\nEnd."
LINK_LIST_HTML = "<ul>" + "<li><a href='/x'>Elsewhere on this site</a>" * 6 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Site</title><header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav>"
        f"<article>{ARTICLE_HTML}</article><aside><p>{ASIDE}</aside><footer>{ASIDE}</footer>",
        f"<body class='has-sidebar'><div id='cookieBanner'>{ASIDE}</div><div class='post'>{ARTICLE_HTML}"
        f"<div class='ad-slot'>Buy</div><form><label>Mail</label></form><script>'</p>'</script>"
        f"</div><section class='comments'><article><p>{ASIDE}</article></section>",
        f"<div><div>{LINK_LIST_HTML}<p>Welcome back</p></div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}<p>Imprint</div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}</td><td><b>Weather</b> <i>sunny</i></table>",
        f"<form><nav>{LINK_LIST_HTML}<main>{ARTICLE_HTML}{LINK_LIST_HTML}<p hidden>{ASIDE}</p></main><div>{ASIDE}</div>",
        f"<main><article>{ARTICLE_HTML}</article><article><h3><a href='/y'>Next</a></h3>A teaser.</main>",
        f"<div class=a>{ARTICLE_HTML}</div><div class=b><div><b>Ann</b><p>{ASIDE}</div><div><p>{ASIDE}",
        f"<div><h1>Title</h1><div class=t><p>{FIRST}<h2>More</h2></div><div class=x>Buy now</div>"
        f"<div class=t><p>{SECOND}<p>End.</div></div><div class=z>Imprint</div>",
        "<div class=top>Log in</div><h1>Title</h1>"
        + "".join(
            f"<div class=w><p>{text}</div>" for text in (FIRST, "More", SECOND, "End.")
        )
        + "<div class=z>Imprint</div>",
        "<header><h1>Site</h1></header><div class=post>"
        + ARTICLE_HTML.replace(
            "<h1>Title</h1>", "<header><h1>Title</h1>By me</header>"
        ),
    ],
)
def test_extracts_full_article_across_layouts(page):
    assert html_to_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<form><div class=banner><h1>Site</h1></div>{LINK_LIST_HTML}<div>{ARTICLE_HTML}</div></form>",
        f"<div class='sidebar-right'><div>{ARTICLE_HTML}</div><div class=sidebar><p>{ASIDE * 3}</div>",
        f"<form><article class='post comments-open'>{ARTICLE_HTML}<div class=ad>Buy</div></article>",
        f"<nav>{LINK_LIST_HTML}<article>{ARTICLE_HTML}</article>",
        f"<div class=cookies><h1>Privacy</h1><p>{ASIDE * 3}</div><div>{ARTICLE_HTML}</div>",
    ],
    ids=range(5),
)
def test_extracts_article_inside_boilerplate_like_wrapper(page):
    assert html_to_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        "<form><h1>Sign in</h1><label>Name</label></form>",
        f"<template><div class=modal><h1>Offer</h1><p>{ASIDE}</div></template>",
        f"<div class=sidebar><h2>About</h2><p>{ASIDE}</div>",
    ],
    ids=range(3),
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert html_to_main_text(page) == ""


@pytest.mark.parametrize(
    "comments",
    [
        f"<section><h2>Comments (1)</h2><article><p>{ASIDE}</article></section>",
        f"<div><header><h3>3 Kommentare</h3></header><ul><li>{ASIDE}</ul></div>",
        f"<ol class=commentlist><li>{ASIDE}</ol>",
    ],
    ids=range(3),
)
def test_excludes_user_comments_nested_in_article(comments):
    assert (
        html_to_main_text(f"<article>{ARTICLE_HTML}{comments}</article>")
        == ARTICLE_TEXT
    )


def test_preserves_article_section_about_code_comments():
    section = (
        "<h2>Comments</h2><pre>x = 1 <span class='code-comment'># one</span></pre>"
    )
    assert (
        html_to_main_text(f"<article>{ARTICLE_HTML}{section}")
        == f"{ARTICLE_TEXT}\n\nComments\n\nx = 1 # one"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b&nbsp;&#233;\n\t<b>bo</b>ld<br>next &amp;lt; </p>",
            "a&b é bold next &lt;",
        ),
        ("<p>Before<p><a href='/'>a source</a><p>After", "Before\n\na source\n\nAfter"),
        ("<article><header><h1>Head</h1>By me</header>Body</article>", "Head\n\nBody"),
        ("no markup", "no markup"),
        (f"<![odd[ x ]]><p>&#{'9' * 5000};</span></div>", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{LINK_LIST_HTML}</nav><!-- nothing else -->", ""),
    ],
    ids=range(7),
)
def test_decodes_entities_and_tolerates_malformed_html(page, text):
    assert html_to_main_text(page) == text


def test_smoothing_keeps_short_line_between_dense_neighbours():
    smoothed = gaussian_smooth(
        np.array([0, 0, 0, 1, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0.0])
    )
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        7,
        8,
        9,
        10,
        11,
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> <div> </div> <main> <nav> <! <!-- &# ; < > x &nbsp;".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extract_main_text_handles_edge_cases(frame):
    rows = [
        (1, None, 7),
        (None, ""),
        (2, "<p>a"),
        (2, "<p>a"),
        (3, f"<p>{FIRST}" * 5000),
    ]
    schema = "page_id long, html string, text int"
    assert collect_sorted_rows(
        extract_main_text(frame(schema, rows)), "page_id", "text"
    ) == [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join([FIRST] * 5000)),
    ]
    assert extract_main_text(frame(schema)).collect() == []


def test_report_matches_sample_article_text(spark, sample_folder):
    expected = []
    for page_id, url, page in stored_rows(
        sample_folder, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, sample_folder)) == sorted(expected)
