"""Tests for HTML main text extraction. All pages and reader comments are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_column_by_id, with_conflicting_columns
from tests.support import frame
from tickerhouse.llm.html_classifier import PRIOR, fit_classifier
from tickerhouse.llm.html_extraction import extract_main_text, with_main_text
from tickerhouse.llm.min_cut import find_source_side

FIRST = "The harbour reopened on Monday after a winter of repairs, and the first ferries left on time that morning."
SECOND_PARAGRAPH = "Traders along the quay said that they expected the busiest season in a decade, if the weather holds."
COOKIE_NOTICE = "We use cookies and similar things to make this site better for you and for all of our many partners."
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "About us")
)
ARTICLE_HTML = f"<h1>Harbour opens</h1><p>{FIRST}<p>Yes.</p><h2>Trade</h2><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Harbour opens\n\n{FIRST}\n\nYes.\n\nTrade\n\n{SECOND_PARAGRAPH}"


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 7)), max_size=12
    ),
)
def test_min_cut_finds_minimum_cost_labelling(log_odds, edges):
    def cost(labels) -> int:
        unary_cost = sum(
            abs(value) for value, label in zip(log_odds, labels) if (value > 0) != label
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        )

    expected = min(
        product([False, True], repeat=6), key=lambda labels: (cost(labels), sum(labels))
    )
    assert tuple(find_source_side(log_odds, edges)) == expected


@pytest.mark.parametrize(
    "page",
    [
        "<head><title>Site</title><script>'</p>'</script></head><header><h1>Site</h1></header>"
        f"<nav><ul>{MENU_HTML}</ul></nav>"
        f"<main><article>{ARTICLE_HTML}<form><label>{COOKIE_NOTICE}</label></form><footer>{COOKIE_NOTICE}</footer></article>"
        f"<section id=comments><article><p>{COOKIE_NOTICE}</p></article></section></main><aside><p>{COOKIE_NOTICE}</aside>",
        f'<body class="sidebar"><form><div class="cookieNotice"><p>{COOKIE_NOTICE}</div><div class="post has-comments">{ARTICLE_HTML}'
        f'</div><div class="comment-list"><div class="content">Nice one.</div></div></form>',
        f"<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div><a href=/>Imprint</a> &copy; 2020</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Top</a></table>",
        f"<article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad-slot>{COOKIE_NOTICE}</div><p hidden>{COOKIE_NOTICE}</p><h2>')}",
        f"<main>{ARTICLE_HTML.replace('</h1>', '</h1><article>')}</article></main><div><p>{COOKIE_NOTICE}</div>",
        f"<article><div id=topnav>{COOKIE_NOTICE}</div>{ARTICLE_HTML} <span class=sponsored><b>Buy</b> it.</span> </article>",
        f"<div class=k1><p>{COOKIE_NOTICE}</div><div class=k2>{ARTICLE_HTML.replace('<h2>', '</div><div class=k2><h2>')}</div>"
        f"<div class=k3><h3>3 replies</h3>{f'<div><b>Sam</b><p>{COOKIE_NOTICE} {COOKIE_NOTICE}</p></div>' * 3}</div>",
    ],
    ids=[
        "semantic",
        "classes",
        "bare divisions",
        "table",
        "advert inside",
        "title outside",
        "inline",
        "opaque",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_main_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<main><article>{ARTICLE_HTML}</article><section><article><p>{COOKIE_NOTICE}</article><article><p>{COOKIE_NOTICE}</section></main>",
        f"<article>{ARTICLE_HTML}<section><h3>3 Comments</h3><div><p>{COOKIE_NOTICE}</div></section></article>",
        f"<article>{ARTICLE_HTML}<div><h3>Related stories:</h3><p><a href=/>{COOKIE_NOTICE}</a></div></article>",
        f"<main><article>{ARTICLE_HTML}</article><div><article><h2><a href=/>Next</a></h2><p>{COOKIE_NOTICE}</article></div></main>",
        f"<aside><article><h1>Next</h1><p>{COOKIE_NOTICE}</article></aside><div><article>{ARTICLE_HTML}</article></div>",
        f"<article>{ARTICLE_HTML.replace('</h1>', '</h1><div><article>')}</article></div></article>",
        f"<main><article>{ARTICLE_HTML.replace('<h2>', '</article><article><h2>')}</article></main>",
    ],
    ids=[
        "comments",
        "announced",
        "related",
        "teaser",
        "titled teaser",
        "nested body",
        "two parts",
    ],
)
def test_removes_comments_and_teasers_without_class_or_id_hints(page):
    assert extract_main_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post comments-open share-enabled'>{}</article>",
        f"<div class='layout sidebar-right'><div class=post>{{}}</div><div class=sidebar><p>{COOKIE_NOTICE}</div></div>",
        f"<form id=page><ul class=menu>{MENU_HTML}</ul><div>{{}}</div></form>",
        f"<article>{{}}</article><div class=sidebar><h2>About</h2><div class=content>{f'<p>{COOKIE_NOTICE}' * 5}</div></div>",
    ],
    ids=["states", "frame", "form", "long sidebar"],
)
def test_extracts_article_without_h1_despite_misleading_containers(layout):
    assert (
        extract_main_text(layout.format(ARTICLE_HTML.replace("h1>", "h2>")))
        == EXPECTED_TEXT
    )


def test_heading_anchor_ids_are_not_treated_as_boilerplate():
    extra_sections = f"<h2 id=side-effects>Side effects</h2><section id=related-work><h2>Related work</h2><p>{FIRST}</section>"
    assert (
        extract_main_text(f"<article>{ARTICLE_HTML}{extra_sections}")
        == f"{EXPECTED_TEXT}\n\nSide effects\n\nRelated work\n\n{FIRST}"
    )


def test_article_keeps_short_blocks_and_linked_paragraphs_but_drops_link_lists():
    page = f"<article><div class=ad>Buy</div><td>1</td><div class=ad>Buy</div><p><a href=/>Source</a><ul>{MENU_HTML}</ul>"
    assert extract_main_text(page) == "1\n\nSource"


def test_smoothing_keeps_short_line_rejected_by_classifier():
    page = f"<div><p>{FIRST}</p><div>A caption</div><p>{SECOND_PARAGRAPH}</p></div>"
    assert extract_main_text(page) == f"{FIRST}\n\nA caption\n\n{SECOND_PARAGRAPH}"
    assert extract_main_text(page, smoothness=0) == f"{FIRST}\n\n{SECOND_PARAGRAPH}"


def test_classifier_trained_on_semantic_markup_generalizes_to_plain_pages(spark):
    verse = "<div>Tide comes in</div><div>Tide goes out</div>"
    pages = frame(
        spark,
        "page_id long, html string",
        enumerate([f"<nav>{MENU_HTML}</nav><article>{verse}", None] * 9),
    )
    assert extract_main_text(verse) == ""
    assert (
        extract_main_text(
            f"<ul>{MENU_HTML}</ul>{verse}", fit_classifier(pages, 9, 0.01)
        )
        == "Tide comes in\n\nTide goes out"
    )
    assert (
        fit_classifier(pages.filter("html IS NULL"))
        == fit_classifier(pages.limit(0))
        == PRIOR
    )


def test_handles_character_references_whitespace_and_inline_markup():
    page = "<article><p> A&amp;B\n\t&lt;i&gt; un<b>bro</b>ken<br>line <!-- no --><a href=/>link</a>&#33; <ul><li>1<li>2"
    assert extract_main_text(page) == "A&B <i> unbroken line link!\n\n1\n\n2"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <div </div> <svg> <b> <![ <!-- <script> hidden> &# x > <".split()
        )
    )
)
def test_handles_malformed_markup(parts):
    text = extract_main_text(" ".join(parts))
    assert text == text.strip()


@pytest.mark.parametrize(
    "ending",
    ['<a href="/cut', "<!-- cut", "<a " * 50_000, "<!--" * 50_000],
    ids=range(4),
)
def test_ignores_truncated_markup(ending):
    assert extract_main_text(ARTICLE_HTML + ending) == EXPECTED_TEXT


def test_invalid_character_reference_becomes_replacement_character():
    assert (
        extract_main_text(f"<article>a&#{'9' * 9000};b")
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_handles_edge_case_pages(spark):
    long_html = "<article>" + "<div>" * 5000 + f"<p>{FIRST}" * 20_000
    htmls = [None, "", f"<nav>{MENU_HTML}</nav>", ARTICLE_HTML, ARTICLE_HTML, long_html]
    pages = frame(spark, "page_id long, html string", enumerate(htmls)).selectExpr(
        "*", "'old' AS text"
    )
    texts = collect_column_by_id(
        with_main_text(with_conflicting_columns(pages)), "text"
    )
    assert texts == [
        "",
        "",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "\n\n".join([FIRST] * 20_000),
    ]
    assert with_main_text(pages.limit(0)).count() == 0
