"""Tests for main-text extraction on synthetic page layouts and malformed HTML."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, with_conflicting_columns
from wardlens.llm import queries
from wardlens.llm.main_text import extract_main_text, extract_page_text

FIRST_PARAGRAPH = "The harbour reopened on Monday, after weeks of repairs, and the first ferries left at dawn for the islands."
SECOND_PARAGRAPH = "Engineers replaced the gates, the pumps and the lights, which had all been damaged by the winter's storms."
THIRD_PARAGRAPH = "Traders, who had lost much of their season, welcomed the news, though some asked who would pay for it all."
UNRELATED_PARAGRAPH = "Something else entirely, with commas, more commas, and enough length to be taken for a proper paragraph."
PARAGRAPHS = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
)
ARTICLE = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}"
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Another story that you may like, with a long title</a></li>" * 8
    + "</ul>"
)
COMMENTS = (
    f"<article><p>{UNRELATED_PARAGRAPH}</p><p>{UNRELATED_PARAGRAPH}</p></article>" * 9
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{PARAGRAPHS}</article>"
    f"<aside><p>{UNRELATED_PARAGRAPH}</p></aside></main><footer><p>{UNRELATED_PARAGRAPH}</p></footer>",
    "named": f"<div id=topNav>{UNRELATED_PARAGRAPH}</div><div class='post has-sidebar'>{PARAGRAPHS}</div>"
    f"<div class=side_bar><p>{UNRELATED_PARAGRAPH}</p></div><div class='cookie-notice'><p>{UNRELATED_PARAGRAPH}</p></div>",
    "unnamed": f"<div>{LINKS}</div><div><div>{PARAGRAPHS}</div><div>{LINKS}</div></div><div>All rights reserved.</div>",
    "unnamed with a notice": f"<div>We use cookies, as you know.</div><div>{PARAGRAPHS}</div><div><p>{UNRELATED_PARAGRAPH}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{PARAGRAPHS}<tr><td>Imprint</table>",
    "line breaks": f"<div>{LINKS}</div><div>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br/>{THIRD_PARAGRAPH}</div>",
    "bare body": f"<html><head><title>Title</title></head><body>{LINKS}{PARAGRAPHS}",
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section><section><div><p>{THIRD_PARAGRAPH}</div></section></article>",
    "split by an advert": f"<div class=part><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div class=ad>{UNRELATED_PARAGRAPH}</div><div class=part>{THIRD_PARAGRAPH}",
    "lead beside the body": f"<div><p>{FIRST_PARAGRAPH}</p><div><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div></div><div>{LINKS}</div>",
    "more comments than article": f"<div>{PARAGRAPHS}</div><section id=comments>{COMMENTS}</section>",
    "unnamed comments": f"<article>{PARAGRAPHS}<section><h2>Replies</h2>{COMMENTS}</section></article>",
    "layout called main": f"<main id=content><div>{PARAGRAPHS}</div><div><h3>About</h3><p>{UNRELATED_PARAGRAPH}</div></main>",
    "prose in the body": f"<p>{UNRELATED_PARAGRAPH}</p><div>{PARAGRAPHS}</div><p>All rights reserved.</p>",
    "several tables": f"<div><table><td>Welcome!</table><table><td>{PARAGRAPHS}</table><table><td>Imprint</table>",
    "longer unnamed box": f"<div class=story>{PARAGRAPHS}</div><div>"
    + f"<p>{UNRELATED_PARAGRAPH}" * 5,
    "nested articles": f"<article>{PARAGRAPHS}{COMMENTS}</article>",
    "meaningless names": f"<div class=c1>{LINKS}</div><div class=c2>{PARAGRAPHS}</div><div class=c3>"
    + f"<div class=c4><a href=/u>Someone</a><p>{UNRELATED_PARAGRAPH}</p></div>" * 4,
    "furniture inside": f"<article><p>{FIRST_PARAGRAPH}</p><div class=share>Share</div><form><p>{UNRELATED_PARAGRAPH}<input></form>{LINKS}"
    f"<p>{SECOND_PARAGRAPH}<span class=ad>Buy</span></p><p hidden>No</p><p style='display: none'>No</p><p>{THIRD_PARAGRAPH}</p></article>",
    "framed by a form": f"<form><nav>{LINKS}</nav><main>{PARAGRAPHS}</main></form>",
    "framed by a name": f"<div class='sidebar-layout'><article>{PARAGRAPHS}</article><div>{LINKS}</div></div>",
    "scripts": f"<script>x='</p><p>{UNRELATED_PARAGRAPH}'</script><div><!-- <p>{UNRELATED_PARAGRAPH} -->{PARAGRAPHS}<STYLE>p{{}}</STYLE></div>",
    "unclosed": f"<div class=ad>{UNRELATED_PARAGRAPH}</div><article><p><b>{FIRST_PARAGRAPH}<p><i>{SECOND_PARAGRAPH}</span><p>{THIRD_PARAGRAPH}</article><footer>{UNRELATED_PARAGRAPH}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_preserves_short_and_nested_article_content():
    page = f"""<article><header><h1 id=social-news>Title</h1></header><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><h2>More</h2>
    <ul><li>one<li>two <a href=/x>link</a></ul><blockquote><p>{SECOND_PARAGRAPH}</blockquote><table><tr><td>1<td>2</table>
    <p><a href="/a?b>c">Only a link</a></p><pre>a\n  b</pre></article>"""
    assert (
        extract_page_text(page)
        == f"Title {FIRST_PARAGRAPH} Yes. More one two link {SECOND_PARAGRAPH} 1 2 Only a link a b"
    )


def test_entities_are_decoded_once_and_inline_tags_add_no_whitespace():
    page = "<p> caf&eacute;&#33; &#x1F642;&amp;lt;\n\t un<b>broken</b>&nbsp;1 < 2 &lt;p&gt; </p>"
    assert extract_page_text(f"\ufeff{page}") == "café! 🙂&lt; unbroken 1 < 2 <p>"


@pytest.mark.parametrize(
    "page",
    [
        "",
        f"<nav>{UNRELATED_PARAGRAPH}</nav><div class=ad>{UNRELATED_PARAGRAPH}</div><article></article>",
        LINKS,
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_page_text(page) == ""


def test_selects_first_container_on_tie():
    page = "".join(
        f"<div><div><p>{text}</p></div>{LINKS}</div>"
        for text in (FIRST_PARAGRAPH, FIRST_PARAGRAPH.upper())
    )
    assert extract_page_text(page) == FIRST_PARAGRAPH


@pytest.mark.parametrize(
    "unit",
    """<div>a|<b>|</p>|<a |<a b='|<a b="c" d="|<!--|<|9|<li><ul>|<article>""".split(
        "|"
    ),
)
def test_pathological_markup_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    assert (
        extract_page_text(f"<article>{PARAGRAPHS}</article><footer>&#{unit * 50_000}")
        == ARTICLE
    )
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(re.split(r"(?=<)|(?<=[>=])", "".join(LAYOUTS.values())))
        | st.text(max_size=3)
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_preserves_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, PARAGRAPHS),
        (3, "plain"),
        (3, "plain"),
        (4, PARAGRAPHS * 10_000),
    ]
    pages_df = with_conflicting_columns(
        make_documents_df(spark, rows, "page_id long, html string"), "text"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    assert [row.text for row in result_df.collect()] == [
        "",
        "",
        ARTICLE,
        "plain",
        "plain",
        " ".join([ARTICLE] * 10_000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, medium_folder):
    expected = []
    for page in queries.table(spark, medium_folder, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_main_text(spark, medium_folder).collect()) == sorted(
        expected
    )
