"""Tests that main text extraction returns the same synthetic article from many HTML layouts."""

import random

import pytest

from balancete.llm.extraction import add_main_text
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    random_text,
    table,
    with_colliding_columns,
)

RNG = random.Random(0)
TITLE = "A title"
PARAGRAPHS = [random_text(RNG, count) for count in (60, 5, 45, 80)]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])


def wrap_in_tags(tag: str, contents: list[str]) -> str:
    return "".join(f"<{tag}>{content}</{tag.split()[0]}>" for content in contents)


HEADLINE = f"<h1>{TITLE}</h1>"
TEXT = wrap_in_tags("p", PARAGRAPHS)
LINKS_HTML = (
    "<ul>"
    + wrap_in_tags("li", [f'<a href="/">{random_text(RNG, 2)}</a>' for _ in range(8)])
    + "</ul>"
)
NOTICE = random_text(RNG, 20)
LONG_NOTICE = random_text(RNG, 400)
COMMENTS_HTML = wrap_in_tags(
    "div",
    [
        f'<div><a href="/u">someone</a> wrote</div><p>{random_text(RNG, 40)}</p>'
        for _ in range(4)
    ],
)
ARTICLE_HALVES = [wrap_in_tags("p", PARAGRAPHS[:2]), wrap_in_tags("p", PARAGRAPHS[2:])]

LAYOUTS = {
    "elements": f"<header><h1>Site</h1>{LINKS_HTML}</header><main><article><header>{HEADLINE}</header>{TEXT}"
    f"<footer>{NOTICE}</footer></article></main><aside><p>{LONG_NOTICE}</p></aside><footer>{NOTICE}</footer>",
    "classes": f'<div class="cookieBar">{LONG_NOTICE}</div><div class="page has-sidebar"><div class="post">{HEADLINE}'
    f'{TEXT}</div><div id="comments">{COMMENTS_HTML * 5}</div><div class="side-bar">{NOTICE}</div></div>',
    "nothing but density": f"<div>{LINKS_HTML}</div><div>{NOTICE}</div><div><div>{HEADLINE}{TEXT}</div><div>{COMMENTS_HTML}</div>"
    f"<div><h3>More</h3>{LINKS_HTML}</div></div><div><p>{NOTICE}</p>{LINKS_HTML}</div>",
    "table": f"<table><tr><td colspan=2>{LINKS_HTML}<tr><td>{LINKS_HTML}<td>{HEADLINE}{TEXT}<tr><td>{NOTICE}</table>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{HEADLINE}{'<br><br>'.join(PARAGRAPHS)}</div><div>{NOTICE}</div>",
    "divisions": f"<div>{LINKS_HTML}</div><div>{HEADLINE}{wrap_in_tags('div', PARAGRAPHS)}</div><div>{NOTICE}</div>",
    "split by an advert": f'<div>{LINKS_HTML}</div><div>{HEADLINE}<div class="x1">{ARTICLE_HALVES[0]}</div><div class="x2">{NOTICE}'
    f'</div><div class="x1">{ARTICLE_HALVES[1]}</div></div>',
    "cluttered": f'<article>{HEADLINE}{ARTICLE_HALVES[0]}<div class="ad">{NOTICE}</div>{LINKS_HTML}<form>Sign up<input></form>'
    f'<p hidden>{NOTICE}</p><script>x = "</p>"</script><!-- <p>old</p> -->{ARTICLE_HALVES[1]}</article>',
    "headline apart": f"<nav>{LINKS_HTML}</nav><div>{HEADLINE}<div>{TEXT}</div></div>",
    "all in a form": f"<form><nav>{LINKS_HTML}</nav><div>{HEADLINE}{TEXT}</div></form>",
    "unclosed": f"<html><head><title>Site</title><body><div><h1>{TITLE}<p><b>{'<p><i>'.join(PARAGRAPHS)}</span></td>",
}


def run_extraction(spark, pages: list[str | None]) -> list:
    pages_df = with_colliding_columns(
        table(spark, enumerate(pages), page_id="int64", html="string"), "text"
    )
    return sorted(add_main_text(pages_df).collect(), key=lambda row: row.page_id)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(spark, layout):
    assert run_extraction(spark, [LAYOUTS[layout]])[0].text == ARTICLE


def test_handles_malformed_and_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav><footer>{NOTICE}</footer>": "",
        LINKS_HTML: "",
        "<p hidden>never closed<p>seen": "seen",
        "bare\n text": "bare text",
        "<p> caf&eacute;\t&amp;lt; <b>b</b>old&#x1F600;&nbsp;1 < 2 <a href=x>go</a></p>": "café &lt; bold😀 1 < 2 go",
        "<p>a<![if x]>b<![ broken ]>c</p><?php ?>": "abc",
        f"<div class=a>{'<p>first' * 9}</div><div class=b>{'<p>other' * 9}</div>": "\n".join(
            ["first"] * 9
        ),
        f"<div>{LONG_NOTICE}</div><article><h1>Short</h1><p>Very.</article><div>{NOTICE}</div>": "Short\nVery.",
        "cut off" + "<a " * 50_000: "cut off",
        f"&#{'9' * 5000};<script>never ended": "\ufffd",
        "<div>" * 20_000 + "deep": "deep",
        wrap_in_tags("p", ["word"] * 50_000): "\n".join(["word"] * 50_000),
    }
    result = run_extraction(spark, [*expected_by_html, *expected_by_html])
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in expected_by_html.values()
    ] * 2
    assert_colliding_columns_preserved(result)


def test_handles_empty_input(spark):
    assert run_extraction(spark, []) == []
