"""Ordinary kinds of pages of which the whole article must be kept; all pages are made up for the tests."""

import time

import pytest

from logferry.llm.html_text import main_text, with_main_text

TEXT = "A sentence of some length, with commas, that reads like the text of an article. " * 3
BODY = f"<h1>A heading</h1><p>{TEXT}</p><p>{TEXT}</p>"
WHOLE = "\n".join(["A heading", TEXT.strip(), TEXT.strip()])
MENU = "<nav><ul><li><a href='/'>Home</a></li><li>News</li></ul></nav>"
FOOT = "<footer><p>Imprint, contact, and so on.</p></footer>"

PAGES = {
    "layout named on the body": f"<body class='has-sidebar header'>{MENU}<div>{BODY}</div>{FOOT}</body>",
    "class that only contains a word": f"{MENU}<div class='content no-sidebar'>{BODY}</div>{FOOT}",
    "class about prices": f"{MENU}<div class='share-price'>{BODY}</div>{FOOT}",
    "wrongly named container": f"{MENU}<div id='widget'>{BODY}</div>{FOOT}",
    "head without an end": f"<html><head><title>T</title><meta charset='utf-8'><body>{MENU}<div>{BODY}</div>{FOOT}</body></html>",
    "head and body without tags of their own": f"<head><title>T</title>{MENU}<div>{BODY}</div>{FOOT}",
    "form around the page": f"<body><form action='/'>{MENU}<div>{BODY}</div>{FOOT}</form></body>",
    "apostrophe in a bare value": f"{MENU}<div><h1 title=don't>A heading</h1><p title=it's>{TEXT}</p><p>{TEXT}</p></div>{FOOT}",
    "heading in the article's header": f"{MENU}<article><header><h1>A heading</h1><p>By somebody</p></header><p>{TEXT}</p><p>{TEXT}</p></article>{FOOT}",
    "comments below": f"{MENU}<article>{BODY}</article><div class='comment-list'><p>{TEXT * 9}</p></div><form><p>Say something.</p></form>{FOOT}",
    "quoted end of a tag": f"{MENU}<div data-x='a > b' class=\"main\">{BODY}</div>{FOOT}",
}


@pytest.mark.parametrize("kind", PAGES)
def test_whole_article_is_kept(kind):
    assert main_text(PAGES[kind]) == WHOLE


@pytest.mark.parametrize("piece", ["<a ", "<a href='", "<a>", "<div>", "<p title=\"", "<!", "<", "</b", "<div><p>x"])
def test_time_grows_with_the_page(piece):
    start = time.perf_counter()
    main_text(piece * 10_000)
    assert time.perf_counter() - start < 20


def test_columns_of_the_same_name_are_replaced(spark):
    frame = spark.createDataFrame([(1, BODY, "other", "n")], "page_id long, html string, text string, n_chars string")
    row = with_main_text(frame).first()
    assert (row.text, row.n_chars, row.html) == (WHOLE, len(WHOLE), BODY)
