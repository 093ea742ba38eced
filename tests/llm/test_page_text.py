"""Main text of odd and broken pages; all pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from studyhall.llm.html_text import extract_text, main_text

FIRST = "This is the first paragraph of the article and it is long enough to be decided by the rules of the page."
SECOND = "And that is the second paragraph of it, which has to be in the text as well as the one that was before."
RUSSIAN = "Это длинная статья на русском языке, в которой нет ни одного известного служебного слова из списка программы."


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (f"<p>{FIRST}<span class='ad'>x</span> and more</p><p>{SECOND}</p>", f"{FIRST} and more\n{SECOND}"),
        (f"<p>{FIRST} <span class=ad><span>x</span> y</span>tail</p><p>{SECOND}</p>", f"{FIRST} tail\n{SECOND}"),
        (f"<p>{FIRST} <span class=ad>never closed</p><p>{SECOND}</p>", f"{FIRST}\n{SECOND}"),
        (f"<p>{FIRST} <span class=ad><div>x</div>y</span> end</p>", f"{FIRST} end"),
        (f"<p>{RUSSIAN}</p><p><a href=x>{RUSSIAN}</a></p><p>{RUSSIAN}</p>", f"{RUSSIAN}\n{RUSSIAN}\n{RUSSIAN}"),
        (f"<p>{FIRST}</p><p><a href=x>{SECOND}</a></p>", f"{FIRST}\n{SECOND}"),
        (f"<p>{FIRST} <img class='share-icon'>after</p>", f"{FIRST} after"),
    ],
)
def test_articles_keep_their_text(body, text):
    assert main_text(f"<html><body><nav><a href=x>Home</a></nav><article>{body}</article><footer>Imprint</footer></body></html>") == text


@pytest.mark.parametrize(
    "piece", ["<p", "<p>x", '<a ">" ', '<a "', "<script ", "<!--", "<span class=ad>", "<div class=ad><p>x", "<nav>", "</p", "<b></nav>", "&amp", "<a class=x "]
)
@pytest.mark.parametrize("end", ["", ">"])
def test_long_broken_pages_end_soon(piece, end):
    began = time.process_time()
    main_text(piece * (1_000_000 // len(piece)) + end)
    assert time.process_time() - began < 30


def test_empty_tables_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "old"), (1, "<p>a</p>", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in extract_text(pages).collect()) == [(1, "a"), (1, "a"), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0
