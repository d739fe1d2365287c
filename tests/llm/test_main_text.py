"""Page extraction on made-up pages: layouts whose names mislead, broken markup, votes and odd tables."""

from __future__ import annotations

import pytest
from samples import invented_text

from tagstream.llm.main_text import extract_main_text, read_page

BODY = " ".join(invented_text(1, 60).split())
TAIL = " ".join(invented_text(2, 30).split())


def text_of(page):
    read = read_page(page)
    found = read.candidate()
    return read.text_at(found.path) if found else ""


@pytest.mark.parametrize("page", [
    "<body><form id='aspnetForm'><nav><a>Home</a></nav><div class=post><p>{}</p><p>{}</p></div></form>",
    "<body><div class='has-sidebar'><article><p>{}</p><p>{}</p></article><div class='sidebar'>Popular</div></div>",
    "<body><div class='has-sidebar'><div class=post><p>{}</p><p>{}</p></div><div class='sidebar'>Popular</div></div>",
    "<body><div class='search-page'><article><p>{}</p><p>{}</p></article></div>",
    "<body><article><p>{}</p><section id='discussion'><p>{}</p></section></article>",
    "<body><article><p>{}</p><div class='related-work'><p>{}</p></div></article><p>Imprint</p>",
    "<body><article><p class=it's>{}</p><p title='a > b' hidden>{}</article>",
    "<body><article><p>{}<form>Your mail</form><p>{}<div class=related><a href=/x>More of this</a></div><div id=comments-3><p>I disagree</div></article>",
])
def test_an_article_keeps_its_text_whatever_is_around_it(page):
    assert text_of(page.format(BODY, TAIL)) == f"{BODY}\n{TAIL}"


@pytest.mark.parametrize("piece", ["<a b", '<a b="', "<div>x", "<script ", "<!-", "<a b='<a b=\"' c", "<a   ", "</div><li>y"])
def test_broken_markup_is_read_in_one_pass(piece):
    text_of(f"<article><p>{BODY}</p></article>" + piece * (1_000_000 // len(piece)))


def test_votes_that_tie_rows_that_repeat_and_columns_that_clash(spark):
    pages = [("http://a.example/1", f"<div class=x><p>{BODY}</p></div><div class=y><p>Buy</p></div>"), ("http://a.example/2", f"<div class=x><p>Buy</p></div><div class=y><p>{BODY}</p></div>")]
    rows = [(*p, "h", "p", "old") for p in [*pages, *pages, (None, None)]]
    frame = spark.createDataFrame(rows, "url string, html string, host string, path string, text string").repartition(4)
    first, *others = (sorted(map(tuple, extract_main_text(f).collect()), key=str) for f in (frame, frame.coalesce(1), frame.orderBy("url")))
    assert all(found == first for found in others)
    assert {r[2:4] for r in first} == {("h", "p")} and {r[4] for r in first} == {"", BODY, "Buy"}
    assert extract_main_text(frame).columns == frame.columns
    assert extract_main_text(frame.limit(0), output="article").collect() == []
