"""Pages lose what their site repeats and what their markup sets beside the article, and nothing else."""

from __future__ import annotations

import html
import re

import pytest

from viewsync.llm.page_text import extract_text, read_page, without

SCHEMA = "page_id long, url string, html string, text string, host int"


def texts(spark, rows, **options):
    docs = spark.createDataFrame([(k, url, page, "clash", 1) for k, (url, page) in enumerate(rows)], SCHEMA)
    found = sorted(extract_text(docs, **options).collect())
    assert [r.url for r in found] == [url for url, _ in rows] and all(r.n_chars == len(r.text) for r in found)
    return [r.text for r in found]


def test_template_of_a_site_goes(spark):
    # Made-up pages without any telling tag or class: only repetition tells the template from the text.
    top, end = "<div><a href=/>Home</a><a href=/shop>Shop</a></div>", "<div>All rights <i>reserved</i></div>"
    pages = [(f"http://one.example/{k}?x", f"{top}<div><p>Story {k}</p><p>Shared by two</p></div>{end}" if k < 2 else
              f"{top}<div><p>Story {k}</p></div>{end}") for k in range(6)]
    pages += [("HTTP://ONE.example:80/again", pages[0][1])] * 9  # copies of a page don't make its text a template
    pages += [(f"http://two.example/{k}", f"{top}<p>Only {k}</p>") for k in range(3)] + [(None, top), ("no url", top)]
    got = texts(spark, pages, min_pages=5)
    assert got[:6] == ["Story 0\n\nShared by two", "Story 1\n\nShared by two", "Story 2", "Story 3", "Story 4", "Story 5"]
    assert got[6:15] == [got[0]] * 9
    assert got[15:] == ["HomeShop\n\nOnly 0", "HomeShop\n\nOnly 1", "HomeShop\n\nOnly 2", "HomeShop", "HomeShop"]


def test_repeated_article_stays(spark):
    pages = [(f"http://one.example/{k}", f"<nav>Menu</nav><article><p>Same</p><p>{k}</p></article>") for k in range(8)]
    assert texts(spark, pages) == [f"Same\n\n{k}" for k in range(8)]


def test_odd_pages(spark):
    long = "<p>" + "w &amp; " * 200_000
    got = texts(spark, [("http://a.example", p) for p in (None, "", "plain  text", "<p>", long, "<nav>x</nav>")])
    assert got == ["", "", "plain text", "", ("w & " * 200_000).strip(), ""]
    assert texts(spark, []) == []


@pytest.mark.parametrize("page, want", [
    ("<p>a<b>b<p>c<br>d</b> e", ["ab", "c d e"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
    ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["a", "b", "c", "d"]),
    ("x<div class='cookie-bar'>no</div>y<script>var a='</p>'</script>z", ["x", "yz"]),
    ("<form><h1>T</h1>x<textarea>no</textarea></form>", ["T", "x"]),
    ("<header><h1>Site</h1></header><main><header><h1>T</h1></header>b<div id=comments>c</div></main>", ["T", "b"]),
    ("<p>a <span class=ad>no</span> b</p><aside>no</aside>", ["a b"]),
    ("&lt;p&gt; 5 &amp 6 &eacute;&#8364;&nbsp;&am</p>b <i", ["<p> 5 & 6 é€ &am", "b"]),
    ("a<!-- <p>no</p> -->b<!-- no", ["ab"]),
])
def test_markup(page, want):
    found, subtrees = read_page(page)
    assert without(found, [(first, end) for _, first, end, beside in subtrees if beside]) == want


def test_sample_pages(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/pages.parquet")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    for row in pages.collect():
        article = re.search("<article>(.*?)</article>", row.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br>" in b else "", b)).split())
                  for b in re.split("</?(?:p|h1)>", article)]
        assert got.pop(row.page_id) == "\n\n".join(b for b in blocks if b)
    assert got == {}
