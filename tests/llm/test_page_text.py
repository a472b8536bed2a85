"""Main text of small pages written for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crossgrowth.llm import page_text as PT

LONG = "A first sentence, long enough to be one. And a second sentence follows it here."


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("just text", "just text"),
    (f"<body><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>Title</h1><p><b>Bold.<br><p>{LONG}</p>"
     "<p>Short &amp; &eacute;&#233;\n\t x</p></article><footer>&copy; us</footer>",
     f"Title\nBold.\n{LONG}\nShort & éé x"),
    (f"<div class='menu-top'>Menu</div><div id=content><h2>T</h2><p>{LONG}<p>{LONG}<ul><li>one<li>two</ul></div>"
     f"<div class='reader comments'><p>{LONG}</p></div><aside>{LONG}</aside><div class=\"cookieNotice\">{LONG}</div>",
     f"T\n{LONG}\n{LONG}\none\ntwo"),
    (f"<main><p>un<i>brok</i>en <span class='ad'>buy <span>now</span></span>word</p><form><p>{LONG}</p></form>"
     f"<script>if (a < b) document.write('<p>x</p>')</script><!-- <p>no</p> --><p hidden>{LONG}</p><p>{LONG}</p></main>",
     f"unbroken word\n{LONG}"),
    (f"<body><div><a href=/a>Link one</a> <a href=/b>Link two</a></div><div><p>{LONG}</p></div></body>", LONG),
    ("<p>5 < 6 and a<b</p>", "5 < 6 and a"),
    ("<nav>only a menu</nav>", ""),
    (f"<div class='content has-sidebar'><article><p>{LONG}</p><p>{LONG}</p></article>"
     f"<div class='sidebar'><p>{LONG}</p></div></div>", f"{LONG}\n{LONG}"),
    (f"<div class='elementor-widget-theme-post-content'><p>{LONG}</p><p>{LONG}</p></div><div>Imprint</div>",
     f"{LONG}\n{LONG}"),
    (f"<div><span class='widget'>{LONG}</span></div>", LONG),
    (f"<article><p>{LONG}</p><p>{LONG}</p></article><div class='related'><article><p>{LONG}</p></article></div>",
     f"{LONG}\n{LONG}"),
    (f"<form id='aspnetForm'><div class='menu'>Menu</div><div><p>{LONG}</p><p>{LONG}</p></div></form>", f"{LONG}\n{LONG}"),
    (f"<header><p>Our site</p></header><article><header><h1>Title</h1></header><p>{LONG}</p></article>", f"Title\n{LONG}"),
    (f"<main><article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p><ul><li><a href=/>Tag</a><li><a href=/>More</a></ul>"
     f"</article><article><h2>Other story</h2><p>A short teaser.</p></article><article><p>And one more.</p></article></main>",
     f"Title\n{LONG}\n{LONG}\n{LONG}"),
])
def test_pages(page, text):
    assert PT.main_text(page) == text


def test_long_and_broken_pages_take_linear_time():
    for page in ("<" * 300_000, "<p " * 100_000, "<!--" * 100_000, "<a '" * 100_000, "<div>" * 50_000,
                 "<script>" * 50_000, "x" * 5_000_000, "<p>a</p>" * 50_000):
        PT.main_text(page)


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, f"<p>{LONG}</p>"), (2, None, f"<p>{LONG}</p>")],
                                  "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    rows = PT.extract_main_text(pages).orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in rows] == [(1, "u", "", 0)] + [(2, None, LONG, len(LONG))] * 2
    assert PT.extract_main_text(pages.limit(0)).count() == 0
