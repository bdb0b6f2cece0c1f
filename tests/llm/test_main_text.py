"""The main text of pages: made-up pages whose text is known, odd markup, and a plain reading of simple pages."""

from __future__ import annotations

import re
import time
from html import unescape

from crashcube.llm import main_text as M

PARAGRAPHS = ["A heading", "The first paragraph is long enough to stand out among short lines of a page.",
              "Short.", "Another one holds an & sign, a link and\n  some   white space, 1 < 2.", "The end."]
# A made-up page with everything around the article that a reader would not call part of it.
AROUND = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style></head><body class="has-sidebar comments-open">
<header><a href="/">Site name, with a long slogan that nobody reads twice</a></header><nav><ul><li><a href="/a">Home</a><li>News</ul></nav>
<div class="cookie-notice">We use cookies to make this page slower, and need your consent to that.</div><!-- <p>hidden</p> -->
%s<aside>Also read this long text on something else altogether, it is quite good.</aside>
<section id="comments"><article class="comment"><p>A reader's long comment on the article, which is not a part of it.</p></article></section>
<form><label>Mail</label><input name=m><button>Subscribe to our newsletter now, it is free</button></form>
<footer>&copy; Somebody, all rights reserved, in all countries of this world</footer><script>var t = "</p><p>no text</p>";</script></body></html>"""
BLOCKS = [f"<h1 class='header'>{PARAGRAPHS[0]}</h1>", f"<p>{PARAGRAPHS[1]}", "<p><b>Short.<br></p>", "<div class=ad>Buy this now, it is cheaper than ever before.</div>",
          "<p>Another one holds an &amp; sign, <a href='?a>b'>a link</a> and\n  some &nbsp; white space, 1 < 2.</p><script>if (a<b) {}</script>", "<p>The end.</p>"]
EXPECTED = "\n\n".join(" ".join(p.split()) for p in PARAGRAPHS)


def test_an_article_without_what_stands_around_it():
    assert M.main_text(AROUND % f"<article><header>{BLOCKS[0]}</header>{''.join(BLOCKS[1:])}</article>") == EXPECTED
    assert M.main_text(AROUND % f"<div class='page no-sidebar'><main>{''.join(BLOCKS)}</main></div>") == EXPECTED


def test_an_article_that_is_not_marked_is_found_by_its_text():
    menu = "<div><a href='/x'>Menu entry</a></div>" * 9
    text = "".join(f"<p>Paragraph {k} of a text that is long enough to be told from a menu of links.</p>" for k in range(5))
    found = M.main_text(f"<body>{menu}<h1>Heading</h1>{text}<p>End.</p>{menu}<div>Tiny print</div></body>")
    assert found.startswith("Heading\n\nParagraph 0") and found.endswith("links.\n\nEnd.") and found.count("Paragraph") == 5


def test_broken_markup():
    assert M.main_text(None) == M.main_text("") == M.main_text("<p> </p>") == M.main_text("<!-- never closed <p>text</p>") == ""
    assert M.main_text("plain text") == "plain text"
    assert M.main_text("<article><p>Cut off in a ta<a hre") == "Cut off in a ta"
    assert M.main_text("<nav>never closed<article><p>Text &am</p>") == "Text &am"
    assert M.main_text("<article><p>One</p></article> between <article><p>Two</p></article>") == "One\n\nTwo"
    assert M.main_text("<p>&lt;b&gt; &#8364; &eacute;</p>") == "<b> € é"


def test_long_pages_take_time_in_proportion():
    begin = time.process_time()
    for part in ("<a ", "<", "<!--", "<script>", "<p class='", "<article>", "<header>", "<div class=ad>", "a ", "<div></p>", "<article><header></header></article>"):
        M.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - begin < 60


def test_pages_equal_a_plain_reading(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    found = M.extracted(pages.selectExpr("*", "html AS text", "1 AS n_chars"))
    assert found.columns == ["page_id", "url", "text", "n_chars"] and M.extracted(pages.limit(0)).count() == 0
    rows = found.collect()
    expected = []
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        text = "\n\n".join(t for b in blocks if (t := " ".join(unescape(re.sub("<[^>]+>", "", b)).split())))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
