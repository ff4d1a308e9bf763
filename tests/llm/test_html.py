"""Main text of small pages written for the tests."""

from __future__ import annotations

from leadwright.llm.html import extract_text, main_text

LONG = "The river runs over the stones and under the old bridge, and it is cold in the morning."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>{LONG}";</script><style>p{{}}</style></head><body>
<header><p>{LONG}</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies and {LONG}</p></div><div id='sidebar'><p>{LONG}</p></div>
<article><h1>A &amp; B</h1><p class="lead">{LONG}<br>Short&nbsp;  one &lt;b&gt;</p><p><b>Bold<br><p>Not long.</p>
<form><input name=x><p>{LONG}</p></form><!-- <p>{LONG}</p> --><p>{LONG} <a href="x>y">link</a>.</p><p>The end.</p></article>
<p><a href="/1">One more story that is only a link and is long enough to be judged by itself</a></p>
<section class="comments"><p>{LONG}</p></section><footer>&copy; site</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE).split("\n") == ["A & B", f"{LONG} Short one <b>", "Bold", "Not long.", f"{LONG} link.", "The end."]


def test_odd_pages(spark):
    cut = PAGE[: PAGE.index("Not long") + 5]
    pages = [None, "", "<", "<p", "no markup at all", "<p>" * 5000 + LONG, f"<p>{LONG}<p>x &am", "</p></div><b>", cut, "<script>" + LONG, '<p class="a' + LONG]
    rows = [(i, None, h, 7) for i, h in enumerate(pages)] + [(1, "u", "", 7)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int"))
    texts = {(r.page_id, r.url): r.text for r in got.collect()}
    assert len(texts) == len(rows)
    assert [texts[i, None] for i in range(8)] == ["", "", "<", "", "no markup at all", LONG, f"{LONG}\nx &am", ""]
    assert texts[8, None].split("\n")[-1] == "Not l"
    assert texts[9, None] == texts[10, None] == ""
    assert all(r.n_chars == len(r.text) for r in got.collect())
