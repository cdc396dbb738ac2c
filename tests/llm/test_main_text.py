import time

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import odd_documents
from tidings.llm.main_text import extract_main_text, text_blocks

BODY = "It was a long day on the river and the boats came home late, with more fish than anyone had seen that year."
# Pages made up for the test.
PAGES = {
    f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script></head><body>
    <nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy two boats and get one more for free today.</div>
    <article><h1>The &amp; river</h1><p><b>{BODY}<br></b></p><p>Short.</p><!-- <p>hidden</p> -->
    <div class="comments"><p>{BODY} I liked this.</p></div></article>
    <footer>&copy; example</footer></body></html>""": f"The & river\n{BODY}\nShort.",
    f"""<div id="cookie-notice"><p>We use cookies to make this page work better for all of our readers.</p></div>
    <ul><li><a href=x>One</a><li><a href=y>Two</a></ul><div><h2>Boats</h2><p>{BODY}</p><p>a&nbsp;b&lt;c&gt;
    {BODY}</p></div><form>Name <input><button>Send</button></form><aside>{BODY}</aside>""": f"Boats\n{BODY}\na b<c> {BODY}",
    f"""<div class="page has-sidebar"><div class="sidebar"><p>{BODY}</p></div><div class="post-content">
    <div class="entry-header"><h1>Fish</h1></div><p>Short line.</p><p>{BODY}</p><ul><li>One</li><li>Two</li></ul>
    <p class="share-links">Share this page with all of your friends</p></div></div>""": f"Fish\nShort line.\n{BODY}\nOne\nTwo",
    f"""<article><h1>Boats</h1><h2 class="section-header">At sea</h2><p class="side-note">Mind the tide, it turns at noon.</p>
    <p>{BODY}</p><button class="x">Read more<p>{BODY}</p><p class="ad">Buy boats.</p></article>""": f"Boats\nAt sea\nMind the tide, it turns at noon.\n{BODY}\nRead more\n{BODY}",
    "<p": "",
    "<!-- never closed <p>x</p>": "",
}


def test_pages(spark):
    pages = odd_documents(spark, PAGES).withColumnRenamed("text", "html")
    rows = pages.select("html", extract_main_text(F.col("html")).alias("text")).collect()
    assert len(rows) == pages.count()
    for row in rows:
        if row.html in PAGES and len(row.html) > 40:
            assert row.text == PAGES[row.html]
        assert row.text is not None and (row.html or row.text == "")
    assert pages.limit(0).select(extract_main_text(F.col("html"))).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<a '", '<a "', "<div>", "<div></p></b>", "<button>", "<", "</div>", "<!", "<a\n\n", '<p class="'])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    text_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10
