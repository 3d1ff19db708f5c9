"""Article extraction on pages of different build, all made up for the test."""

import html
import os
import re

import pytest

from tirage.llm.articles import extract_articles, main_text, run_article_extraction

LONG = "The lighthouse keeper, who had lived there for years, wrote down every ship that passed, day by day"
PARTS = ["The keeper", LONG + ".", f"It rained, and {LONG}.", "Short end."]

PLAIN = """<body class="has-sidebar"><div id="cookieNotice"><p>We use cookies, many of them, for everything, always.</p></div>
<div class="top-menu"><a href=/>Home</a> <a href=/a>About</a></div>
<div class="wrap"><div class="post-content"><h1>The keeper</h1><p>{1}<p>{2}<script>if (a < b) "</p>";</script>
<div class="share-box">Share this, now</div><p>Short <i>end</i>.</div>
<div class="sidebar-left"><p>Popular, new, old, and other things that nobody reads, ever</p></div>
<div id="comments"><p>First! I think, as a reader, that this is good, but long, really long.</p></div></div>
<form><p>Name, mail, and message</p><input name=x></form><div class="site-footer">&copy; 2024, all rights</div>"""
SECTIONS = """<main><header><nav>Home</nav></header><article class="story"><header><h1>The keeper</h1></header>
<section><p>{1}</p></section><section><p>{2}</p></section><section>Short&nbsp;end.</section>
<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><aside>Buy, buy, buy</aside></article>
<article class="comment"><p>A reader, again, with commas, many, many, many, many, many, many, many commas.</p></article></main>"""
BARE = """<table><tr><td><a href=1>News</a> <a href=2>Sport</a><td><h1>The keeper</h1><p>{1}<p>{2}<br><p>Short
end.</table>"""


@pytest.mark.parametrize("page", [PLAIN, SECTIONS, BARE])
def test_articles_without_what_surrounds_them(page):
    assert main_text(page.format(*PARTS)).split("\n\n") == PARTS


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav><a>x</a></nav><!-- open <p>y") == ""
    assert main_text("no markup &amp; more") == "no markup & more"
    assert main_text("<article><p>One.</article><div class='ad'>Buy this, and that, and more of it, now.") == "One."
    assert main_text("<p>a < b, c > d &lt;p&gt;") == "a < b, c > d <p>"
    assert main_text("<p title='a>b'>x</p><p title=\"y") == "x"
    assert main_text("<div>" * 50000 + "deep" + "<b>" * 50000) == "deep"
    assert len(main_text(f"<p>{LONG}</p>" * 20000).split("\n\n")) == 20000


def test_every_page_of_a_table(spark, data_dir):
    """The article of these pages is one element, so its text can be cut out plainly."""
    folder = os.path.join(data_dir, "odd")
    found = {r.page_id: r for r in run_article_extraction(spark, folder).collect()}
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        inside = re.search(r"(?s)<article>(.*?)(?:</article>|$)", page.html or "")
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split())
                  for x in re.split("<br>|</?(?:h1|p)>", inside[1])] if inside else []
        assert found[page.page_id].text == "\n\n".join(filter(None, blocks))
        assert found[page.page_id].n_chars == len(found[page.page_id].text) and found[page.page_id].url == page.url


def test_repeated_rows_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old")] * 2 + [(None, None, None)], "page_id long, html string, text string")
    assert sorted(tuple(r) for r in extract_articles(pages).select("html", "text").fillna("").collect()) == [
        ("", ""), ("<p>a", "a"), ("<p>a", "a")]
    assert extract_articles(pages.limit(0)).count() == 0
