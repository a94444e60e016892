"""Main text of pages.  All pages are made up for the tests."""

from __future__ import annotations

from eventflow.llm import main_text

PAGES = "page_id long, url string, html string, site string, text string"


def extract(spark, pages):
    """``{page_id: text}`` of (url, html) rows, which also hold columns with clashing names."""
    rows = [(i, url, html, "taken", "taken") for i, (url, html) in enumerate(pages)]
    got = main_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert all(r.n_chars == len(r.text) and r.url == pages[r.page_id][0] for r in got)
    assert len(got) == len(pages)
    return [text for _, text in sorted((r.page_id, r.text) for r in got)]


def test_articles_without_what_surrounds_them(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><!-- <p>no</p> -->
    <div class="ad">Buy</div><main><article class="post"><header><h1>A &amp; B&copy</h1></header><p><b>One
      two<br>three<p>F&uuml;nf &lt;p&gt; <span class="share-buttons">Share</span>sechs</p>
    <aside>More</aside><form><label>Mail</label></form><blockquote>Quote</blockquote>
    <div class="cookieNotice">Cookies</div><table><tr><td>1<td>2</table><section id="comments"><article><p>First!</p></article>
    </section><footer>Tags</footer></article></main><div id="footer-2">(c)</div></body></html>"""
    assert extract(spark, [("http://a.org/1", page)]) == [
        "A & B©\nOne two three\nFünf <p> sechs\nQuote\n1\n2"]


def test_template_of_a_site_without_telling_names(spark):
    def page(n):
        return (f"<body><div class=x{n}><ul><li><a href=/{n}>Topic {n}</a><li><a href=/>Start</a></ul></div><div>All news, every day"
                f"</div><div id=text><h2>Title {n}</h2><p>Words of page {n}, <a href=/>see</a>.</p><p>Often said.</p></div>"
                f"<div>Made by us</div></body>")

    pages = [("http://a.org/", page(n)) for n in range(5)] + [("http://b.org/", page(5))]
    pages[0] = (pages[0][0], pages[0][1].replace("<p>Often said.</p>", ""))
    got = extract(spark, pages)
    assert got[0] == "Title 0\nWords of page 0, see."
    assert got[1:5] == [f"Title {n}\nWords of page {n}, see.\nOften said." for n in range(1, 5)]
    # A single page shows no template, so only names could tell what surrounds its text.
    assert got[5] == "Topic 5\nStart\nAll news, every day\nTitle 5\nWords of page 5, see.\nOften said.\nMade by us"


def test_copies_keep_their_text(spark):
    copy = ("http://a.org/", "<p>The same text</p><p>on all pages</p>")
    assert extract(spark, [copy] * 5) == ["The same text\non all pages"] * 5


def test_odd_pages(spark):
    long = "word " * 200_000
    pages = [(None, None), ("", ""), ("no host", " \n "), ("http://a.org", "just text &lt;"), ("http://a.org", "<p>open <b"),
             ("http://a.org", "<script>never closed <p>x"), ("http://a.org", "<div>" * 3000 + "deep" + "</div>" * 3000),
             ("http://a.org", f"<article><p>{long}</p></article></div></p>")]
    assert extract(spark, pages)[:3] == ["", "", ""]
    assert extract(spark, pages)[3:] == ["just text <", "open", "", "deep", long.strip()]
    assert main_text.extract_text(spark.createDataFrame([], PAGES)).collect() == []


def test_large_sites_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(main_text, "HOT_SHARE", 0.1)
    pages = [("http://a.org/", f"<div>Menu</div><p>Text {n}</p>") for n in range(40)]
    assert extract(spark, pages) == [f"Text {n}" for n in range(40)]
