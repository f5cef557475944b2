"""Article extraction on made-up pages of several templates."""

from __future__ import annotations

from civicworks.llm import wrappers
from civicworks.llm.wrappers import align, article, article_slots, extract_articles, fold, merged, page_tokens, stream


def test_patterns():
    assert fold(list("abcbcbcd")) == ["a", "b+", "c+", "d"]
    assert align(["a", "b+", "c"], ["a", "c", "d"]) == ["a", "b+?", "c", "d?"]
    assert align(["a", "b?"], ["a", "b+"]) == ["a", "b+?"]


def text_of(html):
    return article(html, article_slots(stream(html)))


def test_templates():
    page = "<nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>One\n two<br><p>Three<i>four</i> </p></article><footer>&copy;</footer>"
    assert text_of(page) == "A & B\nOne two\nThreefour"
    plain = "<html><head><title>T</title><script>var t='</p>';</script></head><body><header>Top</header><div id=content><h2>Head</h2>Text<ul><li>x<li>y</ul></div><div class='comments'><p>Nice</div><form>Name</form>"
    assert text_of(plain) == "Head\nText\nx\ny"
    assert text_of("<main><header><h1>Title</h1></header><p>a < b &am</p><aside>More</aside><!-- no --><p>end") == "Title\na < b &am\nend"
    assert [text_of(x) for x in (None, "", "<", "just text", "<p></p>")] == ["", "", "<", "just text", ""]


def test_names_of_parts():
    for page in (
        "<body class='single has-sidebar'><p>Text</p>", "<article class='post comments-open'><p>Text</p></article>", "<article class='comments'>Text</article>",
        "<div class='elementor-widget'>Text</div>", "<div class='widget'><article>Text</article></div>", "<div class='widget'><main>Text</main><p>More</p></div>",
    ):
        assert text_of(page + "<div class='post-1 comment-list'>Nice</div><div id=sidebar>Side</div>") == "Text"
    comments = "<ol class='comments'><li><article>Nice</article></ol>"
    assert text_of(f"<article>Text</article>{comments}") == "Text"
    assert text_of(f"<div>Text</div>{comments}") == "Text"
    assert text_of("<div id=main><div class='widget'><article>Text</article></div></div>") == "Text"


def test_very_deep_page():
    """Elements that are never closed, and as many end tags; tokens stay short however deep they lie."""
    deep = "<div>" * 50_000
    tokens = page_tokens(f"{deep}Text{'</div>' * 50_000}<p>End{'</b></ul>' * 50_000}")
    assert len(tokens) < 50 * 100_000
    assert text_of(f"{'<div>' * 3_000}Text") == "Text"


def test_frame(spark):
    page = "<nav>Menu</nav><article><p>Text %d</p></article>"
    rows = [(i, "http://A.example/x", page % i, "clash") for i in range(40)]
    rows += [(50, None, "<p>x</p>", ""), (51, "http://a.example:80/", None, ""), (52, "", "", ""), (53, "http://a.example/", "<div>odd</div>", ""), rows[0]]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_articles(df).collect()}
    assert all(got[i] == f"Text {i}" for i in range(40))
    assert (got[50], got[51], got[52], got[53]) == ("x", "", "", "odd")
    assert extract_articles(df).count() == len(rows)
    assert extract_articles(df.limit(0)).count() == 0


def test_constant_texts_are_no_article(spark):
    """Made-up pages with a notice and a menu in elements of neutral names."""
    same = "<div>We moved to a new address.</div><div><ul><li>Home<li>News</ul></div>"
    rows = [(i, "http://a.example/", f"{same}<div><p>Text {i}<p>{'Again' if i < 3 else i}</div>") for i in range(9)]
    rows += [(i, "http://a.example/", "<div>odd</div>") for i in (10, 11)] + [(12, "http://a.example/", same)]
    rows += [(i, "http://copies.example/", f"<script>{i}</script><p>Copy") for i in range(20, 26)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(9)] == [f"Text {i}\n{'Again' if i < 3 else i}" for i in range(9)]
    assert (got[10], got[11], got[12]) == ("odd", "odd", "We moved to a new address.\nHome\nNews")
    assert all(got[i] == "Copy" for i in range(20, 26))


def test_shared_subheadings_stay(spark):
    """Made-up articles that all have the same subheadings, next to a notice that is no part of them."""
    page = "<div>We moved.</div><article><h2>Summary</h2><p>Text %d</p><h2>Background</h2><p>More %d</p></article>"
    rows = [(i, "http://a.example/", page % (i, i)) for i in range(8)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Summary\nText {i}\nBackground\nMore {i}" for i in range(8)}


def test_streams_merge_in_bounded_groups(spark, monkeypatch):
    """One host has most streams; no task may align more than a few of them."""
    align_group = wrappers._merge

    def bounded(pages):
        assert len(pages) <= 30
        return align_group(pages)

    monkeypatch.setattr(wrappers, "_merge", bounded)
    rows = [("big", f"a\n{i}#\nb", 1) for i in range(600)] + [("small", "a", 2), ("small", "b", 3)]
    got = {r.host: r for r in merged(spark.createDataFrame(rows, "host string, wrapper string, n long"), size=8).collect()}
    assert (got["big"].n, got["small"].n) == (600, 5)
    assert {t.rstrip("?+") for t in got["big"].wrapper.split("\n")} == {"a", "b"} | {f"{i}#" for i in range(600)}
