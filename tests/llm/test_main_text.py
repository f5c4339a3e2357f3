"""Main text of pages, on markup made up for the test."""

from starmart.llm.main_text import extract, fit, main_text, tokens

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy this now</div>
<article><header><h1>Big  title</h1></header><p><b>One</b>two &amp; three&nbsp;four.<br>Next<p>Five &lt; six
<div class="notice box"><div>Cookies!</div> ok</div><aside>Side</aside><form><p>Your name</p></form>
<p>Last.</p><section id="comments"><p>Great article, I liked it very much</p></section></article>
<footer>&copy; me</footer></body></html>"""
EXPECTED = "Big title Onetwo & three four. Next Five < six Last."


def test_content_only(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", PAGE.split("Last")[0]), (4, "w", "<p>plain words")],
                                  "page_id long, url string, html string").selectExpr("*", "'x' as text", "1 as key")
    weights = fit(pages)
    assert weights["word"] > 0 and all(w < 0 for k, w in weights.items() if k != "word")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract(pages, weights).collect())
    cut = EXPECTED.removesuffix(" Last.")
    assert got == [(1, EXPECTED, len(EXPECTED)), (2, "", 0), (3, "", 0), (4, cut, len(cut)), (4, "plain words", 11)]
    assert fit(pages.limit(0)) == {"word": 1.0}


def test_best_stretch_without_marked_content():
    weights = {"word": 1.0, "p": -0.1, "div": -4.0, "li": -2.0, "a": -2.0}
    links = "<div>" + "<li><a>link</a></li>" * 8 + "</div>"
    assert main_text(links + "<div><p>" + "word " * 30 + "</p><p>end</p></div>" + links, weights) == "word " * 30 + "end"


def test_unclosed_and_odd_markup():
    kept = "".join(t for t, _, _ in tokens("<div class=ad>never closed<article>a < b <p title=\"x>y\">c</p><p title='>d</article>e"))
    assert kept == "a < b cde"
    assert main_text("<p>" * 50_000 + "word " * 100_000, {"word": 1.0, "p": -0.01}).count("word") == 100_000


def test_hints_do_not_delete_the_content():
    weights = {"word": 1.0, "p": -0.1, "div": -1.0}
    text = " ".join(f"word{k}" for k in range(200))
    for names in ("page has-sidebar", "post comments-open", "entry share-enabled", "sidebar-right", "post comments"):
        assert main_text(f"<body><div class='{names}'><div><p>{text}</p></div><div class=ad>Buy</div></div><p>About us</p>", weights) == text
        assert text in main_text(f"<article><h1>Title</h1><div class='{names}'><p>{text}</p></div></article>", weights)
    for names in ("comments", "site-footer", "x related-posts"):
        assert main_text(f"<div><p>{text}</p></div><div class='{names}'><div>a</div>{'other ' * 300}</div>", weights) == text


def test_a_closed_drawing_hides_nothing_after_it():
    page = '<article><p>before<svg width="9"/> between <svg class=x><path d="M0"/>hidden</svg>after</p></article>'
    assert main_text(page, {"word": 1.0}) == "before between after"


def test_adverts_and_comments_within_an_article():
    names = ("ad-slot", "ad-unit", "google-ads", "adsbygoogle", "promo-card", "newsletter-signup", "user-comments",
             "reader-comments", "article-comments", "comment-thread", "adSlot", "x userComments")
    for name in names:
        page = f"<article><p>{'word ' * 50}</p><div class='{name}'><div>Buy</div><p>this {'now ' * 60}</p></div><p>end</p></article>"
        assert main_text(page, {"word": 1.0, "p": -0.1, "div": -1.0}) == "word " * 50 + "end", name
