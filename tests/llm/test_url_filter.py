"""Address verdicts: rules, word cuts and odd addresses."""

from starmart.llm.url_filter import ALLOWED_NAMES, BLOCKED_NAMES, UrlRule, best_cut, judge, word_weights

RULES = (UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"))


def test_cuts_are_likeliest():
    counts = {"cheap": 10, "pills": 10, "free": 5, "bets": 5, "be": 50, "ts": 1}
    assert best_cut("cheappills", counts, 100) == ["cheap", "pills"]
    assert best_cut("freebets", counts, 100) == ["free", "bets"]
    assert best_cut("qqq", counts, 100) == ["qqq"]


def test_verdicts(spark):
    rows = [(1, "http://A.Example.NET/en/1?x=/de/", "allow", "example.net/en/"), (2, "https://example.net/de/", "block", "net/"),
            (3, "https://notnet/en/", "allow", None), (4, "https://www.cheappills.com/en/1", "block", None),
            (5, "https://my-free-bets.org#top", "block", None), (6, None, "allow", None), (7, "no address", "allow", None),
            (8, "https://citylibrary.org/news", "allow", None), (8, "https://" + "q" * 3000, "allow", None), (None, "ftp://q.net/a://b.c/", "block", "net/")]
    pages = spark.createDataFrame([(i, u, "<title>Cheap pills, free bets</title>") for i, u, _, _ in rows],
                                  "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as word")
    got = judge(pages, RULES).collect()
    assert sorted(map(str, ((r.page_id, r.verdict, r.rule) for r in got))) == sorted(map(str, ((i, v, r) for i, _, v, r in rows)))
    assert {(r.host, r.path) for r in got if r.page_id in (1, 6, 7)} == {("a.example.net", "/en/1"), ("", "")}
    assert judge(pages.limit(0), RULES).count() == 0


def test_names_that_were_not_learned():
    labelled = [(name, True) for name in BLOCKED_NAMES] + [(name, False) for name in ALLOWED_NAMES]
    assert len({name for name, _ in labelled}) == len(labelled) > 250
    right = {True: 0, False: 0}
    for fold in range(5):
        learned = [row for k, row in enumerate(labelled) if k % 5 != fold]
        weights = word_weights(*(tuple(n for n, b in learned if b is blocked) for blocked in (True, False)))
        for name, blocked in labelled[fold::5]:
            words = best_cut(name.replace(" ", ""), dict.fromkeys(weights, 1), len(weights))
            right[blocked] += (sum(weights.get(w, 0.0) for w in words) > 0) == blocked
    assert right[True] >= 0.75 * len(BLOCKED_NAMES) and right[False] >= 0.9 * len(ALLOWED_NAMES), right
