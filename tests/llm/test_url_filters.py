"""Verdicts on urls; all addresses and pages are made up."""

from marquee.llm.url_filters import judge_urls

RULES = [("allow", "COM", "/"), ("block", "bad.com", "/x/"), ("allow", "ok.bad.com", "/x/"), ("block", "net", "/"), ("block", "twin.org", "/"), ("allow", "twin.org", "/"), ("block", None, "/")]
PAGES = [
    (1, "http://a.com/1", None, "allow", "com/"),
    (2, "https://www.bad.com/x/1?q=1", "", "block", "bad.com/x/"),
    (3, "http://OK.bad.com/x/1", None, "allow", "ok.bad.com/x/"),
    (4, "http://notbad.com/x/", None, "allow", "com/"),
    (5, "http://b.net", None, "block", None),  # no path, so no rule fits, but it is another spelling of page 6
    (6, "http://b.net/", None, "block", "net/"),
    (7, "http://twin.org/", None, "allow", "twin.org/"),
    (8, None, None, "allow", None),
    (9, "no address", None, "allow", None),
    (10, "http://moved.org/a", '<META content="0; URL=http://c.net/z" http-equiv=refresh>', "block", None),
    (11, "http://copy.org/b", "<link href='/canon' rel='canonical'>", "block", None),
    (12, "https://copy.org/canon/#top", None, "block", None),
    (13, "http://copy.org/canon?utm_source=x", "<p>", "block", None),
    (14, "http://copy.org/canon?page=2", None, "allow", None),
    (15, "http://a.com/2", '<link rel="canonical" href="http://c.net/z">', "allow", "com/"),
    (16, "http://b.net/", None, "block", "net/"),
    (17, "http://\nodd.org/\n?", None, "allow", None),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(*p[:3], "x") for p in PAGES], "page_id long, url string, html string, verdict string")
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    seen = spark.createDataFrame([("http://copy.org/canon", "http://hop.org/"), ("http://hop.org/", "http://d.net/"), (None, "http://d.net/")], "url string, target string")
    found = {r.page_id: r for r in judge_urls(pages, rules, seen).collect()}
    assert {i: (r.verdict, r.rule) for i, r in found.items()} == {p[0]: (p[3], p[4]) for p in PAGES}
    assert {i for i, r in found.items() if r.inherited} == {5, 10, 11, 12, 13}
    assert (found[3].host, found[3].path) == ("ok.bad.com", "/x/1") and (found[8].host, found[9].path) == ("", "")
    assert (found[17].host, found[17].path) == ("\nodd.org", "/\n")


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", None)], "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    assert judge_urls(pages, rules.limit(0)).first().verdict == "allow"
    assert judge_urls(pages.limit(0), rules).count() == 0
