"""Indexed URL rules against running every rule on every URL."""

import re

from quarry.llm.url_rules import PATTERNS, SITES, Rule, _expression, judged_pages, judged_urls


def brute_force(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = []
    for r in rules:
        if r.site:
            h, p = r.text.split("/", 1)
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
                fits.append(r)
    rule = max(fits, key=lambda r: len(r.text), default=None)
    found = [r for r in rules if not r.site and re.search(_expression(r), host + path)]
    pattern = max(found, key=lambda r: (len(r.text), r.text), default=None)
    verdict = (rule or pattern or Rule("", "allow")).verdict
    return host, path, rule and rule.text, verdict, pattern and pattern.text


def test_pages(spark, sf001, odd):
    for folder in (sf001, odd):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        rows = judged_pages(spark, folder).collect()
        assert len(rows) == len(urls)
        assert all(tuple(r[1:]) == brute_force(urls[r.page_id], SITES + PATTERNS) for r in rows)


def test_odd_urls(spark):
    """Made-up addresses at the edges of the rules."""
    urls = [None, "", "no scheme", "http://", "http://NET/", "http://a.net", "http://a.net/?q=://b.com/", "ftp://xnet/",
            "http://example.net/en/a", "http://example.net/en", "HTTP://www.Example.COM/de/x#y", "http://notexample.com/de/",
            "http://x.org/fr/ads-1.", "http://ads-b.com/", "http://loads-b.com/", "http://x.com/Xads-1.html", "http://x.com/X/ads-1.html", "x://a.b/c?http://d.net/", "http://é.net/é",
            "http://a.com/one-two", "http://a\n.net/\nb"] * 2
    rules = SITES + PATTERNS + [Rule("*-t", "block"), Rule("example.net/en/a", "block", True)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r in judged_urls(pages, rules).collect():
        assert tuple(r[1:]) == brute_force(urls[r.page_id], rules), urls[r.page_id]
    assert judged_urls(pages.limit(0), rules).count() == 0
