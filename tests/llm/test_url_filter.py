"""Verdicts on page addresses."""

import pytest

from loadlens.llm import url_filter


@pytest.mark.parametrize("url, expected", [
    ("https://shop.Example.COM/a?b#c", ("shop.example.com", "/a", "com/", "allow")),
    ("https://m.example.com/en/1", ("m.example.com", "/en/1", "example.com/en/", "block")),
    ("https://a.www.example.com/en/1", ("a.www.example.com", "/en/1", "www.example.com/en/", "allow")),
    ("https://notexample.com/en/1", ("notexample.com", "/en/1", "com/", "allow")),
    ("https://a.net/es/?x=/fr/", ("a.net", "/es/", "net/es/", "block")),
    ("https://a.net/es", ("a.net", "/es", None, "allow")),
    # No rule fits without a path.
    ("https://example.com", ("example.com", "", None, "allow")),
    ("https://example.com?casino", ("example.com", "", None, "block")),
    ("http://free-bets.org/", ("free-bets.org", "/", None, "block")),
    ("http://free-free.org/FREE", ("free-free.org", "/FREE", None, "allow")),
    ("http://essex.org/freedom/bets", ("essex.org", "/freedom/bets", None, "allow")),
    ("http://a.org/p%6Frn", ("a.org", "/p%6Frn", None, "block")),
    ("http://a.org/?u=http://b.com/", ("a.org", "/", None, "allow")),
    ("mailto:someone", ("", "", None, "allow")),
    ("", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
])
def test_verdicts(spark, url, expected):
    # Repeated rows, and columns named like the results.
    table = spark.createDataFrame([(1, url, "x", "y"), (1, url, "x", "y")], "page_id long, url string, host string, verdict string")
    assert [tuple(r) for r in url_filter.judge_urls(table).collect()] == [(1, *expected)] * 2


def test_own_rules_and_long_addresses(spark):
    judge = url_filter.url_verdict({"b.co/": "block", "co/ab/": "allow"}, strict=(), soft=("one", "two", "three"), soft_hits=3)
    urls = ["http://b.co/ab/", "http://x.org/" + "one-two " * 50_000, "http://x.org/" + "one-two " * 50_000 + "three"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0]["verdict"] for r in table.select(judge(table.url)).collect()] == ["allow", "allow", "block"]
    assert url_filter.judge_urls(table.limit(0), "url").count() == 0
