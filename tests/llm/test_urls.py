"""URL rules and host reputation on small pages made for the test."""

import pytest

from wellspring.llm import urls


def judged(spark, addresses, outcomes=()):
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    known = spark.createDataFrame(list(outcomes), "host string, bad boolean")
    return {r.url: r for r in urls.judge_urls(pages, known, urls.PAGE_RULES).collect()}


def test_parts_and_rules(spark):
    expected = {
        "http://WWW.Example.NET/en/1?q=/fr/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net#x://org/fr/": ("example.net", "", None, "allow"),
        "x://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", "block"),
        "x://example.com/dex": ("example.com", "/dex", None, "allow"),
        "http://ÄB.org/fr/\n2": ("Äb.org", "/fr/\n2", "org/fr/", "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    found = judged(spark, expected)
    assert {u: (r.host, r.path, r.rule, r.verdict) for u, r in found.items()} == expected


def test_reputation_shrinks_to_the_domain_and_blocks_by_its_bound(spark):
    outcomes = ([("spam.bad.com", True)] * 60 + [("more.bad.com", True)] * 40 + [("new.bad.com", None)]
                + [("a.good.com", False)] * 80 + [("b.good.com", False)] * 40 + [("b.good.com", True)] * 2
                + [("once.good.com", True)] + [("x.fine.org", False)] * 50 + [("", None)])
    rate = {r.host: r for r in urls.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert rate["new.bad.com"].labelled == 0 and rate["new.bad.com"].bad_rate > 0.8
    assert rate["once.good.com"].bad_rate < 0.6 and rate["a.good.com"].bad_rate < 0.05
    found = judged(spark, ["x://spam.bad.com/", "x://once.good.com/", "x://a.good.com/", "x://unknown.com"], outcomes)
    assert [r.verdict for r in found.values()].count("block") == 1 and found["x://spam.bad.com/"].verdict == "block"


def test_long_suffixes_and_ports(spark):
    hosts = ["a.b.co.uk", "u@c.b.com:80", "localhost", ""]
    rows = urls.with_parents(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert [(r.domain, r.suffix) for r in rows] == [("b.co.uk", "co.uk"), ("b.com", "com"), ("localhost",) * 2, ("", "")]


def test_suffixes_of_the_caller(spark):
    hosts = {"a.b.co.in": ("b.co.in", "co.in"), "x.y.any.ck": ("y.any.ck", "any.ck"), "a.www.ck": ("www.ck", "ck"),
             "a.b.c.kobe.jp": ("b.c.kobe.jp", "c.kobe.jp"), "a.city.kobe.jp": ("city.kobe.jp", "kobe.jp"), "a.b.com": ("b.com", "com")}
    rules = ["com", "in", "co.in", "*.ck", "!www.ck", "jp", "*.kobe.jp", "!city.kobe.jp"]
    rows = urls.with_parents(spark.createDataFrame([(h,) for h in hosts], "host string"), rules).collect()
    assert {r.host: (r.domain, r.suffix) for r in rows} == hosts
    outcomes = spark.createDataFrame([("spam.co.in", True)] * 60 + [("a.fine.co.in", False)] * 60 + [("b.fine.co.in", None)],
                                     "host string, bad boolean")
    rate = {r.host: r.bad_rate for r in urls.host_reputation(outcomes, suffixes=rules).collect()}
    assert rate["b.fine.co.in"] < 0.2


@pytest.mark.parametrize("outcomes", [[], [("a.com", None)]])
def test_without_outcomes_all_are_allowed(spark, outcomes):
    assert judged(spark, ["x://a.com/"], outcomes)["x://a.com/"].verdict == "allow"
