"""URL rules against a test of every rule on every page."""

from __future__ import annotations

import re

from logsift.llm import url_rules

URLS = [
    None, "", "no scheme", "http://", "https://net", "http://NET/", "http://a.net/x?net", "http://internet/", "http://example.net/en/1", "http://www.Example.NET/en/",
    "http://example.net/EN/", "http://badexample.net/en/", "ftp://x/http://example.net/en/", "http://example.com/de/#en", "http://example.com/den", "http://org/fr/",
    "http://a.b.example.org/fr/x", "http://a.b.example.org/f", "http://example.net./en/", "http://..net/", "http://net.example/", "http://example.net:80/en/", "http://é.net/en/",
    "line\n://example.com/de/\n1", "http://a-b.net/", "http://example.com/de/x/y", "http://example.com/de/x/z", "http://deep.a.b.c.d.net/",
]
RULES = [
    *url_rules.RULES, ("block", "example.com", "/de/x/"), ("allow", "example.com", "/de/x/y"), ("allow", "c.d.net", ""), ("block", "example.org", "/f"),
    ("allow", "example.org", "/f"), ("allow", "a-b.net", "/"), (None, "net", None), ("allow", None, "/"),
]


def _verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if None not in (h, p) and f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, *max(fits, default=(0, 0, None, "allow"))[2:]


def test_pages_equal_brute_force(spark):
    rows = [(i, u, "clash", "clash") for i, u in enumerate(URLS * 3)] + [(0, URLS[0], "clash", "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, key string").repartition(5)
    for rules in (url_rules.RULES, tuple(RULES), (("block", "nowhere", "/"),)):
        table = url_rules.rule_table(spark, rules)
        got = url_rules.judge(pages, table).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(str((i, *_verdict(u, rules))) for i, u, *_ in rows)


def test_kept_columns_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "kept", "clash")], "page_id long, url string, key string, rule string")
    rules = url_rules.rule_table(spark, url_rules.RULES)
    (row,) = url_rules.judge(pages, rules, keep=("page_id", "key", "rule")).collect()
    assert row.asDict() == {"page_id": 1, "key": "kept", "host": "a.net", "path": "/", "rule": "net/", "verdict": "block"}
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    (row,) = url_rules.judge(pages, rules.limit(0), default="block").collect()
    assert tuple(row) == (1, "a.net", "/", None, "block")
