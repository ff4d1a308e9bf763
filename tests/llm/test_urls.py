"""URL rules against a direct reading of every rule for every URL."""

from __future__ import annotations

import itertools

from leadwright.llm.urls import RULES, filter_urls

MORE = [("com", "/", "block"), ("a.com", "/x", "allow"), ("b.a.com", "/", "block"), ("a.com", "/", "allow"), ("z.org", "/fr/d", "block")]


def direct(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    path = path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fit = [(len(h + p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fit)[2], max(fit)[1]) if fit else (host, path, None, "allow")


def test_equals_direct_reading(spark):
    hosts = ["net", "example.net", "www.EXAMPLE.net", "xexample.net", "a.com", "b.a.com", "c.b.a.com", "ba.com", "a-b.com", "z.org", "q.z.org", "", "com"]
    tails = ["", "/", "/en/1", "/de/2?x=/en/", "#/fr/", "/fr/d3", "/x?://", "?q"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)] + [None, "", "example.net/en/", "://", "a\n://net/\nb"]
    rows = [(i, u, "clash") for i, u in enumerate(urls)] + [(0, urls[0], "again")]
    for rules in (RULES, RULES + MORE, MORE + [(None, "/", "block"), ("a.com", None, "block")]):
        got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
        known = [r for r in rules if None not in r]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted([(i, *direct(u, known)) for i, u, _ in rows], key=repr)


def test_empty_tables(spark):
    urls = spark.createDataFrame([(1, "http://net/a")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in filter_urls(urls, rules).collect()] == [(1, "net", "/a", None, "allow")]
    assert filter_urls(urls.limit(0), rules).count() == 0
