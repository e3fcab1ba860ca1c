"""The trie against a scan of all entries."""

from __future__ import annotations

import pytest

from portolan.llm.url_filter import UrlTrie, judge_urls, judge_urls_by_table

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.org/fr/x", "block"),
         ("a.org/fr/x/y/", "allow"), ("a.org/f", "allow"), ("a.org/f", "block")]
HOSTS = ["net", "example.net", "www.example.net", "badexample.net", "a.org", "b.a.org", "example.com", "", "example.net:80", "com"]
PATHS = ["", "/", "/en", "/en/", "/en/1", "/de/2", "/fr/", "/fr/xy", "/fr/x/y/z", "/fr/x/y", "/f", "//"]


def scan(host, path):
    fitting = []
    for entry, verdict in RULES:
        h, slash, p = entry.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
            fitting.append((h.count("."), len(p), verdict == "block", entry, verdict))
    return max(fitting)[3:] if fitting else None


def test_longest_entry_wins():
    trie = UrlTrie(RULES)
    for host in HOSTS:
        for path in PATHS:
            assert trie.match(host, path) == scan(host, path), (host, path)


def test_urls(spark):
    urls = [None, "", "no scheme/en/", "HTTP://WWW.Example.NET/en/1?q=/de/#x", "x://a://b/c", "http://É.example.com/de/\n2", "http://net?x", "http://net/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = [tuple(r) for r in judge_urls(pages, RULES).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert found == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("www.example.net", "/en/1", "example.net/en/", "allow"),
        ("a:", "//b/c", None, "allow"), ("É.example.com", "/de/\n2", "example.com/de/", "block"), ("net", "", None, "allow"), ("net", "/", "net/", "block")]
    assert judge_urls(pages.limit(0), RULES).count() == 0
    with pytest.raises(ValueError):
        UrlTrie([("a/", "maybe")])


def test_table_of_entries_decides_like_the_trie(spark):
    urls = [f"http://{host}{path}" for host in HOSTS for path in PATHS] + [None, None, "", "http://a.org/fr/x" + "/y" * 3000]
    pages = spark.createDataFrame([(i, u, "old", "own") for i, u in enumerate(urls)], "page_id long, url string, rule string, folder string")
    entries = spark.createDataFrame([*RULES, (None, "allow")], "entry string, verdict string")
    expected = judge_urls(pages, RULES, default="block")
    found = judge_urls_by_table(pages, entries, default="block")
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    unlisted = judge_urls_by_table(pages, entries.limit(0)).select("rule", "verdict").distinct().collect()
    assert [tuple(r) for r in unlisted] == [(None, "allow")]
