"""Verdicts on web addresses, against a direct reading of rules and terms. All addresses are made up for the test."""

import itertools
import random
import re

from pyspark.sql import functions as F

from tidemark.llm import url_filter

URLS = {
    "https://www.a.example.com/en/1": ("www.a.example.com", "/en/1", None, "allow"),
    "HTTP://Blog.A.Example.NET/en/x?q=1": ("blog.a.example.net", "/en/x", "example.net/en/", "allow"),
    "http://a.example.net/En/": ("a.example.net", "/En/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://xnet/": ("xnet", "/", None, "allow"),
    "http://example.com/de/casino": ("example.com", "/de/casino", "example.com/de/", "block"),
    "https://casino.example.org/fr/#x": ("casino.example.org", "/fr/", "org/fr/", "allow"),
    "https://casino.example.org/en/": ("casino.example.org", "/en/", None, "block"),
    "https://casinova.example.org/en/": ("casinova.example.org", "/en/", None, "allow"),
    "https://cheap.example.com/cheap/cheap": ("cheap.example.com", "/cheap/cheap", None, "allow"),
    "https://cheap-pills.example.com?x": ("cheap-pills.example.com", "", None, "block"),
    "https://a.example.com/p?q=casino://free-bets": ("a.example.com", "/p", None, "allow"),
    "x\ny://é.example.com/ß\n?": ("é.example.com", "/ß\n", None, "allow"),
    "casino.example.com/en/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_hosts_paths_rules_and_verdicts(spark):
    rows = [(url, "kept", 1) for url in URLS] * 2
    pages = spark.createDataFrame(rows, "url string, verdict string, host int")
    found = pages.select("url", url_filter.url_verdict(F.col("url")).alias("x")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.x.host, row.x.path, row.x.rule, row.x.verdict) == URLS[row.url], row.url
    kept = url_filter.allowed_pages(pages)
    assert kept.columns == pages.columns
    assert kept.count() == 2 * sum(x[3] == "allow" for x in URLS.values())
    assert url_filter.allowed_pages(pages.limit(0)).count() == 0


def test_terms_equal_a_search_for_each():
    pick = random.Random(1)
    strict, soft = ["ab", "b-a", "aa"], ["a", "b", "ba", "ab"]
    index = url_filter.term_index(strict, soft)
    for text in ("".join(pick.choices("ab-.é1", k=pick.randint(0, 12))) for _ in range(3000)):
        held = {x for x in strict + soft if re.search(rf"(?<![^\W_]){x}(?![^\W_])", text)}
        own = len(held.intersection(strict)), len(held.difference(strict))
        assert url_filter.count_terms(text, index) == own, text


def test_longest_rule_equals_a_search_of_all():
    hosts, paths = ["a", "b.a", "c.b.a", "b"], ["/", "/x", "/x/y", ""]
    rules = [(h, p, "block" if (i + len(p)) % 2 else "allow") for i, (h, p) in enumerate(itertools.product(hosts[:3], paths[:3]))]
    find = url_filter.rule_finder(rules)
    for host, path in itertools.product([*hosts, "xa", "d.c.b.a", "." * 50_000 + "a", ""], [*paths, "/xz", "/X"]):
        fits = [x for x in rules if (host == x[0] or host.endswith("." + x[0])) and path.startswith(x[1])]
        best = max(fits, key=lambda x: (len(x[0] + x[1]), x[2] == "block"), default=None)
        assert find(host, path) == (best and (best[0] + best[1], best[2]))
