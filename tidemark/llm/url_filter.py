"""Judging web addresses by host rules and a weighted vocabulary."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host, beginning of the path, and verdict. A rule holds for its host and all subdomains.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: One of these in an address is enough to reject it.
STRICT_TERMS = tuple(
    "porn porno xxx hentai milf camgirls sexcam escorts casino casinos jackpot sportsbook "
    "viagra cialis warez keygen malware phishing spam linkfarm".split()
)
#: Words with harmless uses: several different ones are needed.
SOFT_TERMS = tuple(
    "adult sex nude hot girls dating cam x bet bets betting poker slots bonus win free cheap deal discount pills pharmacy "
    "loan payday crack torrent ads track tracker click popup farm seo replica".split()
)
SOFT_LIMIT = 2

_RESULT = "host string, path string, rule string, strict_hits int, soft_hits int, verdict string"


def term_index(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    """An automaton that finds all terms in one pass; a term in both lists is strict."""
    index = ahocorasick.Automaton()
    for is_strict, terms in ((False, soft), (True, strict)):
        for term in terms:
            index.add_word(term.lower(), (term.lower(), is_strict))
    index.make_automaton()
    return index


def count_terms(text: str, index: ahocorasick.Automaton) -> tuple[int, int]:
    """How many different strict and soft terms stand in ``text`` with no letter or digit beside them."""
    found = set()
    for last, (term, is_strict) in index.iter(text) if len(index) else ():
        first = last - len(term) + 1
        if not (first and text[first - 1].isalnum()) and not text[last + 1 : last + 2].isalnum():
            found.add((term, is_strict))
    strict = sum(is_strict for _, is_strict in found)
    return strict, len(found) - strict


def rule_finder(rules: Iterable[tuple[str, str, str]]) -> Callable[[str, str], tuple[str, str] | None]:
    """A function of host and path that gives the longest rule that fits, as text, and its verdict.

    Rules are looked up by the host and its parents, so their number doesn't
    matter. Of equally long ones a blocking one wins.
    """
    by_host = defaultdict(list)
    for host, path, verdict in rules:
        by_host[host.lower()].append((len(host + path), verdict == "block", path, host.lower() + path, verdict))
    longest = max(map(len, by_host), default=0)

    def find(host: str, path: str) -> tuple[str, str] | None:
        near = host[-longest - 1 :]
        parents = [near[i + 1 :] for i, letter in enumerate(near) if letter == "."]
        fits = [x for name in (host, *parents) for x in by_host.get(name, ()) if path.startswith(x[2])]
        return max(fits)[3:] if fits else None

    return find


def url_verdict(
    url: Column,
    rules: Iterable[tuple[str, str, str]] = RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> Column:
    """A struct about each address: ``host``, ``path``, ``rule``, ``strict_hits``, ``soft_hits`` and ``verdict``.

    The host stands behind the first ``://``, with A-Z in lower case, and may
    include a user or port; the path ends before ``?`` or ``#``. The longest
    rule that fits decides (``rule`` is its host and path). Without one, the
    terms in host and path do: a strict one or ``soft_limit`` different soft
    ones block. Letters and digits beside a term make it another word. A query
    string is ignored, as it holds searches and trackers, not what a page is.

    A null address, an empty one or one without ``://`` has an empty host and
    path, no rule and no terms, and is allowed.
    """
    rules, strict, soft = tuple(rules), tuple(strict), tuple(soft)

    @F.arrow_udf(_RESULT)
    def judge(urls: pa.Array) -> pa.Array:
        index, find = term_index(strict, soft), rule_finder(rules)
        parts = pc.extract_regex(pc.fill_null(urls, ""), r"(?s)^.*?://(?P<host>[^/?#]*)(?P<path>[^?#]*)")
        rows = []
        for part in parts:
            host, path = (part["host"].as_py(), part["path"].as_py()) if part.is_valid else ("", "")
            host = pc.ascii_lower(host).as_py()
            rule, verdict = find(host, path) or (None, None)
            hits = count_terms((host + path).lower(), index)
            verdict = verdict or ("block" if hits[0] or hits[1] >= soft_limit else "allow")
            rows.append((host, path, rule, *hits, verdict))
        names = [x.split()[0] for x in _RESULT.split(", ")]
        kinds = [pa.string()] * 3 + [pa.int32()] * 2 + [pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], names)

    return judge(url)


def allowed_pages(pages: DataFrame, **options) -> DataFrame:
    """The rows of ``pages`` whose ``url`` is allowed by ``url_verdict``, with all their columns; repeated rows stay repeated."""
    return pages.where(url_verdict(F.col("url"), **options)["verdict"] == "allow")


def judged_pages(spark, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page in the whole ``pages`` table. Only ids and addresses are read."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    found = pages.select("page_id", url_verdict(F.col("url")).alias("found"))
    return found.select("page_id", "found.host", "found.path", "found.rule", "found.verdict", "found.strict_hits", "found.soft_hits")
