"""Secrets in documents: known forms, and values of credentials that would be costly to guess."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.storage import documents

#: Known forms: kind, pattern, group whose length counts, and the length it needs.
FORMS = (
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
#: The name of a credential, maybe with further parts as in secret_access_key, and the value it is given.
#: A scheme word before the value, as in "Bearer", is skipped. Quoted values end at the closing quote of their line.
CONTEXT = re.compile(
    r"""
    (?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth(?:orization)?
      |(?:api|private|access|encryption|signing|master|shared|session|client|account|storage|service|deploy|license|ssh)[_-]?key)
    (?:[_-][a-z0-9]++|access|key|value){0,8}+
    ["']?\s{0,3}[^\S\r\n]*+(?:=>|:=|[:=]|\bis\b)\s{0,3}[^\S\r\n]*+
    (?:(?P<quote>["'])(?=(?:(?!(?P=quote))[^\\\r\n]|\\.)*+(?P=quote)))?+
    (?:(?:bearer|basic|digest|token|apikey)(?![^\s"',;])[^\S\r\n]*+)?+
    (?(quote)|["']?)(?P<value>(?(quote)(?:(?!(?P=quote))[^\\\r\n]|\\.){6,}+|[^\s"',;]{6,}))
    """,
    re.I | re.A | re.X,
)
#: Texts without any of these hold neither a known form nor a credential.
_HINT = r"(?i:pass|pwd|secret|token|credential|key|auth)|AKIA|[0-9a-f]{32}"
#: Values that take more guesses than this are secrets.
LEAST_LOG10_GUESSES = 8.0

#: Words that guessers try first, most common first.
COMMON_WORDS = (
    "password pass admin root user test guest login welcome letmein secret master dragon monkey "
    "example changeme default demo hello love summer winter spring autumn sunshine princess shadow "
    "football baseball soccer qwerty abc iloveyou superman batman freedom whatever trustno token key "
    "your my the none null true false value string here placeholder"
).split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

_RANKS = {w: math.log10(i + 2) for i, w in enumerate(COMMON_WORDS)}
_LONGEST = max(map(len, COMMON_WORDS))
_NEXT = {(a, b) for row in KEY_ROWS for x in (row, row[::-1]) for a, b in zip(x, x[1:], strict=False)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_NEW_SEGMENT = math.log10(2)


def _letter_cost(letter: str) -> float:
    """Guesses for one letter by brute force, as a logarithm."""
    if letter.isdigit():
        return 1.0
    return math.log10(26) if letter.isalpha() else math.log10(33)


def log10_guesses(value: str) -> float:
    """Logarithm of the guesses that the cheapest way to compose ``value`` takes.

    Dynamic programming over its ends: the value is a sequence of common words
    (in any case), dates, repeated letters, walks along the keyboard or the
    alphabet, and letters tried one by one. Runs are extended step by step, so
    work grows with the length, however long the value is.
    """
    low, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    dates: dict[int, list[int]] = {}
    for m in _DATE.finditer(value):
        dates.setdefault(m.end(), []).append(m.start())
    repeat = walk = 0  # where the present run of equal or neighbouring letters began
    repeat_best = walk_best = 0
    for end in range(1, n + 1):
        at = end - 1
        cost = best[at] + _letter_cost(value[at])
        for size in range(2, min(_LONGEST, end) + 1):
            if (rank := _RANKS.get(low[end - size : end])) is not None:
                case = 0.0 if value[end - size : end] == low[end - size : end] else 1.0
                cost = min(cost, best[end - size] + rank + case + _NEW_SEGMENT)
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + math.log10(120 * (1 if end - start == 4 else 366)) + _NEW_SEGMENT)
        if at and low[at] != low[at - 1]:
            repeat = at
        if at and (low[at - 1], low[at]) not in _NEXT:
            walk = at
        # the cheapest beginning of a run is its first letter or any later one
        repeat_best = repeat if repeat == at or best[repeat] <= best[repeat_best] or repeat_best < repeat else repeat_best
        walk_best = walk if walk == at or best[walk] <= best[walk_best] or walk_best < walk else walk_best
        if end - repeat_best >= 3:
            cost = min(cost, best[repeat_best] + _letter_cost(value[at]) + math.log10(end - repeat_best) + _NEW_SEGMENT)
        if end - walk_best >= 3:
            cost = min(cost, best[walk_best] + math.log10(60) + math.log10(end - walk_best) + _NEW_SEGMENT)
        best[end] = cost
    return best[n]


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans of the known forms, and spans of other credential values that are costly to guess.

    Each is (start, kind, end), in order; the kinds are those of ``FORMS`` by number and then guessed values.
    """
    base = [
        (m.start(), kind, m.end())
        for kind, (_, pattern, group, least) in enumerate(FORMS)
        for m in pattern.finditer(text)
        if len(m.group(group)) >= least
    ]
    more = [
        (m.start("value"), len(FORMS), m.end("value"))
        for m in CONTEXT.finditer(text)
        if log10_guesses(m["value"]) >= LEAST_LOG10_GUESSES
    ]
    return sorted(base), sorted(more)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in the whole text of every row of ``docs``.

    Returns ``doc_id``, the numbers of known forms ``n_assign``, ``n_access``
    and ``n_hex``, ``base_sha256`` over the spans of these forms, and
    ``spans``, which adds the credential values that are costly to guess. A
    span reads ``kind:start:end`` in code points. Null texts count as empty;
    repeated rows are scanned each; other columns are ignored.
    """
    names = [name for name, *_ in FORMS] + ["guess"]

    def write(spans: list) -> str:
        return ",".join(f"{names[kind]}:{a}:{b}" for a, kind, b in spans)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            hinted = pc.match_substring_regex(pc.fill_null(texts, ""), _HINT)
            rows = []
            for text in pc.if_else(hinted, texts, ""):
                base, more = find_secrets(text.as_py())
                kinds = [kind for _, kind, _ in base]
                digest = hashlib.sha256(write(base).encode()).hexdigest()
                rows.append((*(kinds.count(k) for k in range(len(FORMS))), digest, write(sorted(base + more))))
            found = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds_of, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], ["doc_id", *columns])

    columns = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    kinds_of = [pa.int64()] * 3 + [pa.string()] * 2
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {ids}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def secret_spans(spark, folder: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return scan_secrets(documents(spark, folder))
