"""Licence notices in documents by a positional index of their rare words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import documents

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Common licence notices: label, words, and the phrase that must be present.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mit-terms", "released under the mit license", "under the mit license"),
    ("mit-terms", "permission is hereby granted free of charge to any person obtaining a copy of this software", "obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc0", "waived all copyright and related or neighboring rights to this work", "related or neighboring rights"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
)
#: Rarest words of each notice that the index holds.
ANCHORS = 3
#: Words that may be missing from or added to a notice before one of its anchors.
SLACK = 2
#: Share of a notice's words that must stand at their places.
MATCHED = 0.6

# ASCII letters become lower case; all other ASCII but digits separates words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and anything beyond ASCII."""
    return (text or b"").translate(_TO_WORDS).split()


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    required: list[bytes]


def notices() -> list[Notice]:
    """The known notices as words."""
    return [Notice(label, words.encode().split(), required.encode().split()) for label, words, required in NOTICES]


def document_frequencies(docs: DataFrame) -> tuple[int, dict[bytes, int]]:
    """How many documents there are, and how many hold each word of the known notices."""
    known = {w for x in notices() for w in x.words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                found.update(known.intersection(words_of(text.as_py())))
                found[b""] += 1
        yield pa.record_batch({"word": pa.array(list(found), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    rows = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(x["word"]): x["n"] for x in rows.collect()}
    return found.pop(b"", 0), found


class NoticeIndex:
    """For each anchor word, the notices and positions where it stands."""

    def __init__(self, n_docs: int, frequencies: dict[bytes, int]):
        self.idf = lambda w: math.log((n_docs + 1) / (frequencies.get(w, 0) + 1)) + 1
        self.notices = notices()
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, notice in enumerate(self.notices):
            rare = sorted(dict.fromkeys(notice.words), key=lambda w: (-self.idf(w), w))[:ANCHORS]
            for at, word in enumerate(notice.words):
                if word in rare:
                    self.postings[word].append((i, at))
        self.weights = [sum(map(self.idf, x.words)) for x in self.notices]
        self.anchors = {w: None for w in self.postings}

    def find(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the notices in a document, each with the weight of its words that match.

        Postings of the document's anchor words meet where they agree on the
        notice's beginning. Every such place is checked for the required phrase.
        """
        begins: dict[int, Counter] = defaultdict(Counter)
        for at in [i for i, w in enumerate(words) if w in self.anchors]:
            for notice, position in self.postings[words[at]]:
                begins[notice][at - position] += 1
        found: dict[str, float] = {}
        for i, places in begins.items():
            notice = self.notices[i]
            for begin, votes in places.items():
                votes += sum(places.get(begin + d, 0) for d in range(-SLACK, SLACK + 1) if d)
                if votes < 2:
                    continue
                near = words[max(0, begin - SLACK) : max(0, begin + len(notice.words) + SLACK)]
                if not phrase_places(near, notice.required):
                    continue
                held = set(near)
                share = sum(self.idf(w) for w in notice.words if w in held) / self.weights[i]
                if share >= MATCHED:
                    found[notice.label] = max(share, found.get(notice.label, 0.0))
        return found


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every place where the words of ``phrase`` stand one after the other."""
    found, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return found
        if words[at : at + len(phrase)] == phrase:
            found.append(at)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or noted in every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the plain phrases),
    ``first_word`` and ``last_word`` (the first and the last of them, null
    without any), ``base_labels``, ``labels`` (with those of whole notices) and
    ``score``: the best match of a notice, a half for a phrase alone, else 0.
    Null texts count as empty; repeated rows are scanned each; other columns
    are ignored. Word frequencies come from all of ``docs``.
    """
    n_docs, frequencies = document_frequencies(docs)
    phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(n_docs, frequencies)
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                words = words_of(text.as_py())
                places = [(at, label) for phrase, label in phrases for at in phrase_places(words, phrase)]
                base, more = {label for _, label in places}, index.find(words)
                starts = [at for at, _ in places]
                rows.append(
                    {
                        "n_words": len(words),
                        "n_base": len(places),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(base | set(more))),
                        "score": min(1.0, max([0.5 if base else 0.0, *more.values()])),
                    }
                )
            found = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.columns], ["doc_id", *found.schema.names])

    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64()}
    schema = pa.schema(kinds | {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()})
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {ids}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def license_notices(spark, folder: str) -> DataFrame:
    """Licences in the whole ``documents`` table."""
    return scan_licenses(documents(spark, folder))
