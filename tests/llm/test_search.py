"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), x) for x in WORD.findall(text or "")]


def expected(docs, items, best=20):
    held = {doc: Counter(terms(text)) for doc, text in docs if terms(text)}
    n_docs, n_words = len(held), sum(x.total() for x in held.values())
    df = Counter(t for x in held.values() for t in x)
    rows = []
    for item, text in items:
        found = []
        for doc, own in held.items():
            m = 75 + 25 * own.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * m))
                for t in terms(text) if t in own
            )
            found += [(-score, doc)] if score > 0 else []
        rows += [(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(found)[:best], 1)]
    return sorted(rows)


def made_up(seed, n, sizes):
    pick = random.Random(seed)
    names = [f"w{i}" for i in range(400)] + ["Über", "NAÏVE", "日本", "x9"]
    topics = [pick.sample(names, 40) for _ in range(12)]
    common = ["the", "Of", "and", "IN"]
    return [" ".join(pick.choices(common + pick.choice(topics), k=pick.randint(*sizes))) for _ in range(n)]


def test_results_equal_scoring_every_document(spark, monkeypatch):
    copies = ["the same words in every copy"] * 40
    docs = list(enumerate([*made_up(1, 700, (0, 120)), *copies, None, "", "?!", "w1 " * 3000, "solo"]))
    items = list(enumerate([*made_up(2, 25, (1, 60)), "same copy", None, "", "unheard", "the the the w1", "solo"]))
    table = spark.createDataFrame([(*x, 7) for x in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([(*x, "x") for x in items], "item_id long, text string, rank string")
    assert sorted(map(tuple, search.search(table, asked).collect())) == expected(docs, items)
    monkeypatch.setattr(search, "PART_POSTINGS", 500)
    monkeypatch.setattr(search, "ITEM_BYTES", 2000)
    assert sorted(map(tuple, search.search(table, asked, best=3).collect())) == expected(docs, items, 3)


def test_blocks_are_bounded_and_skipped():
    # alike documents stand in runs; an item about one kind leaves the others alone
    pick = np.random.default_rng(1)
    rows = np.arange(4000)
    terms = np.sort(np.stack([pick.permuted(np.arange(30))[:8] + 30 * (i % 40) for i in rows]), axis=1)
    terms[:, 0] = 1200
    terms.sort(axis=1)
    worth = pick.integers(1, 1000, terms.size)
    part = search.Part(rows, np.arange(len(rows) + 1) * 8, terms.ravel(), worth, 1201)
    blocks = part.blocks(1200)
    assert sorted(blocks.rows) == rows.tolist() and len(blocks.begins) > 10
    item = search.Item(0, np.array([60, 61, 62, 1200]), np.array([50, 50, 50, 5]))
    weights = np.zeros(1201, np.int64)
    weights[item.terms] = item.weights
    exact = part.scores(rows, weights)
    for bound, a, b in zip(blocks.bounds(weights), blocks.begins, blocks.begins[1:], strict=False):
        assert exact[blocks.rows[a:b]].max() <= bound
    ranking = search.Ranking(5)
    assert search.search_part(part, item, weights, ranking) < 400
    assert ranking.scores.tolist() == sorted(exact, reverse=True)[:5]


def test_tables_without_rows_ids_or_words(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b"), (1, "b"), (None, "b")], "item_id long, text string")
    found = search.search(docs, items).collect()
    assert [(x.item_id, x.rank, x.doc_id) for x in sorted(found, key=lambda x: (x.item_id or 0, x.rank))] == [
        (None, 1, 3), (None, 2, 3), (1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3),
    ]
    assert search.search(docs.limit(0), items).count() == search.search(docs, items.limit(0)).count() == 0
