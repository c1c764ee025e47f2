"""Drawing documents like a target, against a direct count of all features."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from tidemark.llm import resampling
from tidemark.llm.words import split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def features(text):
    words = WORD.findall(lower(text))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


def expected(docs, target):
    raw = Counter(bucket(x) for _, text in docs for x in features(text)[1])
    aim = Counter(bucket(x) for text in target for x in features(text)[1])
    s, t = raw.total() + 10000, aim.total() + 10000
    rows = []
    for doc, text in docs:
        n, own = features(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * s / ((raw[b] + 1) * t))) for b in map(bucket, own))
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    order = sorted((x for x in rows if x[4] >= 20), key=lambda x: (-x[3], x[0]))
    ranks = {x[0]: i for i, x in enumerate(order[: 5 * len(order) // 100], 1)}
    return {x[0]: (*x[1:4], ranks.get(x[0])) for x in rows}


def made_up_texts(n):
    pick = random.Random(3)
    vocabulary = ["the", "Of", "über", "naïve", "日本", "x1", "THE", "and"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(pick.choices(vocabulary, [60] * 8 + [1] * 300, k=pick.randint(0, 90))) for _ in range(n)]
    return [*texts, None, "", "one", "one two", "a-b_c\u00a0d.e\x00f", "word" * 5000, "again and again " * 500]


def test_words_of_texts():
    texts = pa.array(["xx", "Ab, c\u00a0d", None, "", "!?", "É9 a", "a"])[1:]
    words = split_words(texts)
    assert words.counts.tolist() == [2, 0, 0, 0, 2, 1]
    assert [words.distinct[int(i)].as_py().decode() for i in words.which] == ["ab", "c\u00a0d", "É9", "a", "a"]
    assert words.left().tolist() == [2, 1, 2, 1, 1]
    assert split_words(pa.array([], pa.string())).counts.tolist() == []


def test_scores_and_draw_equal_a_direct_count(spark):
    docs = list(enumerate(made_up_texts(400)))
    target = ["the of über the of über w1 w2", None, "日本 and THE x1 again and again"]
    table = spark.createDataFrame([(*x, 1, "x") for x in docs], "doc_id long, text string, weight int, rank string").repartition(5)
    aim = spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.ranked_documents(table, aim)
    assert {x[0]: tuple(x)[1:] for x in found.collect()} == expected(docs, target)

    drawn = resampling.draw_like(table, aim)
    assert drawn.schema.names == table.schema.names
    assert {x.doc_id for x in drawn.collect()} == {k for k, v in expected(docs, target).items() if v[3]}


def test_a_smaller_head_changes_nothing(spark, monkeypatch):
    docs = list(enumerate(made_up_texts(60)))
    table, aim = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([("the of",)], "text string")
    for size in (1, 7):
        monkeypatch.setattr(resampling, "HEAD_SIZE", size)
        assert {x[0]: tuple(x)[1:] for x in resampling.ranked_documents(table, aim).collect()} == expected(docs, ["the of"])


def test_empty_tables_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)] * 10, "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.ranked_documents(none, docs).count() == 0
    found = resampling.ranked_documents(docs, none, percent=10).collect()
    assert len(found) == 30 and sorted(x.rank for x in found if x.rank) == [1, 2, 3]
