"""Drawing documents that resemble a target text, by importance weights over hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, key_side, materialize
from tidemark.llm.tokens import slices
from tidemark.llm.words import SLICE_BYTES, Words, split_words
from tidemark.operators.polygons import dense_ordinal

BUCKETS = 10_000
#: Words and pairs whose CRC every task holds.
HEAD_SIZE = 1 << 16
_SLOT_BITS = 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Head(NamedTuple):
    """CRC-32 states of frequent words, and of frequent pairs of them in a table with one pair a slot."""

    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray
    pair_states: np.ndarray


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.astype(np.uint64) * _FACTOR) >> np.uint64(64 - _SLOT_BITS)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs that make up at least one in ``HEAD_SIZE`` places of a slice, with their counts.

    Whatever is that frequent in the whole table is so in one slice at least.
    """
    for batch in batches:
        for a, b in slices(batch["text"], SLICE_BYTES):
            words = split_words(batch["text"][a:b])
            size = len(words.distinct)
            single = np.bincount(words.which, minlength=size)
            own = np.flatnonzero(single > len(words.which) / HEAD_SIZE)
            joint = words.which[:-1].astype(np.int64) * size + words.which[1:]
            joint, times = np.unique(joint[words.left()[:-1] > 1], return_counts=True)
            often = times > len(words.which) / HEAD_SIZE
            first, second = np.divmod(joint[often], max(1, size))
            yield pa.record_batch(
                {
                    "word": words.distinct.take(pa.array(np.concatenate((own, first)))),
                    "next": pa.concat_arrays([pa.nulls(len(own), pa.binary()), words.distinct.take(pa.array(second))]),
                    "n": np.concatenate((single[own], times[often])),
                }
            )


def frequent_head(docs: DataFrame) -> Head:
    """The ``HEAD_SIZE`` most frequent words and pairs of ``docs``, with their exact CRC states.

    What the head holds decides only how fast a feature's bucket is found, never which it is.
    """
    counted = docs.select("text").mapInArrow(_frequent, "word binary, next binary, n long")
    top = counted.groupBy("word", "next").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word", "next").limit(HEAD_SIZE)
    rows = [(bytes(x["word"]), x["next"]) for x in top.collect()]
    words = list(dict.fromkeys(word for word, _ in rows))
    place = {word: i for i, word in enumerate(words)}
    pairs, states = np.full(1 << _SLOT_BITS, -1), np.zeros(1 << _SLOT_BITS, np.int64)
    for word, after in reversed(rows):
        if after is not None and bytes(after) in place:
            pair = np.array([place[word] * HEAD_SIZE + place[bytes(after)]])
            slot = _slots(pair)
            pairs[slot], states[slot] = pair, zlib.crc32(word + b" " + after)
    return Head(pa.array(words, pa.binary()), np.array([zlib.crc32(x) for x in words], np.int64), pairs, states)


def run_buckets(words: Words, head: Head) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Buckets of all runs of one, two and three words, and the places where those runs begin.

    A word or pair in the head brings its CRC along. The CRC of any other run
    continues from that of its beginning over the last word's bytes.
    """
    own = words.distinct.to_pylist()
    known = np.array(pa.compute.index_in(words.distinct, head.words).fill_null(-1), np.int64)
    states = head.states[known] if len(head.states) else np.zeros(len(own), np.int64)
    for i in np.flatnonzero(known < 0):
        states[i] = zlib.crc32(own[i])
    spaced = np.array([b" " + x for x in own] + [None], object)[:-1]
    known, single, left = known[words.which], states[words.which], words.left()

    places = np.flatnonzero(left > 1)
    pair = np.where((known[places] >= 0) & (known[places + 1] >= 0), known[places] * HEAD_SIZE + known[places + 1], -2)
    slot = _slots(pair)
    double = head.pair_states[slot]
    rest = np.flatnonzero(head.pairs[slot] != pair)
    double[rest] = _continued(single[places[rest]], spaced[words.which[places[rest] + 1]])

    longer = left[places] > 2
    triple = _continued(double[longer], spaced[words.which[places[longer] + 2]])
    return [x % BUCKETS for x in (single, double, triple)], [np.arange(len(left)), places, places[longer]]


def _continued(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words.tolist(), states.tolist()), np.int64, len(states))


def bucket_totals(texts: DataFrame, head) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; every task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for a, b in slices(batch["text"], SLICE_BYTES):
                for buckets in run_buckets(split_words(batch["text"][a:b]), head.value)[0]:
                    totals += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": held, "n": totals[held]})

    totals = np.zeros(BUCKETS, np.int64)
    for x in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[x["bucket"]] = x["n"]
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's smoothed share of the target and of the raw texts."""
    s, t = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(raw.tolist(), target.tolist(), strict=True)], np.int64
    )


def _weigher(head, gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE_BYTES):
                words = split_words(batch["text"][a:b])
                worth = np.zeros(len(words.which) + 1, np.int64)
                for buckets, places in zip(*run_buckets(words, head.value), strict=True):
                    worth[places + 1] += gains[buckets]
                upto = np.cumsum(worth)[np.concatenate(([0], np.cumsum(words.counts)))]
                n = words.counts
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][a:b],
                        "n_words": n,
                        "n_features": n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0),
                        "weight": np.diff(upto),
                    }
                )

    return weigh


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform)))


def ranked_documents(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` with its likeness to the ``target`` texts and its place in the draw.

    Features are all runs of one to three words, hashed into ``BUCKETS`` whose
    exact totals over both tables give each bucket a gain. Returns ``doc_id``,
    ``n_features``, ``weight`` (the sum of its features' gains), ``score``
    (with seeded noise, so that the highest scores are a draw without
    replacement by weight) and ``rank``. The ``percent`` of the documents with
    at least ``min_words`` words that score highest are drawn and numbered from
    1, ties by the smaller ``doc_id``; ``rank`` is null for all others.

    Null and empty texts have no features and weight 0. Repeated rows score
    alike and are drawn each for itself, rows without a ``doc_id`` come first
    among equals, an empty table gives no rows, and other columns are ignored.
    """
    head = docs.sparkSession.sparkContext.broadcast(frequent_head(docs))
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    ids = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(_weigher(head, gains), f"doc_id {ids}, n_words long, n_features long, weight long")
    rows = materialize(
        weighed.withColumn("score", F.col("weight") + _noise(seed)).withColumn("last", F.col("n_words") < min_words), "resampling"
    )
    drawn = rows.where("not last").count() * percent // 100
    ranked = dense_ordinal(rows.withColumn("down", -F.col("score")), ["last", "down", "doc_id"], "place")
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def draw_like(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``ranked_documents`` draws, with all their own columns.

    Rows that share a ``doc_id`` are drawn together; those without one are left out.
    """
    drawn = ranked_documents(docs, target, **options).where("rank is not null and doc_id is not null")
    drawn = materialize(drawn.select("doc_id").distinct(), "resampling-drawn")
    return docs.join(key_side(drawn), "doc_id", "left_semi").select(docs.columns)


def benchmark_like_documents(spark, folder: str) -> DataFrame:
    """The draw from the whole ``documents`` table towards the texts of ``benchmark``."""
    return ranked_documents(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
