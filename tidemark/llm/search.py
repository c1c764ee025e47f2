"""Ranked search over all documents, through blocks of alike documents in every posting list.

Each task indexes its own documents. A term's posting list is cut into blocks of
similar documents, and every block keeps the greatest worth of each term in it.
That summary bounds the score of all documents of the block, so a block is
skipped only when none of them can be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, materialize
from tidemark.llm.tokens import give_back_memory, slices
from tidemark.llm.words import SLICE_BYTES, split_words

BEST = 20
#: Bytes of item texts that are searched for in one pass over the documents.
ITEM_BYTES = 8 << 20
#: Postings that a task indexes at once, and documents in a block on average.
PART_POSTINGS = 1 << 18
BLOCK_DOCUMENTS = 64
#: Directions in which documents are compared when blocks are formed.
_DIRECTIONS = 16


class Item(NamedTuple):
    """A query: its number, its distinct terms and the weight of each, repeats included."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def term_vectors(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """``doc_id``, ``size`` (all terms with repeats) and how often each of ``terms`` occurs, for every row with a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE_BYTES):
                words = split_words(batch["text"][a:b])
                known = np.array(pc.fill_null(pc.index_in(words.distinct, terms), -1), np.int64)[words.which]
                row = np.repeat(np.arange(b - a), words.counts)
                pairs, times = np.unique((row * len(terms) + known)[known >= 0], return_counts=True)
                row, term = np.divmod(pairs, max(1, len(terms)))
                ends = np.searchsorted(row, np.arange(b - a + 1)).astype(np.int32)
                columns = {
                    "doc_id": batch["doc_id"][a:b],
                    "size": words.counts,
                    "terms": pa.ListArray.from_arrays(pa.array(ends), pa.array(term.astype(np.int32))),
                    "times": pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int32))),
                }
                yield pa.record_batch(columns).filter(pa.array(words.counts > 0))

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {ids}, size long, terms array<int>, times array<int>")


def document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs; every task sends one row a term at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms, np.int64)
        for batch in batches:
            found += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(found)
        yield pa.record_batch({"term": held, "n": found[held]})

    found = np.zeros(n_terms, np.int64)
    for x in vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[x["term"]] = x["n"]
    return found


class Blocks(NamedTuple):
    """A posting list: its rows by block, where each block begins, and the greatest worth of every term in a block."""

    rows: np.ndarray
    begins: np.ndarray
    block: np.ndarray
    term: np.ndarray
    greatest: np.ndarray

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """The score that no document of a block exceeds."""
        # sums of whole numbers far below 2**53 are exact as doubles
        return np.bincount(self.block, weights=weights[self.term] * self.greatest, minlength=len(self.begins) - 1).astype(np.int64)


class Part:
    """The indexed documents of a task: term numbers and worths, row after row."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, worth: np.ndarray, n_terms: int):
        self.ids, self.terms, self.worth = ids, terms, worth
        self.starts, self.sizes = ends[:-1], np.diff(ends)
        rows = np.repeat(np.arange(len(ids)), self.sizes)
        order = np.argsort(terms, kind="stable")
        self.listed = rows[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.peak = np.zeros(n_terms, np.int64)
        np.maximum.at(self.peak, terms, worth)
        directions = np.random.default_rng(0).standard_normal((n_terms, _DIRECTIONS)).astype(np.float32)
        self.place = np.zeros((len(ids), _DIRECTIONS), np.float32)
        for i in range(_DIRECTIONS):
            self.place[:, i] = np.bincount(rows, weights=directions[terms, i] * worth, minlength=len(ids))
        self.place /= np.maximum(np.linalg.norm(self.place, axis=1, keepdims=True), 1e-9)
        self.formed: dict[int, Blocks] = {}

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all postings of ``rows``, and where each row's begin among them."""
        sizes = self.sizes[rows]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[rows] - begins, sizes) + np.arange(int(sizes.sum())), begins

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows``, each of which has a term."""
        at, begins = self._entries(rows)
        return np.add.reduceat(weights[self.terms[at]] * self.worth[at], begins)

    def blocks(self, term: int) -> Blocks:
        """The blocks of a term's list, formed when an item first asks for them."""
        if term not in self.formed:
            self.formed[term] = self._blocks(term)
        return self.formed[term]

    def _blocks(self, term: int) -> Blocks:
        """The posting list of ``term``, each document beside the most similar of some evenly chosen ones."""
        rows = self.listed[self.lists[term] : self.lists[term + 1]]
        chosen = rows[:: max(1, min(BLOCK_DOCUMENTS, len(rows)))]
        nearest = np.argmax(self.place[rows] @ self.place[chosen].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        rows, nearest = rows[order], np.unique(nearest[order], return_inverse=True)[1]
        begins = np.searchsorted(nearest, np.arange(nearest[-1] + 2))
        at, _ = self._entries(rows)
        keys = np.repeat(nearest, self.sizes[rows]) * len(self.peak) + self.terms[at]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        return Blocks(rows, begins, *np.divmod(keys[firsts], len(self.peak)), np.maximum.reduceat(self.worth[at][order], firsts))


class Ranking:
    """The best documents for one item so far; ties go to the smaller id."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document needs at least."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.size else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least()
        ids, scores = np.concatenate((self.ids, ids[good])), np.concatenate((self.scores, scores[good]))
        order = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[order], scores[order]


def search_part(part: Part, item: Item, weights: np.ndarray, ranking: Ranking) -> int:
    """Add the documents of ``part`` to the ranking of ``item``; returns how many were scored.

    ``weights`` holds the item's weight of every term. Lists are visited by what
    their term can add at most. A document that no visited list holds has only
    the remaining terms, so the search ends once these can't reach the ranking.
    """
    most = item.weights * part.peak[item.terms]
    order = np.argsort(-most, kind="stable")
    most = most[order]
    rest = np.cumsum(most[::-1])[::-1]
    seen = np.zeros(len(part.ids), bool)
    for term, own, upto in zip(item.terms[order].tolist(), most.tolist(), rest.tolist(), strict=True):
        if not own or upto < ranking.least():
            break
        blocks = part.blocks(term)
        bounds = blocks.bounds(weights)
        by_bound = np.argsort(-bounds, kind="stable")
        at, step = 0, 1
        while at < len(by_bound) and bounds[by_bound[at]] >= ranking.least():
            near = by_bound[at : at + step]
            near = near[bounds[near] >= ranking.least()]
            rows = np.concatenate([blocks.rows[blocks.begins[i] : blocks.begins[i + 1]] for i in near])
            rows = rows[~seen[rows]]
            seen[rows] = True
            if len(rows):
                ranking.add(part.ids[rows], part.scores(rows, weights))
            at, step = at + step, step * 2
    return int(seen.sum())


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pieces of ``batch`` with at most ``PART_POSTINGS`` postings, or one row."""
    upto = np.cumsum(pc.list_value_length(batch["terms"]).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PART_POSTINGS, "right")))
        yield batch.slice(at, to - at)
        at = to


def _best_of(vectors: DataFrame, items: list[Item], n_docs: int, n_words: int, n_terms: int, best: int) -> DataFrame:
    """The ``best`` documents of every task for each item."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(best) for _ in shared.value]
        weights = np.zeros(n_terms, np.int64)
        for part in (x for batch in batches for x in _parts(batch)):
            sizes = pc.list_value_length(part["terms"]).to_numpy().astype(np.int64)
            times = part["times"].flatten().to_numpy().astype(np.int64)
            length = 75 + 25 * part["size"].to_numpy() * n_docs // n_words
            worth = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(length, sizes))
            ends = np.concatenate(([0], np.cumsum(sizes)))
            indexed = Part(part["doc_id"].to_numpy(), ends, part["terms"].flatten().to_numpy(), worth, n_terms)
            for item, ranking in zip(shared.value, rankings, strict=True):
                weights[item.terms] = item.weights
                search_part(indexed, item, weights, ranking)
                weights[item.terms] = 0
            del indexed
            give_back_memory()
        for item, ranking in zip(shared.value, rankings, strict=True):
            n = len(ranking.ids)
            yield pa.record_batch({"number": np.full(n, item.number), "doc_id": ranking.ids, "score": ranking.scores})

    return vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "number long, doc_id long, score long")


def _search_block(docs: DataFrame, texts: list[tuple[int, str | None]], best: int) -> DataFrame | None:
    """The best documents for some items, by the items' numbers."""
    words = split_words(pa.array([text for _, text in texts], pa.string()))
    if not len(words.distinct):
        return None
    vectors = materialize(term_vectors(docs, words.distinct), "search-vectors")
    total = vectors.agg(F.count("*").alias("docs"), F.sum("size").alias("words")).first()
    if not total["docs"]:
        return None
    found = document_frequencies(vectors, len(words.distinct))
    rarity = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)
    items = []
    for (number, _), own in zip(texts, np.split(words.which, np.cumsum(words.counts)[:-1]), strict=True):
        times = Counter(own.tolist())
        terms = np.array(sorted(times), np.int64)
        items.append(Item(number, terms, rarity[terms] * np.array([times[t] for t in terms.tolist()], np.int64)))
    return _best_of(vectors, items, total["docs"], total["words"], len(words.distinct), best)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of all ``docs`` for the text of each item, by weighted common terms.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` (a whole number) and
    ``score``. Terms are runs of digits, letters and anything beyond ASCII. Rare
    terms weigh more, repeats in a document add less and less, and long
    documents need more of them. Results equal those of scoring every document:
    only scores above 0 count, and ties go to the smaller ``doc_id``.

    Null and empty texts have no terms: such an item has no results, and such a
    document is neither found nor counted. A repeated item is answered once for
    each row. A repeated document is found as often as it occurs. Documents
    without a ``doc_id`` count for the weights but are never returned. Other
    columns are ignored.

    Items are searched in blocks of bounded size, each with a pass over the
    documents, so neither table needs to fit into memory.
    """
    numbered = materialize(items.select("item_id", "text", F.monotonically_increasing_id().alias("number")), "search-items")
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    found = items.sparkSession.createDataFrame([], "number long, doc_id long, score long")
    for block in range(blocks):
        own = numbered.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).orderBy("number").select("number", "text")
        part = _search_block(docs, [tuple(x) for x in own.collect()], best)
        found = found if part is None else found.union(part)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return numbered.select("item_id", "number").join(top, "number").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, folder: str) -> DataFrame:
    """The 20 documents of the whole ``documents`` table that match each ``benchmark`` item best."""
    return search(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
