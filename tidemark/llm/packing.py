"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, materialize
from tidemark.llm.tokens import default_vocabulary, encode, slices, with_end

SEQUENCE_TOKENS = 2048
END_ID = 0
#: How strongly lengths that are still to be packed gain weight over others.
EAGERNESS = 0.1


def price(values: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack by dynamic programming: how often each length is in the most valuable filling."""
    worth = np.full(capacity + 1, -np.inf)
    worth[lengths] = values
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(int(lengths[0]), capacity + 1):
        total = worth[1 : room + 1] + best[room - 1 :: -1]
        at = int(total.argmax())
        best[room], last[room] = total[at], at + 1
    taken, room = np.zeros(len(lengths), np.int64), capacity
    while room >= lengths[0]:
        taken[np.searchsorted(lengths, last[room])] += 1
        room -= int(last[room])
    return taken


def configurations(counts: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Fillings that pack ``counts[i]`` items of length ``i``: copies, distinct lengths, how often each.

    A greedy filling over the length histogram, not a linear program. Each round
    prices a filling with the present weights of the lengths, uses it as often
    as the scarcest of its lengths allows, and goes on with what is left; lengths
    of which more is left weigh more. Work depends on the
    number of distinct lengths, not on the number of items.
    """
    left, found = counts.astype(np.int64).copy(), []
    while (lengths := np.flatnonzero(left)).size:
        share = left[lengths] / counts[lengths]
        values = lengths * (1 + lengths / capacity * EAGERNESS) * np.exp(EAGERNESS * share)
        taken = np.minimum(price(values, lengths, capacity), left[lengths])
        room = capacity - int(taken @ lengths)
        for at in np.arange(len(lengths))[::-1] if room >= lengths[0] else ():
            more = min(room // int(lengths[at]), int(left[lengths[at]] - taken[at]))
            taken[at] += more
            room -= more * int(lengths[at])
        used = taken > 0
        copies = int((left[lengths[used]] // taken[used]).min())
        left[lengths] -= copies * taken
        found.append((copies, lengths[used], taken[used]))
    return found


def _ranks(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The running number of each item among those of its length; ``seen`` carries on between calls."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(seen))
    ranks = np.empty(len(lengths), np.int64)
    ranks[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
    ranks += seen[lengths]
    seen += counts
    return ranks


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of at most ``capacity`` tokens.

    ``part`` and ``rank`` number the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for a, b in slices(batch["text"]):
                ids, counts = with_end(*encode(batch["text"][a:b], vocabulary), end_id)
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(b - a), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(capacity, counts[row] - start)
                at = (np.cumsum(counts) - counts)[row] + start
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(pa.array(row + a)),
                        "piece": number.astype(np.int32),
                        "start": start,
                        "length": length,
                        "ids_crc32": np.array([zlib.crc32(ids[i : i + n]) for i, n in zip(at, length, strict=True)], np.int64),
                        "part": np.full(len(row), part, np.int64),
                        "rank": _ranks(length, seen),
                    }
                )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {ids}, piece int, start long, length long, ids_crc32 long, part long, rank long"
    )


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack all ``docs`` into as few sequences of at most ``capacity`` tokens as the solver finds.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` (the
    piece's place in its sequence, without gaps). Only documents longer than
    ``capacity`` are cut. Null and empty texts hold the end id alone, repeated
    rows are packed each for itself, an empty table gives no rows, and other
    columns are ignored.

    Only the histogram of lengths, at most ``capacity`` numbers, reaches the
    driver. It turns into fillings with a number of copies; the n-th piece of a
    length then knows its filling, copy and place by arithmetic.
    """
    pieces = materialize(token_pieces(docs, vocabulary, capacity, end_id), "packing-pieces")
    per_part = materialize(pieces.groupBy("part", "length").count(), "packing-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for x in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[x["length"]] = x["n"]
    slots, sequences = [], 0
    given = np.zeros(capacity + 1, np.int64)
    for copies, lengths, taken in configurations(counts, capacity):
        place = 0
        for length, times in zip(lengths.tolist(), taken.tolist(), strict=True):
            slots.append((length, int(given[length]), times, sequences, place))
            given[length] += copies * times
            place += length * times
        sequences += copies
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)
    firsts = np.searchsorted(slots[:, 0], np.arange(capacity + 2))

    def place_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy() + batch["before"].to_numpy()
            at = np.empty(len(rank), np.int64)
            for own in np.unique(length):
                rows = length == own
                a, b = firsts[own], firsts[own + 1]
                at[rows] = a + np.searchsorted(slots[a:b, 1], rank[rows], "right") - 1
            _, begin, times, sequence, place = slots[at].T
            copy, slot = np.divmod(rank - begin, times)
            columns = {c: batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.record_batch(columns | {"sequence_id": sequence + copy, "offset": place + slot * length})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return pieces.join(before, ["part", "length"]).mapInArrow(
        place_pieces, f"doc_id {ids}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_sequences(spark, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack(documents(spark, folder), default_vocabulary())
