"""Token ids in raw binary files, with keyed access through a minimal perfect hash.

A shard is, in little-endian order and padded to 8 bytes after each section:

- ten unsigned 64-bit numbers: the magic, shard number, documents, distinct
  keys, ids, bytes per id, words of the hash's bit table, hash levels, and two
  that are reserved;
- the levels' first bits and sizes; the bit table; the number of set bits
  before each of its words;
- for every distinct key at its hash: a 32-bit fingerprint of the key and the
  number of its first document in the shard;
- for every document in order: its key and where its ids end;
- the raw ids of all documents.

Files hold one or more shards, each followed by a line feed.
"""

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
from tidemark.session import run_dir

MAGIC = 0x31454C4946444954
END_ID = 2
#: Ids after which a task begins another shard.
SHARD_IDS = 1 << 22
#: Stands for a missing key; sorts before all others.
NO_KEY = np.iinfo(np.int64).min


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash of distinct 64-bit keys: each gets a number of its own below their count.

    Keys that meet no other in a level's bit table get their bit there; the
    rest go on to the next level. A key's number is the count of set bits
    before its own.
    """

    def __init__(self, levels: np.ndarray, words: np.ndarray, ranks: np.ndarray, prints: np.ndarray):
        self.levels, self.words, self.ranks, self.prints = levels, words, ranks, prints

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, tables, first, left = [], [], 0, keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (_hash(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append((first, size))
            tables.append(np.packbits(alone, bitorder="little").view(np.uint64))
            first, left = first + size, left[~alone[at]]
        words = np.concatenate(tables) if tables else np.zeros(0, np.uint64)
        counts = np.bitwise_count(words).astype(np.uint64)
        index = cls(np.array(levels, np.uint64).reshape(-1, 2), words, np.cumsum(counts) - counts, np.zeros(len(keys), np.uint32))
        index.prints[index._place(keys)] = _hash(keys, -1).astype(np.uint32)
        return index

    def _place(self, keys: np.ndarray) -> np.ndarray:
        place, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (first, size) in enumerate(self.levels):
            bit = first + _hash(keys[open_], level) % size
            word, within = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            hit = (self.words[word] >> within) & np.uint64(1) > 0
            below = self.words[word] & ((np.uint64(1) << within) - np.uint64(1))
            place[open_[hit]] = (self.ranks[word] + np.bitwise_count(below))[hit]
            open_ = open_[~hit]
        return place

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, -1 for a key whose fingerprint is not the stored one."""
        place = self._place(keys)
        known = place >= 0
        known[known] = self.prints[place[known]] == _hash(keys[known], -1).astype(np.uint32)
        return np.where(known, place, -1)


def write_shard(number: int, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One shard with the documents ``keys`` in ascending order, of ``counts`` ids each."""
    distinct, first = np.unique(keys, return_index=True)
    index = KeyIndex.build(distinct)
    at = np.zeros(len(distinct), np.uint32)
    at[index.find(distinct)] = first
    ids = ids.astype(np.uint16) if not len(ids) or ids.max() < 1 << 16 else ids.astype(np.uint32)
    head = [MAGIC, number, len(keys), len(distinct), len(ids), ids.itemsize, len(index.words), len(index.levels), 0, 0]
    sections = (np.array(head, np.uint64), index.levels, index.words, index.ranks, index.prints, at, keys, np.cumsum(counts), ids)
    return b"".join(x.tobytes() + bytes(-x.nbytes % 8) for x in sections)


class Shard:
    """A shard read from ``data``; ids are views of it, not copies."""

    def __init__(self, data: bytes, at: int = 0):
        self.at = at

        def take(kind, n: int) -> np.ndarray:
            found = np.frombuffer(data, kind, n, self.at)
            self.at += found.nbytes + -found.nbytes % 8
            return found

        magic, self.number, docs, distinct, ids, width, words, levels, _, _ = take(np.uint64, 10).tolist()
        if magic != MAGIC:
            raise ValueError("not a token shard")
        self.index = KeyIndex(take(np.uint64, 2 * levels).reshape(-1, 2), take(np.uint64, words), take(np.uint64, words), take(np.uint32, distinct))
        self.first, self.keys, self.ends = take(np.uint32, distinct), take(np.int64, docs), take(np.int64, docs)
        self.ids = take(np.uint16 if width == 2 else np.uint32, ids)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's first document, -1 if the shard does not hold it."""
        place = self.index.find(keys)
        return np.where(place >= 0, self.first[place].astype(np.int64) if len(self.first) else -1, -1)

    def span(self, doc: int) -> tuple[int, int]:
        """Where the ids of a document begin and end."""
        return int(self.ends[doc - 1]) if doc else 0, int(self.ends[doc])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode all ``docs`` and write their ids as shard files below ``path``, in ascending order of ``doc_id``.

    ``doc_id`` must be an integer column. Null texts count as empty; rows
    without a ``doc_id`` come first, under a key of their own; repeated ids
    follow each other. Other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 20, [], 0

        def shard() -> pa.RecordBatch:
            keys, counts, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.record_batch({"shard": pa.array([write_shard(number, keys, counts, ids)], pa.binary())})

        for batch in batches:
            for a, b in slices(batch["text"]):
                ids, counts = with_end(*encode(batch["text"][a:b], vocabulary), end_id)
                held.append((batch["doc_id"][a:b].to_numpy(), counts, ids.astype(np.uint32)))
                size += len(ids)
                if size >= SHARD_IDS:
                    yield shard()
                    number, held, size = number + 1, [], 0
        if held:
            yield shard()

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_KEY))).alias("doc_id"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = keyed.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(build, "shard binary")
    shards.select(F.col("shard").cast("string")).write.text(path)


def read_token_files(spark, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files below ``path``.

    Each document is looked up by its key. ``start`` counts the ids of all
    documents before it, in all files.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                data, at = data.as_buffer(), 0
                while at < len(data):
                    shard = Shard(data, at)
                    at = shard.at + 1
                    docs = shard.find(shard.keys)
                    docs += np.arange(len(docs)) - np.searchsorted(shard.keys, shard.keys)
                    spans = [shard.span(i) for i in docs.tolist()]
                    start = np.array([a for a, _ in spans], np.int64)
                    crc = [zlib.crc32(shard.ids[a:b].astype("<u4")) for a, b in spans]
                    yield pa.record_batch(
                        {
                            "shard": np.full(len(docs), shard.number, np.int64),
                            "doc_id": pa.array(shard.keys, mask=shard.keys == NO_KEY),
                            "start": start,
                            "n_tokens": np.array([b for _, b in spans], np.int64) - start,
                            "ids_crc32": np.array(crc, np.int64),
                        }
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(look_up, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    found = materialize(found, "token-files-documents")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = sizes.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return found.join(materialize(before, "token-files-shards"), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def shard_table(spark, path: str) -> DataFrame:
    """Where keys are: ``file``, ``at`` (the shard's first byte), ``first_key`` and ``last_key`` of every shard below ``path``.

    Reads all files once. Keep the result as a table; ``fetch_documents`` then
    opens only the files that may hold what it is asked for.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                data, at = data.as_buffer(), 0
                while at < len(data):
                    shard = Shard(data, at)
                    yield pa.record_batch({
                        "file": [file], "at": pa.array([at], pa.int64()), "first_key": shard.keys[:1], "last_key": shard.keys[-1:]})
                    at = shard.at + 1

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(of, "file string, at long, first_key long, last_key long")


def fetch_documents(shards: DataFrame, keys: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents with these ``keys``, from the files that ``shards`` names for them.

    Keys that no file holds are absent. Documents that share a key all come back.
    """
    wanted = np.unique(np.array(keys, np.int64))
    holds = F.exists(F.lit(wanted.tolist()).cast("array<bigint>"), lambda key: key.between(F.col("first_key"), F.col("last_key")))
    places: dict[str, list[int]] = {}
    for x in shards.where(holds).select("file", "at").collect():
        places.setdefault(x["file"], []).append(x["at"])
    spark, schema = shards.sparkSession, "doc_id long, ids array<long>"
    if not places:
        return spark.createDataFrame([], schema)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                for at in places[file]:
                    shard = Shard(data.as_buffer(), at)
                    for key, doc in zip(wanted.tolist(), shard.find(wanted).tolist(), strict=True):
                        while 0 <= doc < len(shard.keys) and shard.keys[doc] == key:
                            a, b = shard.span(doc)
                            ids = pa.array([shard.ids[a:b].astype(np.int64)], pa.list_(pa.int64()))
                            yield pa.record_batch({"doc_id": pa.array([key], pa.int64()), "ids": ids})
                            doc += 1

    files = spark.read.format("binaryFile").load(sorted(places)).select("path", "content")
    return files.mapInArrow(look_up, schema)


def encoded_documents(spark, folder: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and read every document back by its key."""
    path = run_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, default_vocabulary())
    return read_token_files(spark, path)
