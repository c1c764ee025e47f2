"""Exact duplicates by an exchange of Golomb-coded fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, key_side, materialize

#: Fingerprints have this many bits more than the row count needs: one text in 2**10 is a false suspect.
SPARE_BITS = 10
#: Fingerprints that one owner compares, and that a sender codes at once.
PER_OWNER = 1 << 21


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Rice parameter, unary quotients and packed remainders of the gaps of sorted distinct unsigned values."""
    gaps = np.diff(values, prepend=np.uint64(0))
    k = max(0, int(math.log2(max(1.0, 0.69 * float(values[-1]) / len(values)))))
    ones = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1
    unary = np.zeros(ones[-1] + 1, np.uint8)
    unary[ones] = 1
    rest = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - k :]
    return k, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(n: int, k: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``n`` values that ``golomb_encode`` packed."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    high = (np.diff(ones, prepend=-1) - 1).astype(np.uint64) << np.uint64(k)
    bits = np.zeros((n, 64), np.uint8)
    bits[:, 64 - k :] = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * k).reshape(n, k)
    return np.cumsum(high + np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def _packets(owner_shift: int):
    """Per chunk of a partition and owner: the coded fingerprints and which of them the chunk itself holds twice."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        chunk = TaskContext.get().partitionId() << 20

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            owners = (values >> np.uint64(owner_shift)).astype(np.int64)
            rows = []
            for at in np.split(np.arange(len(values)), np.flatnonzero(np.diff(owners)) + 1):
                k, unary, rest = golomb_encode(values[at])
                twice = np.packbits(counts[at] > 1).tobytes()
                rows.append({"chunk": chunk, "owner": int(owners[at[0]]), "n": len(at), "k": k, "unary": unary, "rest": rest, "twice": twice})
            return pa.RecordBatch.from_pylist(rows)

        for batch in batches:
            held.append(batch["print"].to_numpy().view(np.uint64))
            if sum(map(len, held)) >= PER_OWNER:
                yield flush()
                held, chunk = [], chunk + 1
        if any(map(len, held)):
            yield flush()

    return send


def _own(packets: pa.Table) -> pa.Table:
    """What an owner answers: for each packet a bitmap of the fingerprints that other packets hold too."""
    lists = [golomb_decode(x["n"], x["k"], x["unary"], x["rest"]) for x in packets.to_pylist()]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    maps = [np.packbits(counts[np.searchsorted(values, x)] > 1).tobytes() for x in lists]
    return pa.table({"chunk": packets["chunk"], "owner": packets["owner"], "elsewhere": pa.array(maps, pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Back at the senders: the fingerprints whose bit is set in either bitmap."""
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for x in batch.to_pylist():
            bits = np.frombuffer(x["twice"], np.uint8) | np.frombuffer(x["elsewhere"], np.uint8)
            found.append(golomb_decode(x["n"], x["k"], x["unary"], x["rest"])[np.unpackbits(bits, count=x["n"]) > 0])
        yield pa.record_batch({"print": np.concatenate(found).view(np.int64)})


def suspect_prints(texts: DataFrame) -> tuple[F.Column, DataFrame]:
    """The fingerprint expression over ``text`` and the fingerprints that occur more than once.

    The table holds every repeated text's fingerprint and about one in 2**10 of the others.
    """
    rows = max(2, texts.count())
    bits = min(63, math.ceil(math.log2(rows)) + SPARE_BITS)
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = min(bits, math.ceil(math.log2(max(parts, rows / PER_OWNER))))
    mark = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - bits)
    packets = texts.select(mark.alias("print")).mapInArrow(
        _packets(bits - owners), "chunk long, owner long, n long, k long, unary binary, rest binary, twice binary"
    )
    packets = materialize(packets, "exact-packets")
    answers = (
        packets.drop("twice").groupBy("owner").applyInArrow(_own, "chunk long, owner long, elsewhere binary")
    )
    found = packets.join(answers, ["chunk", "owner"]).mapInArrow(_suspects, "print long").distinct()
    return mark, key_side(materialize(found, "exact-suspects"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the group of identical texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (the group's largest ``doc_id``),
    ``group_size``, ``kept`` and ``text_sha256``. Partitions first exchange
    coded fingerprints; only texts whose fingerprint occurs twice are shuffled
    and compared byte by byte, and copies within a partition are merged before
    that. A null text counts as empty. Rows without a ``doc_id`` belong to a
    group but are kept only if no row of it has one; a row repeated with its
    ``doc_id`` is marked kept each time. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    mark, suspects = suspect_prints(texts)
    groups = (
        texts.withColumn("print", mark)
        .join(suspects, "print", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(materialize(groups, "exact-groups"), "text_sha256", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.when(F.col("group_size").isNull(), True)
            .otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .alias("kept"),
            "text_sha256",
        )
    )


def keep_one_per_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row per distinct text: the one with the largest ``doc_id``.

    All columns are returned as they are. Null and empty texts are equal. Among
    rows that tie, also whole repeated rows, exactly one stays.
    """
    mark, suspects = suspect_prints(docs)
    marked = docs.select(F.struct(docs.columns).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = marked.withColumn("print", mark)
    rest = docs.columns
    rest.remove("text")
    alone = marked.join(suspects, "print", "left_anti").select("row.*")
    one = (
        marked.join(suspects, "print", "left_semi")
        .groupBy("text")
        .agg(
            F.max_by(F.struct(*[F.col("row")[c].alias(c) for c in rest], F.isnull("row.text").alias("no_text")), F.struct("doc_id")).alias("row")
        )
        .select(*[F.expr("if(row.no_text, null, text)").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    )
    return alone.union(one)


def exact_copies(spark, folder: str) -> DataFrame:
    """Groups of identical texts over the whole ``documents`` table."""
    return exact_groups(documents(spark, folder))
