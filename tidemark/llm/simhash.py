"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, key_side, materialize
from tidemark.llm.tokens import slices
from tidemark.operators.components import connected_components

HASH_SEED = 42
#: Shingle digests whose bits are counted at once, which bounds memory for very long texts.
COUNTED_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text; 0 without words.

    Letters A-Z are lower-cased and words are split at ASCII white space. A bit
    is set when more than half of the shingle hashes have it. A text shorter
    than one shingle counts as a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_digest
    digests = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(digests), COUNTED_AT_ONCE):
        ones += np.unpackbits(digests[at : at + COUNTED_AT_ONCE], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``code``, the SimHash as a signed long, of every row; a null text counts as empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                texts = batch["text"][a:b].cast(pa.binary()).to_pylist()
                codes = np.array([simhash(x or b"", shingle_words) for x in texts], np.uint64)
                yield pa.record_batch({"doc_id": batch["doc_id"][a:b], "code": codes.view(np.int64)})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {ids}, code long")


def linked_codes(codes: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct 64-bit ``code`` values at most ``max_distance`` bits apart.

    The fingerprint is cut into eight segments. Within each segment in turn,
    the ball of one flipped bit is enumerated while the other segments stay,
    and every resulting code is a table key. Two codes two bits apart meet at
    the codes between them. All codes at a key lie within two bits of each
    other, so each is linked to the smallest of them alone: a key holds at most
    65 codes and a crowd of near copies never expands into pairs.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return codes.select(F.col("code").alias("a"), F.col("code").alias("b")).where("a <> b")
    flips = "flatten(transform(sequence(0, 7), s -> transform(sequence(0, 7), i -> {} )))"
    if max_distance == 1:
        # Codes one bit apart agree once that bit is cleared; the bit's number keeps the tables apart.
        keys = flips.format("struct(8 * s + i as bit, code & ~shiftleft(1L, 8 * s + i) as rest)")
    else:
        keys = f"array_append({flips.format('code ^ shiftleft(1L, 8 * s + i)')}, code)"
    return (
        codes.select("code", F.explode(F.expr(keys)).alias("key"))
        .selectExpr("code as a", "min(code) over (partition by key) as b")
        .where(f"a <> b and bit_count(a ^ b) <= {max_distance}")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Fingerprints at most ``max_distance`` bits apart are linked;
    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    Equal fingerprints count as one node, so a crowd of copies costs no more
    than one document. Null and empty texts have fingerprint zero and are
    linked like any other. Repeated rows are returned as often as they occur;
    rows without a ``doc_id`` belong to their component but never name it.
    Other columns of ``docs`` are ignored.
    """
    rows = materialize(fingerprints(docs, shingle_words), "simhash")
    codes = rows.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(materialize(linked_codes(codes, max_distance), "simhash-links"))
    codes = codes.join(roots, codes.code == roots.node, "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    codes = materialize(codes, "simhash-roots")
    names = codes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = codes.join(names, "root").select("code", "component_id")
    return rows.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_component(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the smallest ``doc_id`` stays.

    Rows without a ``doc_id`` cannot be told apart and stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    dropped = materialize(found.where("doc_id <> component_id").select("doc_id").distinct(), "simhash-dropped")
    return docs.join(key_side(dropped), "doc_id", "left_anti").select(docs.columns)


def simhash_components(spark, folder: str) -> DataFrame:
    """SimHash components of the whole ``documents`` table, over shingles of three words and two bits."""
    return near_duplicates(documents(spark, folder), shingle_words=3, max_distance=2)
