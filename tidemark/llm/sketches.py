"""Document fingerprints: all shingle hashes below a fixed fraction of their range, and the smallest in any case."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tidemark.llm.tokens import slices

SHINGLE_WORDS = 5
#: One in so many shingle hashes is retained, besides the smallest of each text.
SCALE = 4
#: Bytes of a retained hash.
_WIDTH = 6
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every shingle of ``texts``, by lower-case words between white space.

    Each distinct word is hashed once and shingles are mixed from their words'
    hashes. A text with fewer words than a shingle has is one shingle.
    """
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
    words = split.flatten().dictionary_encode()
    names = words.dictionary.cast(pa.binary()).to_pylist()
    each = np.array([xxhash.xxh64_intdigest(x) if x else 0 for x in names], np.uint64)[words.indices.to_numpy()]
    row = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(row))
    mixed = np.zeros(len(each), np.uint64)
    for k in range(min(shingle_words, len(each))):
        mixed[: len(each) - k] = np.where(
            left[: len(each) - k] > k, (mixed[: len(each) - k] ^ each[k:]) * _FACTOR + np.uint64(k), mixed[: len(each) - k]
        )
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FACTOR
    first = np.repeat(np.cumsum(sizes) - sizes, sizes) == np.arange(len(row))
    whole = ((left >= shingle_words) | first) & (each != 0)
    return row[whole], (mixed ^ (mixed >> np.uint64(29)))[whole]


def sketch(texts: pa.Array, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> list[np.ndarray]:
    """The sorted distinct retained hashes of each text; none only for texts without words."""
    row, hashes = shingle_hashes(texts, shingle_words)
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.repeat(np.minimum.reduceat(hashes, begins), np.diff(begins, append=len(row)))
    kept = (hashes < np.uint64((1 << 64) // scale)) | (hashes == least)
    row, hashes = row[kept], hashes[kept] >> np.uint64(64 - 8 * _WIDTH)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    row, hashes = row[new], hashes[new]
    return np.split(hashes, np.searchsorted(row, np.arange(1, len(texts)))) if len(texts) else []


def to_text(hashes: np.ndarray) -> str:
    """A sketch as text: eight characters for each hash. Texts of the same length can be merged as sets."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _WIDTH :].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The hashes that ``to_text`` wrote."""
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, _WIDTH)
    return np.pad(raw, ((0, 0), (8 - _WIDTH, 0))).view(">u8").ravel().astype(np.uint64)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of two documents; 1 for two empty sketches."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray, scale: int = SCALE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` holds, however unequal their sizes; 1 for an empty ``a``.

    Not a number if ``a`` retained only its smallest hash, from above the
    fraction, and ``b`` has a smaller one: then ``b`` would not have retained it.
    """
    if len(a) and len(b) and b[0] < a[0] and a[0] >= (1 << 8 * _WIDTH) // scale:
        return float("nan")
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def fingerprint_columns(
    docs: DataFrame, texts: dict[str, str], likeness: dict[str, tuple[str, str]], scale: int = SCALE
) -> DataFrame:
    """Add fingerprints of several text columns, and how alike they are.

    ``texts`` maps each new fingerprint column to the text column it reads,
    which is dropped; ``likeness`` maps a new column to the two fingerprints it
    compares. A name that begins with an underscore is used but not returned.
    Only texts without words (null, empty, white space) have the empty fingerprint. Rows are neither moved nor
    merged, so repeated rows and any number of other columns are fine.
    """
    shown = [c for c in texts if not c.startswith("_")]
    kept = [c for c in docs.columns if c not in texts.values()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch[next(iter(texts.values()))]):
                own = batch.slice(a, b - a)
                found = {c: sketch(own[text], scale=scale) for c, text in texts.items()}
                columns = {c: own[c] for c in kept} | {c: pa.array(map(to_text, found[c]), pa.string()) for c in shown}
                for c, (x, y) in likeness.items():
                    columns[c] = pa.array(map(resemblance, found[x], found[y]), pa.float64())
                yield pa.record_batch(columns)

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    fields += [f"`{c}` string" for c in shown] + [f"`{c}` double" for c in likeness]
    return docs.mapInArrow(add, ", ".join(fields))
