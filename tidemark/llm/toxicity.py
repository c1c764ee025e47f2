"""Toxic documents by compression distance to toxic and to ordinary text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, materialize
from tidemark.llm.tokens import slices

#: About so many labelled documents are used for learning.
SAMPLE_DOCUMENTS = 16_000
DICTIONARY_BYTES = 1 << 16
#: Stands before each window and ends each dictionary, so that even a short window is worth compressing.
CARRIER = b"0123456789:;<=>?@[]^_{|}~#%&+*-/" * 2
#: Windows of a document that count, from the most toxic down.
TOP = 3
#: Log odds of being toxic when no toxic document is known.
UNTAUGHT = -5.0
#: Longer runs of letters are not words and say nothing.
_LONGEST_WORD = 40
_REMEMBERED = 1 << 19


@dataclass
class ToxicityModel:
    """Two dictionaries, the evidence of each pair of compressed lengths, and the weights of the top windows."""

    toxic: bytes
    ordinary: bytes
    evidence: dict[tuple[int, int, int], float]
    weights: np.ndarray

    def __post_init__(self):
        self._known: dict[str, float] = {}
        self._compressors = None

    def __getstate__(self):
        return self.toxic, self.ordinary, self.evidence, self.weights

    def __setstate__(self, state):
        self.toxic, self.ordinary, self.evidence, self.weights = state
        self.__post_init__()

    def lengths(self, word: str) -> tuple[int, int, int]:
        """The window's own length and its compressed lengths with the toxic and the ordinary dictionary."""
        if self._compressors is None:
            how = zstandard.ZstdCompressionParameters.from_level(
                12, write_content_size=False, write_dict_id=False, min_match=4, window_log=18, strategy=zstandard.STRATEGY_BTLAZY2
            )
            raw = zstandard.DICT_TYPE_RAWCONTENT
            self._compressors = [
                zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(x, dict_type=raw), compression_params=how).compress
                for x in (self.toxic, self.ordinary)
            ]
        window = _window(word)
        toxic, ordinary = (len(f(CARRIER + window)) for f in self._compressors)
        return len(window), toxic, ordinary

    def word_evidence(self, words: list[str]) -> np.ndarray:
        """Log odds that a document with the word is toxic."""
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.evidence.get(self.lengths(word), 0.0) if len(word) <= _LONGEST_WORD else 0.0
        return np.array([known[x] for x in words])

    def scores(self, top: np.ndarray) -> np.ndarray:
        """Probability of being toxic, from the ``TOP`` strongest windows of each document."""
        return 1 / (1 + np.exp(-np.column_stack([top, np.ones(len(top))]) @ self.weights))


def _window(word: str) -> bytes:
    """A word with its borders, twice, so that knowing it saves more than a match costs."""
    return f" {word} {word} ".encode()


def _words(texts: pa.Array) -> pa.Array:
    """Lower-case words of letters for each text."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+", " ")
    return pc.utf8_split_whitespace(letters)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch["text"]):
            sets = [sorted(w for w in set(x) if 0 < len(w) <= _LONGEST_WORD) for x in _words(batch["text"][a:b]).to_pylist()]
            yield pa.record_batch({"words": pa.array(sets, pa.list_(pa.string())), "toxic": batch["toxic"][a:b]})


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from the texts of about ``sample`` rows of ``labels`` (``doc_id``, ``toxic``), chosen by a hash.

    One half of them supplies the dictionaries: words that mark toxic documents,
    and all other repeated words. The other half calibrates what a pair of
    compressed lengths means, and how the strongest windows of a document add
    up. Copies of a document count once. Without a toxic document among them all
    texts score close to 0.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = materialize(known, "toxicity-labels")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # the sample size bounds the broadcast, and texts are not shuffled
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    found = rows.mapInArrow(_word_sets, "words array<string>, toxic int").toArrow()
    sets = dict(sorted((tuple(x), y) for x, y in zip(found["words"].to_pylist(), found["toxic"].to_pylist(), strict=True)))
    return _fit(list(sets), np.array(list(sets.values()), bool))


def _fit(sets: list[tuple[str, ...]], toxic: np.ndarray) -> ToxicityModel:
    marks, others = Counter(), Counter()
    for words, bad in zip(sets[::2], toxic[::2], strict=True):
        (marks if bad else others).update(words)
    n_bad, n_good = toxic[::2].sum() + 1, (~toxic[::2]).sum() + 1

    def odds(word: str) -> float:
        return (marks[word] + 0.5) / n_bad / ((others[word] + 0.5) / n_good)

    telling = {w for w, n in marks.items() if n >= 3 and odds(w) > 4.5}
    plain = sorted((w for w, n in others.items() if n >= 2 and w not in telling), key=lambda w: (others[w], w))
    filled = [b"".join(map(_window, x))[-DICTIONARY_BYTES:] + CARRIER for x in (sorted(telling, key=lambda w: (marks[w], w)), plain)]
    model = ToxicityModel(*filled, {}, np.append(np.zeros(TOP), UNTAUGHT))
    if not toxic.any():
        return model

    bad_cells, good_cells, cells = Counter(), Counter(), {}
    for words, bad in zip(sets[1::2], toxic[1::2], strict=True):
        for word in words:
            if word not in cells:
                cells[word] = model.lengths(word)
        (bad_cells if bad else good_cells).update({cells[x] for x in words})
    n_bad, n_good = toxic[1::2].sum() + 1, (~toxic[1::2]).sum() + 1
    model.evidence = {
        c: float(np.log((bad_cells[c] + 0.1) / n_bad) - np.log((good_cells[c] + 1) / n_good)) for c in bad_cells
    }
    top = np.array([_strongest(np.array([model.evidence.get(cells[x], 0.0) for x in words])) for words in sets[1::2]])
    model.weights = _logistic(top.reshape(-1, TOP), toxic[1::2])
    return model


def _strongest(evidence: np.ndarray) -> np.ndarray:
    return np.sort(np.append(evidence, np.zeros(TOP)))[::-1][:TOP]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps, the last weight being the constant."""
    x, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row; null and empty texts score like texts without any sign."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                split = _words(batch["text"][a:b])
                words = split.flatten().dictionary_encode()
                each = held.value.word_evidence(words.dictionary.to_pylist())
                at, ends = words.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy())
                starts = np.concatenate(([0], ends[:-1]))
                top = np.array([_strongest(each[np.unique(at[i:j])]) for i, j in zip(starts, ends, strict=True)])
                yield pa.record_batch({"doc_id": batch["doc_id"][a:b], "score": held.value.scores(top)})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {ids}, score double")


def held_out() -> Column:
    """Whether a row is kept from learning: a quarter of all, by the checksum of its ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxic_documents(spark, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from its labelled rows that are not held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
