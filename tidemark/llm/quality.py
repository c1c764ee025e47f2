"""Document quality by perplexity under a Kneser-Ney model of trusted text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, key_side, materialize
from tidemark.llm.tokens import slices

#: Letters per n-gram. They run across words, so that word order and repetition count.
ORDER = 5
#: Share of trusted documents of a language whose perplexity is accepted.
TRUSTED_SHARE = 0.995
#: One in so many trusted documents sets the threshold instead of teaching the model.
HELD_OUT = 4
#: Held-out documents that a language needs for a threshold of its own.
ENOUGH = 200
#: Model entries that a task holds at once.
SHARD_ENTRIES = 1 << 22
#: Bytes of text that are handled at once inside a task.
_SLICE_BYTES = 4 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of full length, which of them ends at each letter of all ``texts``, and each text's number of letters.

    A text is its words with a break after each. As many breaks stand before it
    as an n-gram can reach back, so none reaches into another text.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(texts, "")))
    lines = pc.binary_join(words, "\n")
    sizes = pc.utf8_length(lines).to_numpy().astype(np.int64)
    lead = "\n" * (ORDER - 1)
    points = np.frombuffer("".join(f"{lead}{x}\n" for x in lines.to_pylist()).encode("utf-32-le"), np.uint32)
    begins = np.cumsum(sizes + ORDER) - sizes - 1
    letters = np.where(sizes > 0, sizes + 1, 0)
    at = np.repeat(begins - (np.cumsum(letters) - letters), letters) + np.arange(letters.sum())
    keys = np.zeros(len(points), np.uint64)
    for back in range(ORDER):
        keys[back:] += (points[: len(points) - back] + np.uint64(1)) * _power(back + 1)
    found = pa.array(keys[at]).dictionary_encode()
    which = found.indices.to_numpy()
    places = np.zeros(len(found.dictionary), np.int64)
    places[which] = at
    return points[places[:, None] + np.arange(1 - ORDER, 1)], which, letters


def _grams(windows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each order: the keys of the n-grams that end the ``windows``, and those of their contexts."""
    grams, contexts = np.zeros((2, len(windows)), np.uint64)
    for order in range(1, ORDER + 1):
        grams = grams + (windows[:, -order] + np.uint64(1)) * _power(order)
        if order > 1:
            contexts = contexts + (windows[:, -order] + np.uint64(1)) * _power(order)
        yield order, _mixed(grams, order).view(np.int64), _mixed(contexts, ORDER + order).view(np.int64)


def _power(order: int) -> np.uint64:
    return np.uint64(pow(int(_FACTOR), order, 1 << 64))


def _mixed(keys: np.ndarray, order: int) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * _FACTOR + np.uint64(order)
    return keys ^ (keys >> np.uint64(29))


def _window_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch["text"], _SLICE_BYTES):
            windows, which, _ = _windows(batch["text"][a:b])
            raw = pa.py_buffer(np.ascontiguousarray(windows, "<u4"))
            names = pa.Array.from_buffers(pa.binary(4 * ORDER), len(windows), [None, raw]).cast(pa.binary())
            yield pa.record_batch({"window": names, "n": np.bincount(which, minlength=len(windows)).astype(np.int64)})


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of all orders that end counted windows, each with its context and the gram without its first letter."""
    for batch in batches:
        windows = np.frombuffer(b"".join(batch["window"].to_pylist()), "<u4").reshape(-1, ORDER)
        suffix = np.zeros(len(windows), np.int64)
        for order, grams, contexts in _grams(windows):
            keys, first, inverse = np.unique(grams, return_index=True, return_inverse=True)
            yield pa.record_batch(
                {
                    "order": np.full(len(keys), order, np.int32),
                    "gram": keys,
                    "context": contexts[first],
                    "suffix": suffix[first],
                    "n": np.bincount(inverse, weights=batch["n"].to_numpy(), minlength=len(keys)).astype(np.int64),
                }
            )
            suffix = grams


def train(trusted: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney model of the letters of all texts in ``trusted``.

    Counts, continuation counts, context totals and lower orders meet in joins
    on the n-gram's key, so the model is built in shards of any number. Returns
    ``gram`` and ``value`` such that a text's log probability is the sum of the
    values of all its n-grams and contexts of all orders, plus that of an
    unknown letter (row with ``gram`` null) for each letter: a higher order adds
    its correction to the order below, and a context its back-off weight.
    """
    windows = trusted.select("text").mapInArrow(_window_counts, "window binary, n long").groupBy("window").agg(F.sum("n").alias("n"))
    kinds = "order int, gram long, context long, suffix long, n long"
    grams = windows.mapInArrow(_gram_counts, kinds).groupBy("order", "gram", "context", "suffix").agg(F.sum("n").alias("n"))
    grams = materialize(grams, "quality-grams")
    wider = grams.groupBy((F.col("order") - 1).alias("order"), F.col("suffix").alias("gram")).agg(F.count("*").alias("wider"))
    used = F.when(F.col("order") == ORDER, F.col("n")).otherwise(F.col("wider"))
    grams = materialize(grams.join(wider, ["order", "gram"], "left").withColumn("n", used).drop("wider"), "quality-counts")

    seen = {(x["order"], x["n"]): x["count"] for x in grams.where("n <= 4").groupBy("order", "n").count().collect()}
    off = F.lit(0.0)
    for order in range(1, ORDER + 1):
        for n, less in enumerate(discounts([seen.get((order, i), 0) for i in (1, 2, 3, 4)]), 1):
            off = F.when((F.col("order") == order) & (F.least("n", F.lit(3)) == n), less).otherwise(off)
    grams = grams.withColumn("off", off)
    contexts = grams.groupBy("order", "context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"))
    letters = grams.where("order = 1").count()
    model = grams.join(contexts, ["order", "context"]).withColumn("own", (F.col("n") - F.col("off")) / F.col("total"))
    model = materialize(model, "quality-shares")
    unknown = model.where("order = 1").select((F.col("rest") / (letters + 1)).alias("p")).limit(1)
    floor = (unknown.first() or {"p": 1.0})["p"]
    below = model.where("order = 1").select("gram", (F.col("own") + floor).alias("p"), F.log((F.col("own") + floor) / floor).alias("value"))
    values = below.select("gram", "value")
    for order in range(2, ORDER + 1):
        lower = below.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
        here = model.where(F.col("order") == order).join(lower, "suffix", "left").fillna(floor, ["lower"])
        p = F.col("own") + F.col("rest") * F.col("lower")
        below = materialize(here.select("gram", p.alias("p"), F.log(p / (F.col("rest") * F.col("lower"))).alias("value")), "quality-order")
        values = values.union(below.select("gram", "value"))
    backs = contexts.where("order > 1").select(F.col("context").alias("gram"), F.log("rest").alias("value"))
    values = values.union(backs).groupBy("gram").agg(F.sum("value").alias("value"))
    top = trusted.sparkSession.createDataFrame([(None, math.log(floor))], "gram long, value double")
    return materialize(values.union(top), "quality-model")


def discounts(seen: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of one, two and more, from how many grams were seen one to four times."""
    one, two, three, four = (max(1, x) for x in seen)
    share = one / (one + 2 * two)
    raw = (1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three)
    return tuple(min(max(x, 0.1), n - 0.05) for n, x in enumerate(raw, 1))


def log_probabilities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``letters`` and ``log_p`` to ``docs``: its words' letters with their breaks, and their log probability.

    The model is applied shard by shard. Each pass adds the values of one
    shard's n-grams and is written before the next begins, so no task holds
    more than about ``SHARD_ENTRIES`` of them.
    """
    unknown = model.where("gram is null").first()["value"]
    known = model.where("gram is not null")
    shards = -(-known.count() // SHARD_ENTRIES) or 1
    scored = docs.withColumns({"letters": F.lit(0).cast("long"), "log_p": F.lit(0.0)})
    held = None
    for shard in range(shards):
        if held:
            scored = materialize(scored, "quality-pass")
            held.unpersist()
        rows = known.where(F.pmod("gram", F.lit(shards)) == shard).toArrow().sort_by("gram")
        held = docs.sparkSession.sparkContext.broadcast(
            (rows["gram"].to_numpy(), rows["value"].to_numpy().astype(np.float32))
        )
        scored = scored.mapInArrow(_adder(held, unknown if shard == 0 else None), scored.schema)
    return scored


def _window_values(windows: np.ndarray, grams: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each window, the sum of the values of the n-grams that end it and of their contexts; ``grams`` is sorted."""
    total = np.zeros(len(windows))
    for _, *both in _grams(windows) if len(grams) else ():
        for keys in both:
            place = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
            total += np.where(grams[place] == keys, values[place], 0)
    return total


def _adder(held, unknown: float | None):
    """Adds a shard's values; the first shard, which knows the unknown letter, also counts letters."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, values = held.value
        for batch in batches:
            for a, b in slices(batch["text"], _SLICE_BYTES):
                own = batch.slice(a, b - a)
                windows, which, letters = _windows(own["text"])
                scores = _window_values(windows, grams, values) + (unknown or 0.0)
                # summed text by text, so that equal texts get equal sums wherever they stand
                log_p = np.bincount(np.repeat(np.arange(len(own)), letters), weights=scores[which], minlength=len(own))
                added = {"letters": letters if unknown is not None else 0 * letters, "log_p": log_p}
                columns = {c: own[c] for c in own.schema.names}
                for c, x in added.items():
                    columns[c] = pc.add(columns[c], pa.array(x, columns[c].type))
                yield pa.RecordBatch.from_arrays(list(columns.values()), schema=own.schema)

    return add


def judge(docs: DataFrame, trusted_ids: DataFrame, trusted_share: float = TRUSTED_SHARE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``keep`` for every row of ``docs``.

    The rows whose ``doc_id`` is in ``trusted_ids`` set the standard. Three in
    four teach the model, and the others, which it hasn't seen, the threshold: a
    document is kept while its perplexity per letter is within what
    ``trusted_share`` of those reach in its language. Languages with fewer than
    ``ENOUGH`` of them go by all of them together if that is more generous. A
    null ``lang`` is a language of its own. Texts without words (null, empty,
    white space) have no perplexity and are rejected. Without any held-out text
    everything with words is kept. Repeated rows are judged alike.
    """
    trusted_ids = key_side(materialize(trusted_ids.select("doc_id").distinct(), "quality-trusted"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    trusted = docs.join(trusted_ids, "doc_id", "left_semi").where(~held_out)
    scored = log_probabilities(docs.select("doc_id", "lang", "text"), train(trusted))
    perplexity = F.when(F.col("letters") > 0, F.exp(-F.col("log_p") / F.col("letters")))
    rows = materialize(scored.select("doc_id", "lang", perplexity.alias("perplexity")), "quality-scores")
    good = rows.where(held_out).join(trusted_ids, "doc_id", "left_semi")
    cut = F.percentile_approx("perplexity", F.lit(float(trusted_share)), F.lit(100_000)).alias("threshold")
    general = good.agg(cut).first()["threshold"]
    general = F.lit(math.inf if general is None else general)
    cuts = good.groupBy(F.coalesce("lang", F.lit("")).alias("_lang")).agg(cut, F.count("perplexity").alias("_n"))
    cuts = materialize(cuts, "quality-thresholds")
    limit = F.when(F.col("_n") >= ENOUGH, F.col("threshold")).otherwise(F.greatest("threshold", general))
    return (
        rows.withColumn("_lang", F.coalesce("lang", F.lit("")))
        .join(cuts, "_lang", "left")
        .select("doc_id", "lang", "perplexity", limit.alias("threshold"))
        .withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))
    )


def keep_good(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps; rows without a ``doc_id`` stay."""
    out = materialize(judge(docs, trusted_ids).where("not keep").select("doc_id").distinct(), "quality-rejected")
    return docs.join(key_side(out), "doc_id", "left_anti").select(docs.columns)


def trusted_labels(spark, folder: str) -> DataFrame:
    """Ids of the documents that people marked as good."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark, folder: str) -> DataFrame:
    """Perplexity and verdict for the whole ``documents`` table, trained on its documents labelled good."""
    return judge(documents(spark, folder), trusted_labels(spark, folder))
