"""Token ids, packing and token files against the tokenizer itself."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing, token_files
from tidemark.llm.tokens import default_vocabulary, encode

TEXTS = [
    "", "a", None, "  x  y ", "é café, DON'T don'ts 12ab 3.5", "İstanbul ΣΑΣ A\x1cB", "<|endoftext|> hi <|ENDOFTEXT|>",
    "क़x ​ 　 \u0085z", "\n\n", "a" * 5000, "!'s '' 's", "It's 1,000.50; \"quoted\" (text)... 中文字 ok", "word " * 5000,
]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return [tokenizer.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_encoding_equals_the_tokenizer(expected):
    ids, counts = encode(pa.array(TEXTS), default_vocabulary())
    assert counts.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_covers_every_document_without_gaps(spark, expected):
    docs = spark.createDataFrame([(i, t, 5, 6) for i, t in enumerate(TEXTS)], "doc_id long, text string, length long, piece int")
    found = packing.pack(docs, default_vocabulary(), capacity=64).collect()
    for i, ids in enumerate(expected):
        ids = [*ids, 0]
        pieces = sorted((x.piece, x.start, x.length, x.ids_crc32) for x in found if x.doc_id == i)
        assert pieces == [(n, a, len(ids[a : a + 64]), checksum(ids[a : a + 64])) for n, a in enumerate(range(0, len(ids), 64))]
    sequences = {}
    for x in found:
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-sum(x.length for x in found) // 64) + 2


def test_configurations_pack_every_length_near_the_bound():
    pick = np.random.default_rng(3)
    counts = np.bincount(np.minimum(256, pick.geometric(0.02, 20_000)), minlength=257)
    used, sequences = np.zeros(257, int), 0
    for copies, lengths, taken in packing.configurations(counts, 256):
        assert copies > 0 and lengths @ taken <= 256
        used[lengths] += copies * taken
        sequences += copies
    assert (used == counts).all()
    assert sequences <= 1.01 * counts @ np.arange(257) / 256 + 1


def test_price_finds_the_best_filling():
    lengths, values = np.array([3, 5, 7]), np.array([3.0, 5.5, 7.1])
    best = max(a * 3.0 + b * 5.5 + c * 7.1 for a in range(7) for b in range(5) for c in range(3) if 3 * a + 5 * b + 7 * c <= 20)
    taken = packing.price(values, lengths, 20)
    assert taken @ lengths <= 20 and taken @ values == pytest.approx(best)


def test_key_index_is_minimal_perfect_and_rejects_others():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, 5000))
    index = token_files.KeyIndex.build(keys)
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    assert (index.find(keys + 1) >= 0).sum() <= 2 + (np.isin(keys + 1, keys)).sum()
    assert len(token_files.KeyIndex.build(keys[:0]).find(keys[:0])) == 0


def test_token_files_round_trip(spark, tmp_path, expected):
    rows = [(i * 7 - 20, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (1, "again"), (1, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "files"), default_vocabulary())
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    ids = [x.doc_id for x in found]
    assert ids == [None, *sorted(x for x, _ in rows if x is not None)]
    assert [x.start for x in found] == np.cumsum([0, *[x.n_tokens for x in found]])[:-1].tolist()
    own = {i * 7 - 20: x for i, x in enumerate(expected)}
    for x in found:
        if x.doc_id in own and x.doc_id != 1:
            assert (x.n_tokens, x.ids_crc32) == (len(own[x.doc_id]) + 1, checksum([*own[x.doc_id], 2]))


def test_documents_are_fetched_from_their_own_files(spark, tmp_path, expected):
    rows = [(i * 7 - 20, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (8, "again")]
    path = str(tmp_path / "keyed")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, default_vocabulary())
    shards = token_files.shard_table(spark, path).collect()
    assert len({x.file for x in shards}) > 2
    found = token_files.fetch_documents(token_files.shard_table(spark, path), [-20, 8, 9, 8, 10**12]).collect()
    again = Tokenizer.from_file(default_vocabulary()).encode("again", add_special_tokens=False).ids
    assert sorted((x.doc_id, x.ids) for x in found) == sorted([(-20, [*expected[0], 2]), (8, [*expected[4], 2]), (8, [*again, 2])])
    # The table of one shard is enough to find its documents, and no others.
    one = next(x for x in shards if x.first_key <= 1 <= x.last_key)
    table = spark.createDataFrame([one])
    assert [x.ids for x in token_files.fetch_documents(table, [1]).collect()] == [[*expected[3], 2]]
    assert token_files.fetch_documents(table, [10**12]).count() == 0


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, default_vocabulary()).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "none"), default_vocabulary())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
