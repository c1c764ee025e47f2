"""Exact and near duplicates against brute force on small rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from tidemark.llm import exact, simhash
from tidemark.operators import components

SCHEMA = "doc_id long, text string, lang string, fingerprint string, code long, print long"


def rows(texts):
    return [(i, t, "en", "own", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    base = [" ".join(pick.choices(words, k=pick.randint(1, 300))) for _ in range(40)]
    copies = [base[0]] * 30 + [base[1] + "."] + [t.upper() for t in base[:5]]
    edits = [" ".join([*t.split()[:-1], "changed"]) for t in base]
    return [*base, *copies, *edits, None, "", "", "  ", "a", "a b", "x " * 30_000]


def test_golomb_round_trip():
    pick = np.random.default_rng(0)
    for top in (10, 1 << 20, (1 << 63) - 1):
        values = np.unique(pick.integers(0, top, 500).astype(np.uint64))
        k, unary, rest = exact.golomb_encode(values)
        assert (exact.golomb_decode(len(values), k, unary, rest) == values).all()


def test_exact_groups(spark, texts):
    found = exact.exact_groups(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert len(found) == len(texts)
    for x in found:
        own = [i for i, t in enumerate(texts) if (t or "") == (texts[x.doc_id] or "")]
        assert (x.keep_id, x.group_size, x.kept) == (max(own), len(own), x.doc_id == max(own))
        assert x.text_sha256 == hashlib.sha256((texts[x.doc_id] or "").encode()).hexdigest()


def test_one_row_per_text_stays_whole(spark, texts):
    repeated = [*rows(texts), *rows(texts), (None, "only null", None, None, None, None)]
    docs = spark.createDataFrame(repeated, SCHEMA)
    kept = exact.keep_one_per_text(docs)
    assert kept.schema.names == docs.schema.names
    found = kept.collect()
    assert sorted((x.text or "") for x in found) == sorted({(t or "") for t in texts} | {"only null"})
    assert {tuple(x) for x in found} <= {tuple(x) for x in docs.collect()}


def plain_simhash(text, k):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(codes, distance):
    """Smallest index that each index reaches over codes at most ``distance`` bits apart."""
    low = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= distance and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_simhash_components(spark, texts):
    found = {x.doc_id: x for x in simhash.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    codes = [plain_simhash(t, 3) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [found[i].component_id for i in range(len(texts))] == reachable(codes, 2)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_linked_codes_connect_what_brute_force_connects(spark, distance):
    pick = random.Random(distance)
    codes = [pick.getrandbits(64) for _ in range(5)]
    while len(codes) < 60:  # chains and clusters of codes a few bits apart
        codes.append(pick.choice(codes) ^ sum(1 << b for b in {pick.randrange(64) for _ in range(pick.randint(1, 3))}))
    codes = sorted({c - (1 << 64) if c >> 63 else c for c in codes})
    links = simhash.linked_codes(spark.createDataFrame([(c,) for c in codes], "code long"), distance)
    roots = {x.node: x.root for x in components.connected_components(links).collect()}
    unsigned = [c & (1 << 64) - 1 for c in codes]
    assert [roots.get(c, c) for c in codes] == [codes[i] for i in reachable(unsigned, distance)]


def test_components_of_a_long_chain_and_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    roots = {x.node: x.root for x in components.connected_components(chain).collect()}
    assert roots == {i: 0 for i in range(201)} | {500: 500, 501: 500}
    assert components.connected_components(chain.limit(0)).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact.exact_groups(empty).count() == 0
    assert exact.keep_one_per_text(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_per_component(empty).count() == 0


def test_one_document_per_component_stays(spark, texts):
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    kept = sorted(x.doc_id for x in simhash.keep_one_per_component(docs).collect())
    assert kept == sorted(set(reachable([plain_simhash(t, 3) for t in texts], 2)))


def test_texts_without_ids_keep_their_other_columns(spark):
    rows = [(None, "same", "en"), (None, "same", "en"), (None, "both", "en"), (3, "both", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(x) for x in exact.keep_one_per_text(docs).collect()} == {(None, "same", "en"), (3, "both", "de")}
