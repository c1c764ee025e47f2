"""Cell-based nearest and radius joins equal brute force, with no Cartesian plan."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.contract import EARTH_RADIUS_KM
from tidemark.operators import nearest
from tidemark.operators.nearest import far_candidates, nearest_neighbour, radius_count


def hav(a, b, c, d, r=EARTH_RADIUS_KM):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    x = min(max(x, 0.0), 1.0)
    return 2 * r * math.atan2(math.sqrt(x), math.sqrt(1 - x))


def _points(seed, n):
    rnd = random.Random(seed)
    pts = [(rnd.uniform(48, 55), rnd.uniform(-132, -123)) for _ in range(n)]
    pts += [(89.9, 10.0), (-89.95, -170.0), (10.0, 179.99), (10.0, -179.99), pts[0], pts[0]]
    return pts


def test_nearest_equals_brute_force(spark):
    rec = _points(1, 60)
    don = _points(2, 40)
    don.append(rec[3])  # a donor exactly at a recipient
    rdf = spark.createDataFrame([(float(a), float(b)) for a, b in rec], "lat DOUBLE, lon DOUBLE")
    ddf = spark.createDataFrame([(i, float(a), float(b), float(i) * 2) for i, (a, b) in enumerate(don)],
                                "did BIGINT, lat DOUBLE, lon DOUBLE, val DOUBLE")
    got = {(r.lat, r.lon): (r.did, r.distance_km) for r in nearest_neighbour(rdf, ddf, "did", ["val"], start_km=1.0).collect()}
    for a, b in set(rec):
        best = min((hav(a, b, c, d), i) for i, (c, d) in enumerate(don))
        assert got[(a, b)][0] == best[1]
        assert math.isclose(got[(a, b)][1], best[0], rel_tol=1e-9, abs_tol=1e-9)


def test_nearest_excluding_own_point(spark):
    pts = [(50.0, -125.0), (50.0, -125.0), (50.1, -125.0), (51.0, -126.0)]
    rdf = spark.createDataFrame([(50.0, -125.0), (51.0, -126.0)], "lat DOUBLE, lon DOUBLE")
    ddf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "did BIGINT, lat DOUBLE, lon DOUBLE")
    got = {(r.lat, r.lon): r.did for r in nearest_neighbour(rdf, ddf, "did", [], exclude_same_point=True).collect()}
    assert got == {(50.0, -125.0): 2, (51.0, -126.0): 2}


def test_far_points_meet_few_donors(spark):
    # Three dense towns of donors, and points in the towns, between them and on the other side of the globe.
    rnd = random.Random(8)
    towns = [(49.0, -123.5), (52.0, -128.0), (54.0, -130.5)]
    don = [(a + rnd.gauss(0, 0.02), b + rnd.gauss(0, 0.02)) for a, b in towns for _ in range(700)]
    rec = [(rnd.uniform(-80, 80), rnd.uniform(-180, 180)) for _ in range(40)] + [(50.5, -125.7), (49.001, -123.5), don[5]]
    rdf = spark.createDataFrame(rec, "lat DOUBLE, lon DOUBLE")
    ddf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(don)], "did BIGINT, lat DOUBLE, lon DOUBLE")
    for own in (False, True):
        got = {(r.lat, r.lon): r.did for r in nearest_neighbour(rdf, ddf, "did", [], exclude_same_point=own).collect()}
        for a, b in rec:
            assert got[(a, b)] == min((hav(a, b, c, d), i) for i, (c, d) in enumerate(don) if not own or (c, d) != (a, b))[1]
    met = far_candidates(rdf, ddf.withColumnsRenamed({"lat": "dlat", "lon": "dlon"}), 1e-5).groupBy("lat", "lon").count()
    assert met.count() == len(rec) and max(r["count"] for r in met.collect()) <= 20


def test_no_donors_gives_no_rows(spark):
    rdf = spark.createDataFrame([(50.0, -125.0)], "lat DOUBLE, lon DOUBLE")
    ddf = spark.createDataFrame([], "did BIGINT, lat DOUBLE, lon DOUBLE")
    assert nearest_neighbour(rdf, ddf, "did", []).count() == 0


def test_radius_count_equals_brute_force(spark):
    rnd = random.Random(5)
    pts = [(rnd.uniform(49, 49.5), rnd.uniform(-124, -123.4)) for _ in range(80)] + [(49.2, -123.7)] * 3 + [(None, -123.0)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "k BIGINT, lat DOUBLE, lon DOUBLE")
    got = {r.k: r.n_within for r in radius_count(df, "k", 15.0, 6371.0088).collect()}
    for i, (a, b) in enumerate(pts):
        if a is None:
            assert got[i] is None
            continue
        want = sum(1 for j, (c, d) in enumerate(pts) if j != i and c is not None and hav(a, b, c, d, 6371.0088) <= 15.0)
        assert got[i] == want


def test_plans_have_no_cartesian_product(spark):
    df = spark.createDataFrame([(i, 49.0 + i / 100, -123.0) for i in range(20)], "k BIGINT, lat DOUBLE, lon DOUBLE")
    plan = radius_count(df, "k", 15.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _brute_counts(pts, radius):
    out = {}
    for i, (a, b) in enumerate(pts):
        if a is None or b is None:
            out[i] = None
            continue
        out[i] = sum(1 for j, (c, d) in enumerate(pts)
                     if j != i and c is not None and d is not None and hav(a, b, c, d, 6371.0088) <= radius)
    return out


@pytest.mark.parametrize("split", [1, 2, 4, 7])
def test_radius_count_dense_cluster_any_split(spark, split):
    rnd = random.Random(11 + split)
    # A tight cluster of distinct locations (counted cell by cell), a ring of points near
    # the radius (compared one by one), repeats and unlocated rows.
    cluster = [(49.3 + rnd.uniform(0, 0.01), -123.5 + rnd.uniform(0, 0.01)) for _ in range(120)]
    ring = [(49.3 + rnd.uniform(-0.2, 0.2), -123.5 + rnd.uniform(-0.3, 0.3)) for _ in range(60)]
    pts = cluster + ring + [(49.305, -123.495)] * 4 + [(None, -123.0), (49.0, None)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "k BIGINT, lat DOUBLE, lon DOUBLE")
    got = {r.k: r.n_within for r in radius_count(df, "k", 15.0, 6371.0088, split=split).collect()}
    assert got == _brute_counts(pts, 15.0)


def test_radius_count_whole_globe(spark):
    pts = [(0.0, 0.0), (0.0, 180.0), (89.0, 10.0), (-89.0, -170.0), (None, 1.0)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "k BIGINT, lat DOUBLE, lon DOUBLE")
    got = {r.k: r.n_within for r in radius_count(df, "k", 25000.0, 6371.0088).collect()}
    assert got == {0: 3, 1: 3, 2: 3, 3: 3, 4: None}


def test_nearest_with_dense_donor_cluster(spark):
    rnd = random.Random(23)
    # A third of the donors bunched within a few hundred metres, the rest spread widely.
    cluster = [(50.0 + rnd.uniform(0, 0.003), -125.0 + rnd.uniform(0, 0.003)) for _ in range(60)]
    spread = _points(4, 120)
    don = cluster + spread
    rec = [(50.0 + rnd.uniform(-0.05, 0.05), -125.0 + rnd.uniform(-0.05, 0.05)) for _ in range(30)] + _points(5, 30)
    rdf = spark.createDataFrame([(float(a), float(b)) for a, b in rec], "lat DOUBLE, lon DOUBLE")
    ddf = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(don)],
                                "did BIGINT, lat DOUBLE, lon DOUBLE")
    got = {(r.lat, r.lon): r.did for r in nearest_neighbour(rdf, ddf, "did", []).collect()}
    assert set(got) == set(rec)
    for a, b in set(rec):
        assert got[(a, b)] == min((hav(a, b, c, d), i) for i, (c, d) in enumerate(don))[1]


_coord = st.tuples(st.floats(49.0, 49.3), st.floats(-123.4, -123.0)) | st.just((None, -123.1))


@settings(max_examples=12, deadline=None)
@given(pts=st.lists(_coord, min_size=1, max_size=40).map(lambda xs: xs + xs[:3]),
       radius=st.sampled_from([0.5, 3.0, 15.0, 40.0]), split=st.integers(1, 6))
def test_radius_count_property(spark, pts, radius, split):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "k BIGINT, lat DOUBLE, lon DOUBLE")
    got = {r.k: r.n_within for r in radius_count(df, "k", radius, 6371.0088, split=split).collect()}
    assert got == _brute_counts(pts, radius)


def test_radius_count_across_poles_date_line_and_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_LOCATIONS_AT_ONCE", 20)
    rnd = random.Random(31)
    areas = [(89.7, 90, -180, 180), (-90, -89.8, -180, 180), (10, 10.2, 179.8, 180.2), (49, 49.3, -123.5, -123.1)]
    pts = [(rnd.uniform(a, b), rnd.uniform(c, d)) for a, b, c, d in areas for _ in range(60)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "k BIGINT, lat DOUBLE, lon DOUBLE")
    got = {r.k: r.n_within for r in radius_count(df, "k", 15.0, 6371.0088).collect()}
    assert got == _brute_counts(pts, 15.0)


def test_radius_count_compares_few_pairs(monkeypatch):
    compared, within = [], nearest._within
    monkeypatch.setattr(nearest, "_within", lambda *a: compared.append(len(a[0])) or within(*a))
    rnd = np.random.default_rng(4)
    lat, lon = rnd.uniform(49, 49.4, 20_000), rnd.uniform(-124, -123.4, 20_000)
    found = nearest._counts_within(lat, lon, np.ones(20_000, "int64"), np.ones(20_000, bool), 15.0, 6371.0088, None)
    assert sum(compared) < 0.1 * found.sum()


def test_radius_count_deals_its_work_whatever_the_size_in_bytes(spark):
    df = spark.createDataFrame([(i, 49.0 + i / 100, -123.0) for i in range(20)], "k BIGINT, lat DOUBLE, lon DOUBLE")
    assert "REPARTITION_BY_NUM" in radius_count(df, "k", 15.0)._jdf.queryExecution().executedPlan().toString()
