"""Polygon queries on the landed layers equal a direct per-feature computation."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq

from tidemark.plans import queries

R = 6378137.0


def merc(v):
    return R * math.radians(v[0]), R * math.log(math.tan(math.pi / 4 + math.radians(v[1]) / 2))


def ring_sums(ring, ox, oy):
    a2 = mx = my = 0.0
    n = len(ring)
    for i in range(n):
        ax, ay = ring[i][0] - ox, ring[i][1] - oy
        bx, by = ring[(i + 1) % n][0] - ox, ring[(i + 1) % n][1] - oy
        c = ax * by - bx * ay
        a2, mx, my = a2 + c, mx + (ax + bx) * c, my + (ay + by) * c
    return a2, mx, my


def area_centroid(coords):
    parts = [[[merc(v) for v in ring] for ring in part] for part in coords]
    verts = [v for p in parts for r in p for v in r]
    if not verts:
        return 0.0, None, None
    ox, oy = verts[0]
    A = MX = MY = 0.0
    for p in parts:
        for i, ring in enumerate(p):
            a2, mx, my = ring_sums(ring, ox, oy)
            s = (1.0 if i == 0 else -1.0) * (0 if a2 == 0 else math.copysign(1.0, a2))
            A, MX, MY = A + s * a2 / 2, MX + s * mx / 6, MY + s * my / 6
    if A == 0:
        return A, None, None
    return A, ox + MX / A, oy + MY / A


def inside(ring, px, py):
    odd = False
    n = len(ring)
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
            odd = not odd
    return odd


def seg(px, py, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - a[0]) * dx + (py - a[1]) * dy) / l2))
    return math.hypot(a[0] + t * dx - px, a[1] + t * dy - py)


def poly_distance(coords, px, py):
    parts = [[[merc(v) for v in ring] for ring in part] for part in coords]
    for p in parts:
        if p and inside(p[0], px, py) and not any(inside(h, px, py) for h in p[1:]):
            return 0.0
    return min(seg(px, py, r[i], r[(i + 1) % len(r)]) for p in parts for r in p for i in range(len(r)))


def test_centroid_area_and_nearest_sediment(spark, small_dir):
    hab = pq.read_table(os.path.join(small_dir, "habitat_polygons.parquet")).to_pylist()
    sed = pq.read_table(os.path.join(small_dir, "sediment_polygons.parquet")).to_pylist()
    got = {r.feature_no: r for r in queries.polygon_centroid_area(spark, small_dir).collect()}
    want = {h["feature_no"]: area_centroid(h["coordinates"]) for h in hab if h["coordinates"] is not None}
    assert set(got) == set(want)
    for k, (a, cx, cy) in want.items():
        assert math.isclose(got[k].mercator_area_m2, a, rel_tol=1e-9, abs_tol=1e-6)
        if cx is not None:
            assert math.isclose(R * math.radians(got[k].longitude), cx, rel_tol=1e-9)
    near = {r.feature_no: r for r in queries.nearest_sediment_polygon(spark, small_dir).collect()}
    cands = [s for s in sed if s["coordinates"] is not None]
    for k, (a, cx, cy) in want.items():
        if cx is None:
            assert k not in near
            continue
        lat = math.degrees(2 * math.atan(math.exp(cy / R)) - math.pi / 2)
        px, py = merc([math.degrees(cx / R), lat])
        best = min((poly_distance(s["coordinates"], px, py), s["feature_no"]) for s in cands)
        assert near[k].sediment_feature_no == best[1]
        assert math.isclose(near[k].distance_m, best[0], rel_tol=1e-6, abs_tol=1e-3)


def _box(w, s, e, n):
    return [[w, s], [e, s], [e, n], [w, n], [w, s]]


def test_nearest_polygon_with_huge_polygon_and_dense_small_ones(spark):
    import random

    from tidemark.operators.polygons import nearest_polygon

    rnd = random.Random(7)
    # One polygon ten degrees across with a one-degree hole, and a cluster of tiny boxes in the hole.
    polys = [(1, [[_box(-130.0, 45.0, -120.0, 55.0), _box(-126.0, 50.0, -125.0, 51.0)]], "big")]
    for k in range(60):
        w, s = -125.6 + rnd.uniform(0, 0.1), 50.4 + rnd.uniform(0, 0.1)
        polys.append((100 + k, [[_box(w, s, w + 0.001, s + 0.001)]], f"tiny{k}"))
    pts = [(-125.55 + rnd.uniform(0, 0.05), 50.45 + rnd.uniform(0, 0.05)) for _ in range(25)]
    pts += [(-128.0, 47.0), (-125.5, 50.9), (-125.99, 50.01), (-100.0, 40.0), (-140.0, 60.0)]
    pts.append((polys[5][1][0][0][0][0] + 0.0005, polys[5][1][0][0][0][1] + 0.0005))  # inside a tiny box
    schema = "poly_id BIGINT, coordinates ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>, payload STRING"
    pdf = spark.createDataFrame(polys, schema)
    xy = [(i, *merc([lon, lat])) for i, (lon, lat) in enumerate(pts)]
    points = spark.createDataFrame(xy, "pid BIGINT, px DOUBLE, py DOUBLE")
    got = {r.pid: (r.poly_id, r.distance_m) for r in nearest_polygon(points, pdf).collect()}
    assert set(got) == {i for i, _, _ in xy}
    for i, px, py in xy:
        best = min((poly_distance(c, px, py), pid) for pid, c, _ in polys)
        assert got[i][0] == best[1], (i, got[i], best)
        assert math.isclose(got[i][1], best[0], rel_tol=1e-6, abs_tol=1e-3)
