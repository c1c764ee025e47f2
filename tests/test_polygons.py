"""Polygon area, centroid, point distance and generated ids on hand-made shapes."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tidemark.operators import polygons

R = 6378137.0


def merc(lon, lat):
    return R * math.radians(lon), R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def box(w, s, e, n, clockwise=False, closed=True):
    ring = [[w, s], [e, s], [e, n], [w, n]]
    if clockwise:
        ring = ring[::-1]
    return ring + [ring[0]] if closed else ring


SCHEMA = ("feature_no BIGINT, layer STRING, feature_index BIGINT, geom_type STRING, "
          "coordinates ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>, properties STRUCT<Shape_STArea: DOUBLE, survey_year: BIGINT, label: STRING>")


def test_area_centroid_with_hole_and_parts(spark):
    outer = box(-123.0, 48.0, -122.9, 48.1)
    hole = box(-122.98, 48.02, -122.96, 48.04, clockwise=False)  # same winding as the shell on purpose
    other = box(-122.0, 49.0, -121.99, 49.01, clockwise=True, closed=False)
    rows = [
        (1, "a", 0, "Polygon", [[outer, hole]], (None, 2020, None)),
        (2, "a", 1, "MultiPolygon", [[outer], [other]], (None, 2020, None)),
        (3, "b", 0, "Polygon", [[[[-123.0, 48.0]]]], (5000.0, 2020, None)),
        (4, "b", 1, "Polygon", None, (None, 2020, None)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.feature_no: r for r in polygons.polygon_centroid_area(df).collect()}
    (x0, y0), (x1, y1) = merc(-123.0, 48.0), merc(-122.9, 48.1)
    (hx0, hy0), (hx1, hy1) = merc(-122.98, 48.02), merc(-122.96, 48.04)
    a_outer, a_hole = (x1 - x0) * (y1 - y0), (hx1 - hx0) * (hy1 - hy0)
    assert math.isclose(got[1].mercator_area_m2, a_outer - a_hole, rel_tol=1e-9)
    cx = ((x0 + x1) / 2 * a_outer - (hx0 + hx1) / 2 * a_hole) / (a_outer - a_hole)
    assert math.isclose(math.radians(got[1].longitude) * R, cx, rel_tol=1e-9)
    (ox0, oy0), (ox1, oy1) = merc(-122.0, 49.0), merc(-121.99, 49.01)
    assert math.isclose(got[2].mercator_area_m2, a_outer + (ox1 - ox0) * (oy1 - oy0), rel_tol=1e-9)
    assert got[3].mercator_area_m2 == 0 and got[3].latitude is None
    assert 4 not in got
    # Layer 'a' has no Shape_STArea, so hectares come from the projection; layer 'b' has one.
    assert math.isclose(got[1].habitat_area_ha, (a_outer - a_hole) / 1e4, rel_tol=1e-9)
    assert got[3].habitat_area_ha == 0.5


def test_point_distance_inside_hole_and_outside(spark):
    outer = box(-123.0, 48.0, -122.9, 48.1)
    hole = box(-122.98, 48.02, -122.96, 48.04)
    polys = spark.createDataFrame([(1, [[outer, hole]], "mud/sand")],
                                  "poly_id BIGINT, coordinates ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>, payload STRING")
    pts = {10: merc(-122.95, 48.05), 11: merc(-122.97, 48.03), 12: merc(-122.85, 48.05)}
    pdf = spark.createDataFrame([(k, x, y) for k, (x, y) in pts.items()], "pid BIGINT, px DOUBLE, py DOUBLE")
    got = {r.pid: r.distance_m for r in polygons.nearest_polygon(pdf, polys).collect()}
    assert got[10] == 0.0
    hx1 = merc(-122.96, 48.03)[0]
    assert math.isclose(got[11], hx1 - pts[11][0], rel_tol=1e-6)
    assert math.isclose(got[12], pts[12][0] - merc(-122.9, 48.05)[0], rel_tol=1e-6)


def test_ids_pad_to_three_digits(spark):
    df = spark.createDataFrame([(1,), (999,), (1000,)], "n BIGINT")
    got = [r.i for r in df.select(polygons.site_ids(F.col("n")).alias("i")).orderBy("n").collect()]
    assert got == ["CRD-EEL-001", "CRD-EEL-999", "CRD-EEL-1000"]


def test_recode(spark):
    df = spark.createDataFrame([("mud/sand",), ("Mud/Sand",), ("gravelly mud/san",), ("vegetation",),
                                ("gravelly sand",), ("no survey",), (None,)], "c STRING")
    got = [r.s for r in df.select(polygons.recode_sediment(F.col("c")).alias("s")).collect()]
    assert got == ["mud_sand", "unknown", "mud_sand", "organic", "sand", "unknown", "unknown"]


def test_dense_ordinal_equals_sorted_rank(spark):
    import random

    rnd = random.Random(4)
    keys = [(rnd.choice("abc"), rnd.randint(0, 10**6), i) for i in range(5000)]
    df = spark.createDataFrame(keys, "layer STRING, idx BIGINT, fno BIGINT").repartition(7)
    got = {r.fno: r.ordinal for r in polygons.dense_ordinal(df, ["layer", "idx", "fno"]).collect()}
    want = {k[2]: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_points_meet_few_edges_of_a_huge_polygon(spark):
    # A ring with a round hole, of 60,000 vertices in all; its radii are 50 and 20 km.
    def circle(radius, n):
        return [[radius * math.cos(2 * math.pi * i / n), radius * math.sin(2 * math.pi * i / n)] for i in range(n)]

    ring = spark.createDataFrame([(7, [[circle(50_000.0, 40_000), circle(20_000.0, 20_000)]])], "poly_id BIGINT, coordinates ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>")
    edges = polygons.polygon_edges(ring, ["poly_id"], project=False).cache()
    rnd = random.Random(4)
    at = [(i, rnd.uniform(-70_000, 70_000), rnd.uniform(-70_000, 70_000)) for i in range(300)]
    points = spark.createDataFrame(at, "pid BIGINT, px DOUBLE, py DOUBLE")
    held = {r.pid for r in polygons.containing_polygons(points, edges).collect()}
    assert held == {i for i, x, y in at if 20_000 < math.hypot(x, y) < 50_000}
    near = {r.pid: r.distance_m for r in polygons.nearest_edges(points, edges).collect()}
    for i, x, y in at:
        assert abs(near[i] - min(abs(math.hypot(x, y) - r) for r in (20_000, 50_000))) < 1
    edges.unpersist()
