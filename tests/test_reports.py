"""Reports over the site table: places with several records, habitat stock, regions after filling and unseen ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.operators import places
from tidemark.plans import jobs, queries


def _km(a, b):
    """Great-circle distance of two (latitude, longitude) pairs."""
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * C.EARTH_RADIUS_KM * math.asin(math.sqrt(h))


def _expected_places(rows, km):
    """Brute force: compare all pairs and spread the highest record along the links."""
    best = {r[:2]: r[:2] for r in rows}
    names = {r[:2]: (r[2] or "").strip(" ").lower() for r in rows}
    links = [(a[:2], b[:2]) for a in rows for b in rows
             if names[a[:2]] and names[a[:2]] == names[b[:2]] and None not in (*a[3:], *b[3:]) and _km(a[3:], b[3:]) <= km]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if best[a] < best[b]:
                best[a], changed = best[b], True
    groups = {}
    for r, kept in best.items():
        groups.setdefault(kept, []).append(r)
    return {(*r, *kept, len(own), len({x[0] for x in own})) for kept, own in groups.items() for r in own}


def test_places_equal_brute_force(spark, small_dir):
    # Made-up records: a chain, a dense spot, padded and missing names, and missing coordinates.
    rows = [(1, i, " Long Bay" if i % 2 else "long bay ", 49.0 + i * 0.004, -123.0) for i in range(40)]
    rows += [(3, i, "Spot", 50.0 + (i % 7) * 0.0011, -124.0 + (i % 11) * 0.0017) for i in range(80)]
    rows += [(4, 1, None, 50.0, -124.0), (4, 2, "  ", 50.0, -124.0), (4, 3, "Spot", None, -124.0), (4, 4, "SPOT", 50.0, -124.0)]
    made = spark.createDataFrame(rows, "source_rank int, record_no long, site_name string, latitude double, longitude double")
    merged = queries.merged_sites(spark, small_dir).select(*made.columns)
    for df in (made, merged, made.limit(0)):
        got = {tuple(r) for r in places.same_place_records(df).collect()}
        assert got == _expected_places([tuple(r) for r in df.collect()], 0.5)


@pytest.fixture(scope="module")
def donors(spark):
    return spark.createDataFrame([(1, 50.0, -124.0, 200.0, "eelgrass")],
                                 f"record_no long, latitude double, longitude double, {C.TARGET} double, habitat_type string")


def test_stock_is_true_area_times_density(spark, donors):
    # A made-up hundredth of a degree square, once with a stored area and once, reversed, without.
    ring = [[-124.0, 50.0], [-123.99, 50.0], [-123.99, 50.01], [-124.0, 50.01], [-124.0, 50.0]]
    rows = [(1, "a", 0, [[ring]], (5e4,)), (2, "a", 1, [[ring]], (None,)), (3, "b", 0, [[ring[::-1]]], (None,)), (4, "b", 1, None, (None,))]
    habitat = spark.createDataFrame(rows, "feature_no long, layer string, feature_index long, "
                                    "coordinates array<array<array<array<double>>>>, properties struct<Shape_STArea: double>")
    a, b = jobs.habitat_carbon_stock(habitat, donors).orderBy("layer").collect()
    assert (a.n_polygons, a.n_valued, a.area_ha, a.carbon_t) == (2, 1, pytest.approx(5), pytest.approx(10))
    side = math.radians(0.01)
    ground = C.MERCATOR_RADIUS_M**2 * side * (math.sin(math.radians(50.01)) - math.sin(math.radians(50.0))) / 1e4
    assert (b.n_polygons, b.n_valued, b.area_ha) == (1, 1, pytest.approx(ground, rel=1e-4))
    assert b.carbon_t == pytest.approx(b.area_ha * 2)


def test_regions_after_filling(spark):
    rows = [("Salish Sea", 10.0, False, 10.0), ("Salish Sea", 30.0, True, 30.0), ("Salish Sea", None, False, 50.0),
            ("North Coast", None, True, 7.0), ("salish sea", 1.0, False, 1.0), (None, 1.0, False, 1.0)]
    filled = spark.createDataFrame(rows, f"region string, {C.TARGET} double, is_proxy boolean, carbon_density_gCm2_final double")
    got = {r[0]: tuple(r)[1:] for r in jobs.carbon_by_region(filled).collect()}
    assert set(got) == set(C.REGIONS)
    assert got["Salish Sea"] == (3, 1, 1, 1, 10.0, 50.0, 30.0)
    assert got["North Coast"] == (1, 0, 0, 1, None, 7.0, 7.0)
    assert got["Haida Gwaii"] == (0, 0, 0, 0, None, None, None)


def test_own_labels_do_not_change_the_forecast_of_a_region(spark):
    # Made-up sites: fines explain the carbon of both regions.
    sites = spark.range(60).select(
        F.col("id").alias(jobs.KEY), F.when(F.col("id") % 3 == 0, "Salish Sea").otherwise("North Coast").alias("region"),
        (F.col("id") % 10).cast("double").alias("percent_fines"), F.lit(False).alias("is_carbon_gap"),
        ((F.col("id") % 10) * 5.0).alias(C.TARGET))
    by_region = {r.region: r for r in jobs.unseen_region_errors(sites).collect()}
    assert set(by_region) == {"Salish Sea", "North Coast"} and by_region["Salish Sea"].n == 20
    assert all(r.rmse < r.baseline_rmse / 2 and r.r2 > 0.5 for r in by_region.values())
    alone = jobs.unseen_region_errors(sites.where("region = 'Salish Sea'")).first()
    assert tuple(alone) == ("Salish Sea", 20, None, None, None)
