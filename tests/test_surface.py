"""Kriged surfaces and the search for several neighbours against direct computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tidemark.contract import EARTH_RADIUS_KM
from tidemark.operators import surface
from tidemark.plans import queries

SAMPLES = "latitude DOUBLE, longitude DOUBLE, record_no BIGINT, value DOUBLE"
NODES = "latitude DOUBLE, longitude DOUBLE"


def arc(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def direct(node, samples, k=16):
    """Weights from the reduced problem: the last sample's weight is one less the others'."""
    variance = float(np.var([s[3] for s in samples]))
    near = sorted(samples, key=lambda s: (arc(node, s), s[2]))[:k]
    places = [node, *near]
    cov = np.array([[variance if i == j else variance / 2 * math.exp(-arc(a, b) / 10) for j, b in enumerate(places)]
                    for i, a in enumerate(places)])
    n = len(near)
    basis = np.vstack([np.eye(n - 1), -np.ones(n - 1)])
    last = np.eye(n)[-1]
    inner, to_node = cov[1:, 1:], cov[0, 1:]
    free = np.linalg.solve(basis.T @ inner @ basis, basis.T @ (to_node - inner @ last)) if n > 1 else np.zeros(0)
    w = last + basis @ free
    return w @ [s[3] for s in near], math.sqrt(variance - 2 * w @ to_node + w @ inner @ w)


@pytest.mark.parametrize("n", [3, 400])
def test_surface_equals_the_direct_solution(spark, n):
    rnd = random.Random(n)
    samples = [(50 + rnd.gauss(0, 0.2), -125 + rnd.gauss(0, 0.3), i, rnd.uniform(0, 900)) for i in range(n)]
    # A crowded place, where cores are told apart by number alone, and a dense bay.
    samples += [(50.5, -125.5, 1000 + i, rnd.uniform(0, 900)) for i in range(n // 10)]
    samples += [(49 + rnd.gauss(0, 1e-4), -124 + rnd.gauss(0, 1e-4), 2000 + i, rnd.uniform(0, 900)) for i in range(n // 4)]
    nodes = [(50.0, -125.0), (50.5, -125.5), (50.49, -125.5), (49.0, -124.0), (-40.0, 60.0), (50.3, 179.9)]
    nodes += [(50 + rnd.gauss(0, 0.3), -125 + rnd.gauss(0, 0.3)) for _ in range(20)]
    lost = [(None, -125.0, 9001, 5e6), (50.0, None, 9002, 5e6)]
    found = surface.krige(spark.createDataFrame(nodes, NODES), spark.createDataFrame(samples + lost, SAMPLES), ["record_no"]).collect()
    assert sorted((x.latitude, x.longitude) for x in found) == sorted(nodes)
    for x in found:
        assert (x.estimate, x.standard_error) == pytest.approx(direct((x.latitude, x.longitude), samples), rel=1e-7)


def test_surface_without_samples(spark):
    found = surface.krige(spark.createDataFrame([(50.0, -125.0)], NODES), spark.createDataFrame([], SAMPLES), ["record_no"])
    assert [tuple(x) for x in found.collect()] == [(50.0, -125.0, None, None)]


def test_every_sea_node_has_an_estimate(spark, small_dir):
    found = queries.carbon_surface(spark, small_dir)
    assert found.columns == ["latitude", "longitude", "carbon_density_gCm2", "standard_error_gCm2"]
    grid = spark.read.parquet(f"{small_dir}/ocean_grid.parquet").where("value IS NOT NULL").select("latitude", "longitude").distinct()
    rows = found.collect()
    assert len(rows) == grid.count() and all(x.carbon_density_gCm2 is not None and x.standard_error_gCm2 > 0 for x in rows)
