"""Exact medians, the CSV round trip and the incremental covariate store."""

from __future__ import annotations

import statistics
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import covariates, stats


def test_even_count_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "a DOUBLE")
    got = stats.median_map(stats.exact_medians(df, ["a"]))
    assert got == {"a": 2.5}


def test_all_null_column_has_no_median(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a DOUBLE, b DOUBLE")
    got = stats.median_map(stats.exact_medians(df, ["a", "b"]))
    assert "a" not in got and got["b"] == 1.5


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60))
def test_median_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a DOUBLE")
    got = stats.median_map(stats.exact_medians(df, ["a"]))["a"]
    assert abs(got - statistics.median(values)) <= 1e-9 * max(1.0, abs(statistics.median(values)))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(-5, 5).map(float))), min_size=1, max_size=40), st.booleans())
def test_medians_without_own_fold_match_python(spark, rows, one_each):
    rows = [(i if one_each else fold, v, None if fold else 1.0) for i, (fold, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "fold INT, a DOUBLE, b DOUBLE")
    got = {(r.fold, r.feature): r.median for r in stats.medians_without_own_fold(df, ["a", "b"], "fold").collect()}
    expected = {}
    for fold in {r[0] for r in rows}:
        for at, name in ((1, "a"), (2, "b")):
            others = [r[at] for r in rows if r[0] != fold and r[at] is not None]
            if others:
                expected[fold, name] = statistics.median(others)
    assert got == expected


def test_refresh_computes_each_cell_once(spark):
    sites = spark.createDataFrame([(1, 50.0, -125.0), (2, 50.001, -125.001), (3, 51.0, -126.0), (4, None, -1.0)],
                                  "record_no BIGINT, latitude DOUBLE, longitude DOUBLE")
    grid = spark.createDataFrame(
        [("sst_mean_climatology", 50.005, -125.005, 10.0), ("sss_mean_climatology", 50.005, -125.005, 30.0),
         ("sst_mean_climatology", 49.955, -124.955, float("nan"))],
        "dataset STRING, latitude DOUBLE, longitude DOUBLE, value DOUBLE")
    store = tempfile.mkdtemp(prefix="tidemark-store-") + "/store"
    spark.createDataFrame([("51.0,-126.0", '{"sst": NaN}', None)],
                          "cache_key STRING, payload STRING, stored_at TIMESTAMP_NTZ").write.parquet(store)
    first = {r.record_no: r for r in covariates.refresh_ocean_covariates(sites, grid, store).collect()}
    assert first[1].from_cache is False and first[1].sea_surface_temperature_c == 10.0
    assert first[3].from_cache is True and first[3].sea_surface_temperature_c is None
    assert first[4].cell_lat is None
    second = {r.record_no: r for r in covariates.refresh_ocean_covariates(sites, grid, store).collect()}
    assert all(r.from_cache for k, r in second.items() if k != 4)
    assert second[1].sea_surface_salinity_pss == 30.0
    assert spark.read.parquet(store).count() == 2


def test_grid_box_means_broadcasts_cells_and_matches_brute_force(spark):
    sst, sss = "sst_mean_climatology", "sss_mean_climatology"
    sites = spark.createDataFrame([(49.123, -123.456), (49.2, -123.5), (None, -123.0), (10.0, 10.0)],
                                  "latitude DOUBLE, longitude DOUBLE")
    nodes = [(d, 49.0 + i * 0.025, -123.6 + j * 0.025, float(i * 10 + j) if (i + j) % 5 else float("nan"))
             for d in (sst, sss) for i in range(12) for j in range(12)]
    grid = spark.createDataFrame(nodes, "dataset STRING, latitude DOUBLE, longitude DOUBLE, value DOUBLE")
    cells = covariates.site_cells(sites)
    out = covariates.grid_box_means(cells, grid)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    got = {(r.ki, r.kj): (r.sst, r.sss) for r in out.collect()}

    def mean(ds, la, lo):
        vals = [v for d, a, b, v in nodes if d == ds and v == v
                and round(abs(a - la), 9) <= 0.05 and round(abs(b - lo), 9) <= 0.05]
        return sum(vals) / len(vals) if vals else None

    assert set(got) == {(4912, -12346), (4920, -12350), (1000, 1000)}
    for (ki, kj), (a, b) in got.items():
        want_a, want_b = mean(sst, ki / 100, kj / 100), mean(sss, ki / 100, kj / 100)
        assert (a is None) == (want_a is None) and (a is None or abs(a - want_a) < 1e-9)
        assert (b is None) == (want_b is None) and (b is None or abs(b - want_b) < 1e-9)
