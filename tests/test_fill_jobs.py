"""The feature table and what the models make of it, on the small landed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.operators import features, models
from tidemark.plans import jobs, queries


@pytest.fixture(scope="module")
def table(spark, small_dir):
    merged = queries._materialised_merged(spark, small_dir)
    return jobs.build_feature_table(merged, fill_features=False)


def test_feature_table_has_a_row_per_site_and_usable_columns(spark, small_dir, table):
    assert table.count() == table.select(jobs.KEY).distinct().count() == queries.merge_site_sources(spark, small_dir).count()
    names = features.select_features(table)
    assert {"region_levels", "habitat_type_levels", "neighbor_density_15km", "spatial_cluster_0"} <= set(names)
    filled = jobs.fill_late_features(table)
    gaps = [F.count_if(F.col(c).isNull()).alias(c) for c in ("latitude", "longitude", "neighbor_density_15km")]
    assert set(filled.agg(*gaps).first()) == {0}


def test_every_gap_gets_a_prediction_and_measured_values_stay(table):
    rows = jobs.predict_gaps(table, [models.FOREST]).select(
        "is_carbon_gap", C.TARGET, "predicted_carbon_density_gCm2", "carbon_density_gCm2_final").collect()
    assert len(rows) == table.count()
    assert all((r[2] is not None) == r.is_carbon_gap for r in rows)
    assert all(r[3] == (r[1] if r[1] is not None else r[2]) for r in rows)


def test_proxies_teach_nothing(table):
    proxies = table.withColumns({C.TARGET: F.lit(1e9), "is_carbon_gap": F.lit(False), "is_proxy": F.lit(True)})
    both = table.withColumn("is_proxy", F.lit(False)).unionByName(proxies)
    assert jobs.measured_sites(both).agg(F.max(C.TARGET)).first()[0] < 1e9
    assert jobs.measured_sites(both).count() == jobs.measured_sites(table).count()


def test_published_table_has_no_indicators_or_helpers(table):
    names = jobs.published_columns(table)
    assert jobs.KEY not in names and not [c for c in names if c.endswith("_levels")]
    assert {"site_id", "latitude", C.TARGET} <= set(names)


def test_medians_read_neighbour_counts_that_are_written(spark, small_dir, monkeypatch):
    plans, fill = [], jobs.fill_late_features
    monkeypatch.setattr(jobs, "fill_late_features", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or fill(df))
    jobs.build_feature_table(queries._materialised_merged(spark, small_dir))
    assert len(plans) == 1 and "Join" not in plans[0]
