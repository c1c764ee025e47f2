"""Model laws on planted signals and the restartable telemetry streams."""

from __future__ import annotations

import math
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.plans import jobs, queries
from tidemark.operators import features, models
from tidemark.streaming import readings


def _planted(spark, n=120, constant=False):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        a, b = rnd.uniform(0, 10), rnd.uniform(0, 10)
        y = 7.0 if constant else 100 * a + rnd.uniform(-5, 5)
        rows.append((i, a, b if i % 7 else None, None, y))
    return spark.createDataFrame(rows, "record_no BIGINT, a DOUBLE, b DOUBLE, empty DOUBLE, y DOUBLE")


def test_forest_and_vote_laws(spark):
    df = _planted(spark)
    out, imp, _ = models.fit_predict(df, df, ["a", "b", "empty"], "y", [models.FOREST, "gbt_deep"], ["record_no"])
    assert imp.kept == ["a", "b"]
    rows = out.withColumn("vote", models.mean_of(["pred_forest", "pred_gbt_deep"])).join(df, "record_no").collect()
    ys = [r.y for r in rows]
    assert all(min(ys) <= r.pred_forest <= max(ys) for r in rows)
    assert all(abs(r.vote - (r.pred_forest + r.pred_gbt_deep) / 2) <= 1e-9 * abs(r.vote) for r in rows)
    rmse = (sum((r.y - r.pred_forest) ** 2 for r in rows) / len(rows)) ** 0.5
    assert rmse < statistics_sd(ys)


def statistics_sd(xs):
    m = sum(xs) / len(xs)
    return (sum((x - m) ** 2 for x in xs) / len(xs)) ** 0.5


def test_constant_label_boosting(spark):
    df = _planted(spark, 40, constant=True)
    out, _, _ = models.fit_predict(df, df, ["a", "b"], "y", ["gbt_leafy"], ["record_no"])
    assert all(abs(r.pred_gbt_leafy - 7.0) < 1e-9 for r in out.collect())


def test_cross_validation_is_out_of_fold(spark):
    df = _planted(spark, 60)
    oof = models.cross_val_predict(df, "record_no", ["a", "b"], "y", [models.FOREST], k=4).collect()
    assert len(oof) == 60 and {r.fold for r in oof} == {0, 1, 2, 3}
    assert sorted(r.record_no for r in oof) == list(range(60))


def test_failed_models_raise_or_lose_their_metrics(spark, monkeypatch):
    table = _planted(spark, 40).select(
        F.col("record_no").alias(jobs.KEY), F.col("a").alias("percent_fines"), F.col("y").alias(C.TARGET), F.lit(False).alias("is_carbon_gap"))
    known = models.estimator
    monkeypatch.setattr(models, "estimator", lambda m: known(models.FOREST if m == "good" else m))
    with pytest.raises(ValueError, match="unknown model"):
        models.cross_val_predict(table, jobs.KEY, ["percent_fines"], C.TARGET, ["good", "broken"], k=2)
    found = {r.model: r for r in jobs.evaluate_models(table, ["good", "broken"], k=2).collect()}
    assert found["good"].r2 > 0 and found["good"].n == 40 and found["broken"].rmse is None and found["broken"].rank == 3
    assert (found["mean"].rmse, found["mean"].r2) == (found["good"].rmse, found["good"].r2)


def test_leave_one_out_predicts_every_row(spark):
    df = _planted(spark, 7)
    oof = models.cross_val_predict(df, "record_no", ["a", "b"], "y", [models.FOREST], k=None).collect()
    assert sorted(r.fold for r in oof) == list(range(7)) and all(r.pred_forest != r.actual for r in oof)


def test_features_without_measured_sites(spark):
    path = tempfile.mkdtemp(prefix="tidemark-sites-")
    rows = [(i, "50.1", None) for i in range(3)]
    spark.createDataFrame(rows, "record_no BIGINT, latitude STRING, notes STRING").write.parquet(f"{path}/site_records.parquet")
    assert queries.prepare_features(spark, path).collect() == []


def test_importances_sum_to_one(spark):
    df = _planted(spark, 80)
    imp = models.feature_importance(df, ["a", "b", "empty"], "y").collect()
    assert {r.feature for r in imp} == {"a", "b"}
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert [r.rank for r in sorted(imp, key=lambda r: r.rank)] == [1, 2] and imp[0].label in ("A", "B")


def test_clusters_laws(spark):
    rnd = random.Random(9)
    pts = [(i, 50 + rnd.gauss(0, 0.01) + (i % 3), -125 + rnd.gauss(0, 0.01)) for i in range(90)]
    pts += [(100, 50.0, -125.0), (101, 50.0, -125.0), (102, None, -125.0)]
    df = spark.createDataFrame(pts, "record_no BIGINT, latitude DOUBLE, longitude DOUBLE")
    got = {r.record_no: r.spatial_cluster_id for r in features.spatial_clusters(df, k=3).collect()}
    assert got[102] is None and got[100] == got[101]
    assert set(v for v in got.values() if v is not None) == {0, 1, 2}


def _telemetry_files(spark, folder):
    # Made-up telemetry: a re-delivered copy, an exact repeat, a late reading and an unknown station.
    rows = [
        ("S1", "2024-01-01 00:00:00", 5.0, 30.0, None, None, "2024-01-01 00:05:00"),
        ("S1", "2024-01-01 00:00:00", 5.0, 30.0, None, None, "2024-01-01 01:05:00"),
        ("S1", "2024-01-01 00:00:00", 5.0, 30.0, None, None, "2024-01-01 01:05:00"),
        ("S1", "2024-01-01 06:00:00", float("nan"), 31.0, None, None, "2024-01-01 06:05:00"),
        ("S2", "2024-01-02 00:00:00", None, None, 7.0, 29.0, "2024-03-15 00:00:00"),
        ("S2", "2024-01-02 01:00:00", None, None, 8.0, 28.0, "2024-01-02 01:01:00"),
        ("TEST", "2024-01-02 01:00:00", 1.0, 1.0, None, None, "2024-01-02 01:01:00"),
    ]
    schema = ("station STRING, time STRING, water_temp_avg DOUBLE, water_salinity_avg DOUBLE, "
              "tsg_t_avg DOUBLE, tsg_s_avg DOUBLE, received_at STRING")
    df = spark.createDataFrame(rows, schema).withColumns({
        "time": F.to_timestamp_ntz("time"), "received_at": F.to_timestamp_ntz("received_at")})
    df.coalesce(1).write.parquet(f"{folder}/part1")
    stations = spark.createDataFrame([("S1", "WaterTemp_Avg", "WaterSalinity_Avg"), ("S2", "TSG_T_Avg", "TSG_S_Avg")],
                                     "station STRING, temp_var STRING, sal_var STRING")
    return df.schema, stations


def test_ingest_restart_does_not_double_count(spark):
    src = tempfile.mkdtemp(prefix="tidemark-src-")
    out = tempfile.mkdtemp(prefix="tidemark-ingest-")
    schema, stations = _telemetry_files(spark, src)
    stream = readings.telemetry_stream(spark, f"{src}/*", schema)
    first = {(r.station, str(r.time)): r for r in readings.ingest_station_readings(spark, stream, stations, out).collect()}
    again = {(r.station, str(r.time)): r for r in readings.ingest_station_readings(
        spark, readings.telemetry_stream(spark, f"{src}/*", schema), stations, out).collect()}
    assert first.keys() == again.keys() and len(first) == 4
    key = ("S1", "2024-01-01 00:00:00")
    assert first[key].n_copies == 3 == again[key].n_copies
    assert first[("S1", "2024-01-01 06:00:00")].temp is None
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    shutil.copytree(f"{src}/part1", f"{src}/part2")  # a batch delivered twice
    third = {(r.station, str(r.time)): r for r in readings.ingest_station_readings(
        spark, readings.telemetry_stream(spark, f"{src}/*", schema), stations, out).collect()}
    assert third[key].n_copies == 6


def test_daily_means_drop_late_readings(spark):
    src = tempfile.mkdtemp(prefix="tidemark-src-")
    out = tempfile.mkdtemp(prefix="tidemark-daily-")
    schema, stations = _telemetry_files(spark, src)
    res = {(r.station, str(r.day)): r for r in readings.stream_station_daily_means(
        spark, readings.telemetry_stream(spark, f"{src}/*", schema), stations, out).collect()}
    assert res[("S1", "2024-01-01")].n_readings == 2
    assert res[("S1", "2024-01-01")].mean_temp == 5.0
    assert res[("S2", "2024-01-02")].n_readings == 1 and res[("S2", "2024-01-02")].mean_temp == 8.0
    assert spark.read.parquet(f"{out}/late").agg(F.sum("n_late")).first()[0] == 1
