"""Category indicators with any number of levels, and models that learn from them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import features, models, stats

MANY = 10_001


def test_long_indicators_keep_every_level(spark):
    df = spark.range(MANY).select(F.col("id").alias("record_no"), F.concat(F.lit("v"), "id").alias("region"))
    got = features.one_hot_long(df, ["region"]).where("record_no IN (0, 7)")
    assert got.count() == 2 * MANY == got.distinct().count()
    assert sorted(got.where("is_set").select("record_no", "indicator").collect()) == [(0, "region_v0"), (7, "region_v7")]


def test_long_indicators_of_nulls_and_empty_tables(spark):
    rows = [(1, "a", None), (2, None, None), (3, "A ", None), (3, "A ", None)]
    df = spark.createDataFrame(rows, "record_no INT, region STRING, habitat_type STRING")
    got = sorted(tuple(r) for r in features.one_hot_long(df, ["region", "habitat_type"]).collect())
    assert got == sorted((k, f"region_{v}", v == own) for k, own, _ in rows for v in ("a", "A "))[: len(got)] and len(got) == 8
    assert features.one_hot_long(df.limit(0), ["region"]).count() == 0


def test_forest_learns_from_a_column_with_many_levels(spark):
    level = F.when(F.col("id") < 80, F.concat(F.lit("x"), F.col("id") % 2)).otherwise(F.concat(F.lit("v"), "id"))
    df = spark.range(MANY + 80).select(
        F.col("id").alias("record_no"), level.alias("region"), F.lit(None).cast("string").alias("habitat_type"),
        F.when(F.col("id") < 80, 100.0 * (F.col("id") % 2)).alias("y"))
    wide = features.one_hot_sparse(df, ["region", "habitat_type"])
    assert wide.columns == [*df.columns, "region_levels"]
    few = wide.where("record_no < 80")
    out, _, fitted = models.fit_predict(few, few, ["region_levels"], "y", [models.FOREST], ["record_no"])
    assert fitted[models.FOREST].numFeatures == MANY + 2
    assert all(abs(r.pred_forest - 100 * (r.record_no % 2)) < 1 for r in out.collect())


def test_importances_name_the_levels(spark):
    rows = [(i, "Salish Sea" if i % 2 else None if i % 3 else "North", float(i % 5), 50.0 * (i % 2)) for i in range(60)]
    df = features.one_hot_sparse(spark.createDataFrame(rows, "record_no INT, region STRING, d13C DOUBLE, y DOUBLE"), ["region"])
    ranked = {r.feature: r for r in models.feature_importance(df, ["d13C", "region_levels"], "y").collect()}
    assert ranked.keys() == {"d13C", "region_North", "region_Salish Sea"}
    assert ranked["region_Salish Sea"].rank == 1 and ranked["d13C"].label == "D13C"


def test_median_of_extreme_spreads(spark):
    inf = float("inf")
    for values, median in (
        ([-1.7e308, 1e-320, 1e-310, 3.0, 1.7e308], 1e-310),
        ([-inf, -inf, 1.0, 2.0, 4.0, 5.0, inf], 2.0),
        ([10.0**-i for i in range(0, 300, 20)], 1e-140),
    ):
        df = spark.createDataFrame([(v,) for v in values], "a DOUBLE")
        assert stats.median_map(stats.exact_medians(df, ["a"])) == {"a": median}


def test_few_levels_still_unfold_in_many_tasks(spark):
    df = spark.range(2000).select(F.col("id").alias("record_no"), F.lit("a").alias("region"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = features.one_hot_long(df, ["region"]).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["count"] for t in tasks) == 2000 and max(t["count"] for t in tasks) < 1000
