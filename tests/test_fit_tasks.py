"""Iterative fits of small tables run in few tasks, as each of their many jobs pays for every task."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from tidemark.operators import features, models


def test_clustering_starts_take_few_tasks(spark, monkeypatch):
    parts, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    sites = spark.createDataFrame([(i, 48.0 + i % 7, -120.0 - i % 5) for i in range(70)], "record_no INT, latitude DOUBLE, longitude DOUBLE")
    assert features.spatial_clusters(sites, k=3, starts=2).where("spatial_cluster_id is not null").count() == 70
    assert parts == [1, 1]


def test_boosted_fits_take_few_tasks_and_forests_keep_theirs(spark, monkeypatch):
    class Counter:
        def fit(self, rows):
            return rows.rdd.getNumPartitions()

    monkeypatch.setattr(models, "estimator", lambda name: Counter())
    rows = spark.range(100).repartition(6)
    assert models.fit_member("gbt_deep", rows, 100) == 1
    assert models.fit_member("gbt_deep", rows, 3 * models.BOOSTED_TASK_ROWS) == 3
    assert models.fit_member(models.FOREST, rows, 100) == 6


def test_forests_take_no_more_tasks_than_cores_or_rows_need(spark, monkeypatch):
    class Counter:
        def fit(self, rows):
            return rows.rdd.getNumPartitions()

    monkeypatch.setattr(models, "estimator", lambda name: Counter())
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(1000).repartition(5 * cores)
    assert models.fit_member(models.FOREST, rows, 1000) == cores
    assert models.fit_member(models.FOREST, rows, 2 * cores * models.FOREST_TASK_ROWS) == 2 * cores


def test_forests_that_grow_side_by_side_share_the_cores(spark, monkeypatch):
    tasks = []

    class Forest:
        def fit(self, rows):
            tasks.append(rows.rdd.getNumPartitions())
            raise ValueError("only the tasks are of interest here")

    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(models, "estimator", lambda name: Forest())
    monkeypatch.setattr(models, "cut_lineage", lambda df: df.repartition(4 * cores))
    rows = spark.range(400).selectExpr("id", "double(id % 7) x", "double(id % 5) y")
    models.cross_val_predict(rows, "id", ["x"], "y", [models.FOREST], k=4, skip_failures=True)
    assert len(tasks) == 4
    assert max(tasks) <= -(-cores // 4)


def test_rows_keep_their_nodes_while_a_forest_grows(spark):
    rows = spark.createDataFrame([(float(i % 9), Vectors.dense(i % 9, i % 4)) for i in range(90)], ["label", "features"]).coalesce(1)
    forest = models.estimator(models.FOREST)
    assert forest.getCacheNodeIds()
    plain = forest.copy({forest.cacheNodeIds: False})
    assert forest.fit(rows).toDebugString == plain.fit(rows).toDebugString
