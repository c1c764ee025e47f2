"""Edge cases of checks, metrics and training rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.operators import models
from tidemark.plans import jobs, queries
from tidemark.sources.tables import is_folder


def test_r2_of_constant_labels_is_null(spark):
    rows = spark.createDataFrame([(0.1, 0.2)] * 7, "actual double, prediction double")
    assert models.regression_metrics(rows).first().r2 is None


def test_models_do_not_learn_from_copied_labels(spark):
    rows = [(1, False, 5.0, False), (2, False, 5.0, True), (3, True, None, False), (4, False, 6.0, None)]
    table = spark.createDataFrame(rows, f"id int, is_carbon_gap boolean, {C.TARGET} double, is_proxy boolean")
    assert [x.id for x in jobs.measured_sites(table).collect()] == [1, 4]
    assert [x.id for x in jobs.measured_sites(table, train_on_proxies=True).collect()] == [1, 2, 4]


def test_a_failing_member_raises(spark):
    rows = spark.createDataFrame([(i, float(i), float(i)) for i in range(5)], "id int, x double, y double")
    with pytest.raises(Exception, match="no such model"):
        models.fit_predict(rows, rows, ["x"], "y", ["no such model"], ["id"])


def test_ingest_reads_a_folder_of_files_and_resumes(spark, small_dir, tmp_path):
    table = f"{tmp_path}/station_readings.parquet"
    source = spark.read.parquet(f"{small_dir}/station_readings.parquet")
    spark.read.parquet(f"{small_dir}/stations.parquet").write.parquet(f"{tmp_path}/stations.parquet")
    middle = F.lit(datetime(2022, 1, 1))
    source.where(F.col("time") < middle).repartition(3).write.parquet(table)
    assert is_folder(spark, table) and not is_folder(spark, f"{tmp_path}/missing")
    first = queries.ingest_station_readings(spark, str(tmp_path), f"{tmp_path}/out").count()
    source.where(F.col("time") >= middle).write.mode("append").parquet(table)
    again = queries.ingest_station_readings(spark, str(tmp_path), f"{tmp_path}/out")
    whole = queries.ingest_station_readings(spark, small_dir)
    assert 0 < first < whole.count() == again.count()
    assert again.agg(F.sum("n_copies")).first() == whole.agg(F.sum("n_copies")).first()
