"""Daily sums that grow with the telemetry, and the search for sensor faults."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.operators import covariates, screening
from tidemark.streaming import daily_sums, readings

READINGS = "station STRING, time TIMESTAMP_NTZ, water_temp DOUBLE, tsg DOUBLE, received_at TIMESTAMP_NTZ"


def test_means_of_any_instant_equal_those_over_all_readings(spark):
    rnd = random.Random(5)
    begin = datetime(2024, 1, 30)
    folder, store = (tempfile.mkdtemp(prefix="tidemark-sums-") for _ in range(2))
    stations = spark.createDataFrame(
        [("a", "Water_Temp", "tsg"), ("b", "tsg", "none"), ("silent", "tsg", "tsg")], "station STRING, temp_var STRING, sal_var STRING")
    instants = [datetime(2024, 2, 3), datetime(2024, 2, 3, 11, 30), datetime(2024, 2, 1, 0, 0, 1), datetime(2030, 1, 1)]
    for _ in range(2):  # the second delivery holds late readings of days that are summed already
        rows = [(rnd.choice("ab?"), begin + timedelta(minutes=30 * rnd.randrange(300)), rnd.choice([1.5, 20.0, None, float("nan")]),
                 rnd.uniform(0, 30), begin) for _ in range(400)]
        spark.createDataFrame(rows, READINGS).write.mode("append").parquet(folder)
        table = spark.read.parquet(folder)
        daily_sums.update_daily_sums(spark, readings.telemetry_stream(spark, folder, table.schema), store)
        for days in (0, 1, 2):
            found = daily_sums.trailing_means(spark, stations, store, instants, days)
            assert found.count() == len(instants) * 3
            for at in instants:
                direct = covariates.trailing_station_means(stations, table, str(at), days)
                pairs = found.where(F.col("as_of") == F.lit(at)).join(direct.toDF("station", "t", "s", "n"), "station").collect()
                assert len(pairs) == 3
                for x in pairs:
                    assert x.n_readings == x.n
                    for one, other in ((x.mean_temp, x.t), (x.mean_sal, x.s)):
                        assert (one is None) == (other is None) and (one is None or abs(one - other) < 1e-9)


def test_sentinels_are_faulty_and_ordinary_values_are_not(spark):
    at = datetime(2023, 5, 1)
    # Made up for the test: a logger that reports -999 now and then.
    rows = [("a", at + timedelta(hours=i), -999.0 if i % 9 == 0 else 10.0 + i % 5, None) for i in range(90)]
    rows += [("flat", at, 7.0, 30.0), ("flat", at + timedelta(hours=1), 7.0, float("nan")), ("flat", at + timedelta(hours=2), 7.5, None)]
    marked = screening.mark_faults(spark.createDataFrame(rows, "station STRING, time TIMESTAMP_NTZ, temp DOUBLE, sal DOUBLE"))
    found = {(x.station, x.measure): x for x in screening.faults_by_year(marked).collect()}
    assert set(found) == {("a", "temp"), ("flat", "temp"), ("flat", "sal")}
    a = found["a", "temp"]
    assert (a.year, a.n_values, a.n_faulty, a["median"]) == (2023, 90, 10, 12.0)
    sound = [10.0 + i % 5 for i in range(90) if i % 9]
    assert abs(a.clean_mean - sum(sound) / len(sound)) < 1e-9
    assert (found["flat", "temp"].n_faulty, found["flat", "temp"].clean_mean) == (1, 7.0)
    assert found["flat", "sal"].clean_mean == 30.0


def test_screening_writes_the_values_once(spark):
    at = datetime(2023, 5, 1)
    rows = [(f"s{i % 3}", at + timedelta(hours=i), float(i % 7), 30.0 + i % 4) for i in range(120)]
    marked = screening.mark_faults(spark.createDataFrame(rows, "station STRING, time TIMESTAMP_NTZ, temp DOUBLE, sal DOUBLE"))
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    # Medians and spreads are met in place: one written table, and no copy of it in between.
    assert len({file.rsplit("/", 1)[0] for file in marked.inputFiles()}) == 1
    assert plan.count("strategy=broadcast") == 2
    assert marked.count() == 240


def test_one_batch_of_readings_needs_no_merging(spark):
    folder, out = (tempfile.mkdtemp(prefix="tidemark-ingest-") for _ in range(2))
    stations = spark.createDataFrame([("a", "Water_Temp", "tsg")], "station STRING, temp_var STRING, sal_var STRING")
    at = datetime(2024, 2, 1)

    def ingest(day: int) -> list:
        rows = [("a", at, 1.0 + day, 2.0, at + timedelta(days=day))] * 2
        spark.createDataFrame(rows, READINGS).write.mode("append").parquet(folder)
        table = spark.read.parquet(folder)
        found = readings.ingest_station_readings(spark, readings.telemetry_stream(spark, folder, table.schema), stations, out)
        return [found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate"), [tuple(x) for x in found.collect()]]

    assert ingest(0) == [0, [("a", at, 1.0, 2.0, at, 2)]]
    assert ingest(1) == [1, [("a", at, 2.0, 2.0, at + timedelta(days=1), 4)]]
