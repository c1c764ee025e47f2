"""Sensor faults in station telemetry: values far outside a station's usual range of the year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.stats import exact_medians, long_values
from tidemark.session import materialize

GROUP = ["station", "year", "measure"]


def mark_faults(readings: DataFrame, allowed: float = 10.0) -> DataFrame:
    """Every temperature and salinity of ``readings`` (station, time, temp, sal), with ``is_faulty``.

    A value is faulty when it is farther from the median of its station, year
    and measure than ``allowed`` times the median distance. Medians stay put
    however extreme a logger's sentinel values are, as long as most readings
    are sound. Both are exact and need no group in one task. NULL and NaN are
    left out.
    """
    yearly = readings.withColumn("year", F.year("time"))
    values = materialize(
        long_values(yearly, ["temp", "sal"], ["station", "year", "time"]).withColumnsRenamed({"feature": "measure", "v": "value"}),
        "telemetry-values")
    # The driver has held the medians, one for each group, so every task can hold them too.
    medians = exact_medians(values, ["value"], GROUP, stored=True).drop("feature")
    apart = values.join(F.broadcast(medians), GROUP).withColumn("distance", F.abs(F.col("value") - F.col("median")))
    spreads = exact_medians(apart, ["distance"], GROUP, stored=True).select(*GROUP, F.col("median").alias("spread"))
    return apart.join(F.broadcast(spreads), GROUP).withColumn(
        "is_faulty", F.col("distance") > F.lit(float(allowed)) * F.col("spread"))


def faults_by_year(marked: DataFrame) -> DataFrame:
    """Values, faulty ones, median and the mean of the sound ones for every station, year and measure."""
    return marked.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if("is_faulty").alias("n_faulty"),
        F.first("median").alias("median"),
        F.avg(F.when(~F.col("is_faulty"), F.col("value"))).alias("clean_mean"),
    )
