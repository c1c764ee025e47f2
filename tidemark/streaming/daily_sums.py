"""Trailing station means for any instant, from daily sums that grow as readings arrive.

Each micro-batch adds its readings, filed by month, and their sums per station
and day to a store. Sums of several batches add up, so late readings need no
correction of what is stored. A mean over a long window reads a row per station
and day, and single readings only for the days that the window cuts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.functions import nan_to_null
from tidemark.operators.covariates import pick_by_name, reading_columns
from tidemark.streaming.readings import run_stream


def _sums(readings: DataFrame, keys: list) -> DataFrame:
    values = [c for c in reading_columns(readings) if c not in ("month", "day", "as_of")]
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.sum(nan_to_null(c)).alias(f"sum_{c}") for c in values],
        *[F.count(nan_to_null(c)).alias(f"n_{c}") for c in values],
    )


def update_daily_sums(spark: SparkSession, stream: DataFrame, store: str) -> None:
    """Add all readings that ``stream`` holds and ``store`` lacks.

    A batch that is repeated after a stop replaces its own earlier files, so no
    reading is lost or counted twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = f"{store}/readings/batch={batch_id}"
        filed = batch.drop("received_at").withColumn("month", F.trunc("time", "month"))
        filed.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
        added = spark.read.schema(filed.schema).parquet(path)
        _sums(added, ["station", F.to_date("time").alias("day")]).write.mode("overwrite").parquet(f"{store}/sums/batch={batch_id}")

    run_stream(stream, handle, f"{store}/_checkpoint")


def trailing_means(
    spark: SparkSession, stations: DataFrame, store: str, instants: list[datetime], days: int = C.TRAILING_DAYS
) -> DataFrame:
    """Mean temperature and salinity of every station over [instant - ``days``, instant], for each of ``instants``.

    Equals the trailing means over all stored readings. A station without a
    value in a window gets NULL means there.
    """
    whole, cut = [], []
    for at in sorted(set(instants)):
        begin = at - timedelta(days=days)
        first = begin.date() if begin == datetime(*begin.timetuple()[:3]) else begin.date() + timedelta(days=1)
        whole += [(at, first + timedelta(days=i)) for i in range((at.date() - first).days)]
        cut += [(at, begin, day) for day in {at.date()} | ({begin.date()} if begin.date() < first else set())]
    whole_days = spark.createDataFrame(whole, "as_of timestamp_ntz, day date")
    cut_days = spark.createDataFrame(cut, "as_of timestamp_ntz, begin timestamp_ntz, day date")

    sums = spark.read.parquet(f"{store}/sums").drop("batch")
    single = spark.read.parquet(f"{store}/readings").drop("batch")
    single = single.where(F.col("month").isin(sorted({day.replace(day=1) for _, _, day in cut})))
    single = single.withColumn("day", F.to_date("time")).join(cut_days, "day").where("time BETWEEN begin AND as_of")
    parts = sums.join(whole_days, "day").drop("day").unionByName(_sums(single.drop("begin"), ["as_of", "station"]))
    totals = parts.groupBy("as_of", "station").agg(
        *[F.sum(c).alias(c) for c in parts.columns if c not in ("as_of", "station")])
    values = [c.removeprefix("sum_") for c in totals.columns if c.startswith("sum_")]
    means = totals.select("as_of", "station", "n_readings", *[
        F.when(F.col(f"n_{c}") > 0, F.col(f"sum_{c}") / F.col(f"n_{c}")).alias(f"m_{c}") for c in values])
    asked = F.array(*[F.lit(at).cast("timestamp_ntz") for at in sorted(set(instants))]).cast("array<timestamp_ntz>")
    return (
        stations.select("station", "temp_var", "sal_var", F.explode(asked).alias("as_of"))
        .join(means, ["station", "as_of"], "left")
        .select("station", "as_of", pick_by_name(F.col("temp_var"), values, "m_").alias("mean_temp"),
                pick_by_name(F.col("sal_var"), values, "m_").alias("mean_sal"),
                F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"))
    )


def month_starts(spark: SparkSession, store: str) -> list[datetime]:
    """The first instant of every month after the first stored reading, up to the month of the last."""
    days = spark.read.parquet(f"{store}/sums").agg(F.min("day").alias("a"), F.max("day").alias("b")).first()
    if days["a"] is None:
        return []
    months = range(days["a"].year * 12 + days["a"].month, days["b"].year * 12 + days["b"].month)
    return [datetime(m // 12, m % 12 + 1, 1) for m in months]
